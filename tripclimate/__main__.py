"""Run one job from the command line.

    python -m tripclimate <job> <source_root> [--lake DIR] [--out DIR] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to ``DIR``. ``--lake`` is where jobs that load data write.
"""

from __future__ import annotations

import argparse
import inspect

from tripclimate import jobs
from tripclimate.session import build_session


def available_jobs() -> dict:
    """Public job functions of :mod:`tripclimate.jobs` that take a session and a source folder."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_root"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tripclimate", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_root")
    parser.add_argument("--lake", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"tripclimate-{args.job}", master=args.master)
    fn = registry[args.job]
    kwargs = {"lake_root": args.lake} if "lake_root" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.source_root, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
