"""The pooled temperature effect against a plain regression with one dummy per level."""

from __future__ import annotations

import numpy as np
import pytest

from tripclimate.plans.analytics import temperature_effect

SCHEMA = "year int, month int, origin_country_name string, arrival_country_name string, arrivals long, temp_diff double"


def plain(rows):
    rows = [r for r in rows if r[5] is not None]
    levels = [[f"{r[2]}|{r[3]}" for r in rows], [r[:2] for r in rows]]
    dummies = np.array([[float(v[i] == u) for v in levels for u in sorted(set(v))] for i in range(len(rows))])
    x, y = np.column_stack([dummies, [r[5] for r in rows]]), np.log([r[4] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    rank = np.linalg.matrix_rank(x)
    if rank == np.linalg.matrix_rank(dummies):
        return len(rows), None, None
    left, free = y - x @ beta, len(rows) - rank
    # the last diagonal entry of the inverse, from what the levels leave of the differences
    own = x[:, -1] - dummies @ np.linalg.lstsq(dummies, x[:, -1], rcond=None)[0]
    return len(rows), beta[-1], np.sqrt(left @ left / free / (own @ own)) if free else None


@pytest.mark.parametrize("shift", [0.0, 40.0])
def test_effect_equals_a_regression_with_dummies(spark, shift):
    rng = np.random.default_rng(3)
    rows = [(2016 + m // 12, m % 12 + 1, f"O{o}", f"A{a}", int(rng.integers(1, 500)), float(rng.normal(0, 8)) if rng.random() < .9 else None)
            for o in range(4) for a in range(2) for m in range(15) if rng.random() < .8]
    moved = [(*r[:5], None if r[5] is None else r[5] + shift) for r in rows]
    got = temperature_effect(spark.createDataFrame(moved, SCHEMA)).first()
    assert tuple(got) == pytest.approx(plain(rows))


def test_no_effect_where_levels_explain_the_differences(spark):
    rows = [(2016, m, f"O{o}", "A", 5 + m * o, 0.1 * o + 0.7 * m) for o in range(3) for m in range(1, 8)]
    assert tuple(temperature_effect(spark.createDataFrame(rows, SCHEMA)).first()) == (21, None, None)
    assert tuple(temperature_effect(spark.createDataFrame([], SCHEMA)).first()) == (0, None, None)
    exact = [(2016, 1, "O", "A", 3, 1.0), (2016, 2, "O", "A", 9, 2.0), (2016, 1, "P", "A", 4, 1.0), (2016, 2, "P", "A", 4, 4.0)]
    got = temperature_effect(spark.createDataFrame(exact, SCHEMA)).first()
    assert got.observations == 4 and got.effect is not None and got.std_error is None
