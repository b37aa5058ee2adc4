"""Approximate summaries: distinct records per port-month, temperature
quantiles, and the busiest ports.

Sketches keep the aggregation state per group fixed in size, so the work is
one pass with partial aggregation, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the values a distinct-count sketch holds: groups with fewer values are
#: counted exactly, larger ones with a standard error of 1.6%.
DISTINCT_LOG_SIZE = 12
#: Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], col: str, name: str = "approx_records",
                    log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct ``col`` values per group by a theta sketch; exact for small groups."""
    sketch = F.theta_sketch_agg(col, log_size)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).alias(name))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, probs: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the non-NULL ``col`` per group, one column per name."""
    names = list(probs)
    agg = (df.where(F.col(col).isNotNull()).groupBy(*keys)
           .agg(F.percentile_approx(col, [probs[n] for n in names], accuracy).alias("_q")))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_counts(df: DataFrame, key: str, k: int = 10, name: str = "approx_rows") -> DataFrame:
    """The ``k`` non-NULL keys with the most rows, and their counts.

    Keys are few compared with rows, so per-key counts combine map-side and
    cost about what a frequency sketch would, while being exact; the top ``k``
    is taken without a full sort. Ties are broken by key.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(key).asc()).limit(k)


TOP_PORTS_SQL = """
SELECT i94port, count(*) AS approx_rows FROM arrivals WHERE i94port IS NOT NULL
GROUP BY i94port ORDER BY approx_rows DESC, i94port ASC LIMIT 10
"""
