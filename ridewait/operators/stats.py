"""Count, mean and 90th percentile of ETAs per group.

The exact percentile interpolates at position ``0.9 * (n - 1)`` of the sorted
values.  Its aggregation buffer is a value -> count map, so it merges
map-side (partial aggregation) and its size grows with distinct ETAs per
group, not with rows; hot zones are absorbed before the shuffle.

With a ``weight`` column each row stands for ``weight`` identical values,
which lets callers pre-aggregate (histograms of outstanding rides).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

P90 = 0.9


def eta_stat_columns(eta: str = "eta_s", weight: str | None = None, approx: bool = False,
                     accuracy: int = 10_000) -> list[Column]:
    """The ``n``, ``avg_eta`` and ``p90_eta`` aggregate columns, optionally weighted or approximate."""
    x = F.col(eta)
    if weight is None:
        n = F.count(x)
        avg = F.avg(x)
        if approx:
            p90 = F.percentile_approx(x, F.lit(P90), F.lit(accuracy)).cast("double")
        else:
            p90 = F.percentile(x, F.lit(P90))
    else:
        w = F.col(weight)
        n = F.sum(w)
        avg = F.sum(x * w) / F.sum(w)
        if approx:
            raise ValueError("approximate percentile takes no weights")
        p90 = F.percentile(x, F.lit(P90), w)
    return [n.cast("bigint").alias("n"), avg.cast("double").alias("avg_eta"),
            p90.cast("double").alias("p90_eta")]


def eta_stats(df: DataFrame, keys: list[str], eta: str = "eta_s", weight: str | None = None,
              approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """``keys`` + ``n``, ``avg_eta``, ``p90_eta``; empty groups are absent."""
    return df.groupBy(*keys).agg(*eta_stat_columns(eta, weight, approx, accuracy))
