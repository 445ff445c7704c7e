"""Bounded as-of lookup: the latest right row within a fixed day window.

Spark has no as-of join in the DataFrame API.  Because every lookup here is
bounded (a few days back), it is rewritten as an equi-join: each right row is
copied onto each target day it could serve, the newest candidate per
``(keys, target day)`` is kept by a hash aggregation, and the left side is
joined on equality.  There is no per-series sort, no range join and no pair
explosion; work grows with ``rows x window length``, and hot series spread over
their days like any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_within(
    right: DataFrame,
    keys: Sequence[str],
    right_on: str,
    values: Sequence[str],
    min_lag: int,
    max_lag: int,
    target: str = "day",
    hit_name: str = "hit",
) -> DataFrame:
    """For each ``(keys, target)`` day, the right row with the latest ``right_on``
    in ``[target - max_lag, target - min_lag]``.

    Returns ``keys, target, hit`` where ``hit`` is a struct of ``right_on`` and
    ``values``.  ``right`` should hold one row per ``(keys, right_on)``.
    """
    hit = F.struct(F.col(right_on), *[F.col(v) for v in values])
    spread = right.select(
        *keys,
        hit.alias("_hit"),
        F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag))).alias("_lag"),
    ).select(*keys, F.date_add(F.col(f"_hit.{right_on}"), F.col("_lag")).alias(target), "_hit")
    # Struct ordering compares right_on first, so max picks the newest candidate.
    return spread.groupBy(*keys, target).agg(F.max("_hit").alias(hit_name))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    values: Sequence[str],
    min_lag: int,
    max_lag: int,
    hit_name: str = "hit",
) -> DataFrame:
    """Left join of ``left`` to the latest ``right`` row within the lag window.

    Adds one struct column ``hit_name`` (null when nothing matched).
    """
    best = latest_within(right, keys, right_on, values, min_lag, max_lag, target="_target", hit_name=hit_name)
    best = best.withColumnRenamed("_target", left_on)
    return left.join(best, on=[*keys, left_on], how="left")


def asof_join_windows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    values: Sequence[str],
    windows: dict[str, tuple[int, int]],
) -> DataFrame:
    """Several bounded as-of lookups against the same right side in one pass.

    ``windows`` maps an output struct name to its ``(min_lag, max_lag)``.  The
    right rows are spread once over the union of the lags and one aggregation
    keeps the newest candidate of each window.
    """
    lo = min(w[0] for w in windows.values())
    hi = max(w[1] for w in windows.values())
    hit = F.struct(F.col(right_on), *[F.col(v) for v in values])
    spread = right.select(
        *keys, hit.alias("_hit"), F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("_lag")
    ).select(*keys, F.date_add(F.col(f"_hit.{right_on}"), F.col("_lag")).alias(left_on), "_hit", "_lag")
    aggs = [
        F.max(F.when(F.col("_lag").between(a, b), F.col("_hit"))).alias(name) for name, (a, b) in windows.items()
    ]
    best = spread.groupBy(*keys, left_on).agg(*aggs)
    return left.join(best, on=[*keys, left_on], how="left")


def known_asof_join_windows(
    left: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    version: str,
    arrived_on: str,
    values: Sequence[str],
    windows: dict[str, tuple[int, int]],
) -> DataFrame:
    """``asof_join_windows`` over two times: a target day sees only what had arrived by its end.

    ``versions`` may hold several rows per ``(keys, right_on)``.  Among those
    whose ``arrived_on`` date is not after the target day, the latest
    ``right_on`` wins, and of that the greatest ``version``.  Each row is spread
    over the days it can serve, as in the lookups above, so a correction simply
    starts to serve on the day it arrives.
    """
    lo = min(w[0] for w in windows.values())
    hi = max(w[1] for w in windows.values())
    hit = F.struct(F.col(right_on), F.col(version).alias("_version"), *[F.col(v) for v in values])
    spread = versions.select(*keys, arrived_on, hit.alias("_hit"), F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("_lag"))
    spread = spread.withColumn(left_on, F.date_add(F.col(f"_hit.{right_on}"), F.col("_lag"))).where(F.col(arrived_on) <= F.col(left_on))
    aggs = [F.max(F.when(F.col("_lag").between(a, b), F.col("_hit"))).alias(name) for name, (a, b) in windows.items()]
    return left.join(spread.groupBy(*keys, left_on).agg(*aggs), on=[*keys, left_on], how="left")
