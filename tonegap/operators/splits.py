"""Train/test splits: chronological per series and seeded stratified.

The stratified split needs an exact quota per class, i.e. a rank over a whole
class.  A class can hold almost every row, so ranking it in one window
partition would put it in one task.  Instead rows get a seeded hash in
``[0, 1)``, a small per-class histogram over ``buckets`` hash ranges gives each
bucket's starting rank, and rows are ranked only within their own bucket.
The result is the exact global rank, computed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_FRACTION = 0.2
SEED = 42
TRAIN_FRACTION = 0.8
BUCKETS = 1024


def chronological_split(frame: DataFrame, order_col: str = "date", train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Per series, the first ``floor(n * train_fraction)`` rows in time train, the rest test."""
    w = Window.partitionBy("series_id").orderBy(order_col)
    n = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    pos = F.row_number().over(w)
    return frame.withColumn(
        "split", F.when(pos <= F.floor(n * train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def seeded_uniform(seed: int, keys: Sequence[str]):
    """A pseudo-random number in ``[0, 1)`` fixed by the seed and the row key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def exact_rank_within(frame: DataFrame, group: str, keys: Sequence[str], seed: int, buckets: int = BUCKETS) -> DataFrame:
    """Add ``_rank`` (1-based), the position of each row in its ``group`` when rows
    are ordered by ``(seeded hash, keys)``, and ``_group_size``.

    Only one bucket of a group is ever sorted together.
    """
    u = seeded_uniform(seed, keys)
    tagged = frame.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * buckets).cast("int"))
    hist = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    cum = hist.select(
        group,
        "_bucket",
        (F.sum("_in_bucket").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_in_bucket")).alias("_before"),
        F.sum("_in_bucket").over(Window.partitionBy(group)).alias("_group_size"),
    )
    within = Window.partitionBy(group, "_bucket").orderBy("_u", *keys)
    ranked = tagged.withColumn("_rank_in_bucket", F.row_number().over(within))
    # ``cum`` has at most (groups x buckets) rows, a size fixed by the parameters.
    joined = ranked.join(F.broadcast(cum), [group, "_bucket"])
    return joined.withColumn("_rank", F.col("_before") + F.col("_rank_in_bucket")).drop(
        "_u", "_bucket", "_rank_in_bucket", "_before"
    )


def stratified_split(
    frame: DataFrame,
    label: str = "did_crash",
    keys: Sequence[str] = ("series_id", "date"),
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Seeded split with exactly ``ceil(k * test_fraction)`` test rows in each class of size ``k``.

    The choice depends only on the seed and the row keys, not on row order or
    partitioning.
    """
    ranked = exact_rank_within(frame, label, keys, seed, buckets)
    # Decimal arithmetic keeps ceil(k * 0.2) exact (a double product can land just above an integer).
    quota = F.ceil(F.col("_group_size") * F.lit(Decimal(str(test_fraction))))
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_rank", "_group_size"
    )


def holdout_quota(k: int, test_fraction: float = TEST_FRACTION) -> int:
    """Number of test rows for a class of ``k`` rows."""
    return math.ceil(Decimal(k) * Decimal(str(test_fraction)))
