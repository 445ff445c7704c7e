"""Drift of model inputs: how far apart the values of a feature lie in two sets of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.sinks.tables import materialize

#: Values are compared to so many decimal places.
PLACES = 9


def feature_drift(reference: DataFrame, others: Mapping[str, DataFrame], features: Sequence[str], name: str = "train") -> DataFrame:
    """One row per feature: its mean in each set, and the distance of each other set from ``reference``.

    The distance is the largest difference, over all values, between the shares
    of the two sets that do not exceed the value (the two-sample
    Kolmogorov-Smirnov statistic).  Nulls are left out; a mean is null for a set
    without values, a distance where either set has none.

    Shares need running counts over all values of a feature.  Distinct values
    are dealt by range, so that each task counts through its own stretch and
    only the totals of the stretches are added up across tasks.
    """
    sets = {name: reference, **others}
    counts = materialize(_value_counts(sets, features), "feature-values")
    stretch, feature = ["feature", "stretch"], Window.partitionBy("feature")
    totals = counts.groupBy(*stretch).agg(*[F.sum(s).alias(s) for s in sets])
    earlier = feature.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *stretch,
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sets],
        *[F.sum(s).over(feature).alias(f"{s}_rows") for s in sets],
    )
    upto = Window.partitionBy(*stretch).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select(*stretch, "value", *sets, *[F.sum(s).over(upto).alias(f"{s}_upto") for s in sets])
    # At most one row per feature and task of the range shuffle.
    running = running.join(F.broadcast(totals), stretch)

    def share(s: str) -> Column:
        return F.try_divide(F.col(f"{s}_before") + F.col(f"{s}_upto"), F.col(f"{s}_rows"))

    found = running.groupBy("feature").agg(
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sets],
        *[F.max(F.abs(share(name) - share(s))).alias(f"{s}_distance") for s in others],
    )
    names = reference.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    return names.join(found, "feature", "left")


def _value_counts(sets: Mapping[str, DataFrame], features: Sequence[str]) -> DataFrame:
    """How often each set has each value of a feature; ``stretch`` numbers the tasks in the order of the values."""
    values = None
    for s, rows in sets.items():
        each = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), PLACES).alias("value")) for c in features])
        one = rows.select(F.lit(s).alias("set"), F.inline(each)).where("value IS NOT NULL")
        values = one if values is None else values.unionByName(one)
    counts = values.groupBy("feature", "value").agg(*[F.count_if(F.col("set") == s).alias(s) for s in sets])
    return counts.repartitionByRange("feature", "value").withColumn("stretch", F.spark_partition_id())
