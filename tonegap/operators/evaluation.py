"""Classification metrics computed as DataFrame aggregations.

Everything reduces to one aggregation over the scored rows; the ROC AUC is
exact with ties counted one half, and uses bucketed prefix sums so no single
task sees all distinct scores.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.sinks.tables import materialize

AUC_BUCKETS = 1024


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row with ``tn, fp, fn, tp``."""
    a, p = F.col(actual), F.col(predicted)
    return scored.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def metric_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return {
        "accuracy": F.try_divide((tp + tn).cast("double"), (tn + fp + fn + tp).cast("double")),
        "precision": precision,
        "recall": recall,
        "f1": _safe_ratio(2 * precision * recall, precision + recall),
    }


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from a confusion-matrix row."""
    m = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return counts.select(*[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1")])


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means."""
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    crash = metric_columns(tn, fp, fn, tp)
    normal = metric_columns(tp, fn, fp, tn)  # class 0 as the positive class
    n_sup, c_sup = tn + fp, fn + tp
    total = n_sup + c_sup

    def row(label: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a * n_sup + b * c_sup, total.cast("double")), F.lit(0.0))

    rows = F.array(
        row("Normal", normal["precision"], normal["recall"], normal["f1"], n_sup),
        row("Crash", crash["precision"], crash["recall"], crash["f1"], c_sup),
        row(
            "macro avg",
            (normal["precision"] + crash["precision"]) / 2,
            (normal["recall"] + crash["recall"]) / 2,
            (normal["f1"] + crash["f1"]) / 2,
            total,
        ),
        row(
            "weighted avg",
            weighted(normal["precision"], crash["precision"]),
            weighted(normal["recall"], crash["recall"]),
            weighted(normal["f1"], crash["f1"]),
            total,
        ),
    )
    return counts.select(F.inline(rows))


def roc_auc(scored: DataFrame, actual: str = "actual", score: str = "probability", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC: the chance a random positive outscores a random negative, ties one half.

    Scores are first reduced to one row per distinct value (combined
    map-side).  The count of negatives below each value is a prefix sum: within
    a score bucket by a window, across buckets from a per-bucket total table.
    Bucket edges are approximate quantiles of the distinct scores, so buckets
    hold similar numbers of values however the scores are distributed; at most
    ``buckets - 1`` edges come back to the driver, a size fixed by the
    parameter.  Null when either class is empty.
    """
    s = F.col(score).cast("double")
    per_value = scored.where(F.col(score).isNotNull() & F.col(actual).isNotNull()).groupBy(s.alias("_s")).agg(
        F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) == 0).alias("_neg")
    )
    # One row per distinct score; written once so the quantile pass and the
    # prefix sums do not both recompute the scoring plan.
    per_value = _with_quantile_bucket(materialize(per_value, "auc-scores"), "_s", "_b", buckets)
    below_in_bucket = F.coalesce(
        F.sum("_neg").over(Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    per_value = per_value.withColumn("_below_b", below_in_bucket)
    totals = per_value.groupBy("_b").agg(F.sum("_neg").alias("_neg_b"))
    totals = totals.select(
        "_b",
        F.coalesce(
            F.sum("_neg_b").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before_b"),
    )
    # ``totals`` holds at most ``buckets`` rows: a size fixed by the parameter.
    joined = per_value.join(F.broadcast(totals), "_b")
    below = F.col("_before_b") + F.col("_below_b")
    agg = joined.agg(
        F.sum(F.col("_pos").cast("decimal(18,0)") * (2 * below + F.col("_neg")).cast("decimal(19,0)")).alias("_num"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when(pairs > 0, F.col("_num").cast("double") / (2.0 * pairs))
    return agg.select(
        auc.alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def auc_of_groups(
    scored: DataFrame, keys: list[str], score: str = "probability", actual: str = "actual", buckets: int = 1024
) -> DataFrame:
    """``keys`` and ``auc``: exact ROC AUC of each group, for scores between 0 and 1; null when a class is empty.

    As in ``roc_auc``, negatives below a score are counted within its bucket
    and then across the buckets, but all groups go through in one pass.
    """
    s = F.col(score)
    values = scored.where(s.isNotNull()).groupBy(*keys, s.alias("_s")).agg(
        F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) == 0).alias("_neg")
    )
    values = values.withColumn("_b", F.floor(F.col("_s") * buckets))

    def below(*window_keys: str, order: str) -> Column:
        window = Window.partitionBy(*window_keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_neg").over(window), F.lit(0))

    def twice_won(lower: Column) -> Column:
        return F.col("_pos").cast("decimal(18,0)") * (2 * lower).cast("decimal(19,0)")

    ties = F.col("_pos").cast("decimal(18,0)") * F.col("_neg").cast("decimal(19,0)")
    values = values.withColumn("_won", twice_won(below(*keys, "_b", order="_s")) + ties)
    totals = values.groupBy(*keys, "_b").agg(*[F.sum(c).alias(c) for c in ("_won", "_pos", "_neg")])
    totals = totals.withColumn("_won", F.col("_won") + twice_won(below(*keys, order="_b")))
    pairs = F.sum("_pos").cast("double") * F.sum("_neg").cast("double")
    return totals.groupBy(*keys).agg(F.when(pairs > 0, F.sum("_won").cast("double") / (2 * pairs)).alias("auc"))


def _with_quantile_bucket(values: DataFrame, col: str, out: str, buckets: int) -> DataFrame:
    """Add ``out``: the bucket of ``col`` between approximate quantile edges of its values.

    Buckets are ordered like the values, so equal values share a bucket; the
    lookup is a binary search (``Bucketizer``) on the JVM.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = values.agg(F.percentile_approx(col, probs, 10 * buckets).alias("q")).first()["q"] or []
    edges = sorted({float(e) for e in edges if e is not None and math.isfinite(e)})
    if not edges:
        return values.withColumn(out, F.lit(0.0))
    splits = [-math.inf, *edges, math.inf]
    return Bucketizer(splits=splits, inputCol=col, outputCol=out).transform(values)


def auc_grade(auc: Column) -> Column:
    return (
        F.when(auc > 0.9, F.lit("excellent"))
        .when(auc > 0.8, F.lit("good"))
        .when(auc > 0.7, F.lit("decent"))
    )
