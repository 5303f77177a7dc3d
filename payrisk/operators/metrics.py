"""Classifier evaluation on labelled predictions.

Every metric comes from one grouped pass: confusion counts are sums of 0/1
flags, so they combine map-side and the shuffle carries one row per model and
task. The exact ROC AUC groups rows by (model, probability) first, then counts
the negatives below each probability over ranges of the order, so no task holds
all probabilities of a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.running import running_totals, stored


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str = "label", decision: str = "prediction", group: str = "model_name") -> DataFrame:
    """tp, fp, fn and tn per group, class 1 positive."""
    y = F.col(label).cast("int")
    p = F.col(decision).cast("int")
    return df.groupBy(group).agg(
        F.sum(((y == 1) & (p == 1)).cast("bigint")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("bigint")).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("bigint")).alias("fn"),
        F.sum(((y == 0) & (p == 0)).cast("bigint")).alias("tn"),
    )


def binary_metrics(counts: DataFrame, group: str = "model_name") -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 from confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        F.col(group),
        safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_div(tp, tp + fp).alias("precision"),
        safe_div(tp, tp + fn).alias("recall"),
        safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "probability", group: str = "model_name") -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; null when a class is absent.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2), divided
    by P * N.
    """
    y = F.col(label).cast("int")
    per_score = df.groupBy(group, score).agg(
        F.sum((y == 1).cast("bigint")).alias("pos"),
        F.sum((y == 0).cast("bigint")).alias("neg"),
    )
    # Negatives below a score, counted on from the groups before; a group's least such count is where it begins.
    totals = running_totals(per_score, [group, score], "neg", "below").groupBy(group).agg(
        F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / 2.0)).alias("_area"),
        F.min("below").cast("double").alias("_begin"),
        F.sum("pos").cast("double").alias("_p"),
        F.sum("neg").cast("double").alias("_n"),
    )
    area = F.col("_area") - F.col("_p") * F.col("_begin")
    return totals.select(F.col(group), F.when((F.col("_p") > 0) & (F.col("_n") > 0), area / (F.col("_p") * F.col("_n"))).alias("auc"))


def precision_recall_curve(df: DataFrame, label: str = "label", score: str = "probability", group: str = "model_name") -> DataFrame:
    """Precision and recall when everything from each distinct score up counts as positive, with average precision.

    Recall and average precision are null for a group without positives.
    """
    y = F.col(label).cast("int")
    per_score = df.groupBy(group, score).agg(F.count("*").alias("_rows"), F.count_if(y == 1).alias("_pos"))
    below = running_totals(running_totals(per_score, [group, score], "_rows", "_rows_below"), [group, score], "_pos", "_pos_below")
    totals = below.groupBy(group).agg(
        (F.min("_rows_below") + F.sum("_rows")).alias("_rows_end"), (F.min("_pos_below") + F.sum("_pos")).alias("_pos_end"), F.sum("_pos").alias("_positives")
    )
    curve = stored(
        below.join(totals, group).select(
            group,
            F.col(score).alias("threshold"),
            (F.col("_rows_end") - F.col("_rows_below")).alias("predicted_positive"),
            (F.col("_pos_end") - F.col("_pos_below")).alias("true_positive"),
            "_pos",
            F.when(F.col("_positives") > 0, F.col("_positives").cast("double")).alias("_positives"),
        ).withColumn("precision", F.col("true_positive") / F.col("predicted_positive")),
        "precision_recall",
    )
    average = curve.groupBy(group).agg(F.sum(F.col("_pos") / F.col("_positives") * F.col("precision")).alias("average_precision"))
    return curve.join(average, group).select(
        group, "threshold", "predicted_positive", "true_positive", "precision", (F.col("true_positive") / F.col("_positives")).alias("recall"), "average_precision"
    )


def classification_report(counts: DataFrame, group: str = "model_name") -> DataFrame:
    """Per-class rows '0' and '1' plus 'accuracy', 'macro avg' and 'weighted avg'."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    s1, s0 = tp + fn, tn + fp
    p1, r1, f1_1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn), safe_div(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp), safe_div(2 * tn, 2 * tn + fn + fp)
    acc = safe_div(tp + tn, total)

    def weighted(a: Column, b: Column) -> Column:
        return safe_div(a * s0 + b * s1, total)

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return counts.select(F.col(group), F.inline(rows))


def best_by(metrics: DataFrame, metric: str, order: list[str], group: str = "model_name") -> DataFrame:
    """The group with the largest ``metric``; the earlier one in ``order`` wins a tie."""
    position = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(group))
    position = F.when(position == 0, F.lit(len(order) + 1)).otherwise(position)
    return metrics.orderBy(F.desc(metric), position, F.col(group)).limit(1).select(group, metric)


def calibration(scores: DataFrame, bands: int = 10, group: str = "model_name") -> DataFrame:
    """Predicted against observed positives in equal ``bands`` of probability, and the group's Brier score.

    The lower edge belongs to a band. Edges are compared as the doubles that their decimals stand for,
    so 0.3 is in the band from 0.3 on. Sums per band are all that is shuffled.
    """
    p, y = F.col("probability"), F.col("label")
    band = F.size(F.filter(F.array(*[F.lit(i / bands) for i in range(1, bands)]), lambda edge: edge <= p))
    sums = scores.groupBy(group, band.alias("band")).agg(F.count("*").alias("rows"), F.sum(p).alias("_p"), F.sum(y).alias("_y"), F.sum((p - y) * (p - y)).alias("_error"))
    whole = Window.partitionBy(group)
    brier = F.sum("_error").over(whole) / F.sum("rows").over(whole)
    return sums.select(group, "band", "rows", (F.col("_p") / F.col("rows")).alias("mean_probability"), (F.col("_y") / F.col("rows")).alias("high_risk_share"), brier.alias("brier_score"))
