"""Evaluation of scored rows: counts, rates, report and area under the ROC curve.

Every metric comes from one aggregate over the scored rows. The exact ROC
area groups rows by score and needs the number of negatives below each
score: a running total over distinct scores, computed range by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import prefix_sum


def _counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                      F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 1) & (p == 0)).alias("fn"),
                      F.count_if((y == 0) & (p == 0)).alias("tn"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(precision, recall):
    return _ratio(F.lit(2.0) * precision * recall, precision + recall)


def binary_metrics(scored: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; 0 on an empty denominator."""
    c = _counts(scored, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    _f1(precision, recall).alias("f1"))


def metrics_by_group(scored: DataFrame, groups: str, names: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """How well class 1 is found among the rows with each value of each characteristic.

    ``groups`` is a struct column with the fields ``names``. Null is a value of
    its own. ``false_alarm_rate`` is the share of class-0 rows that are predicted as
    class 1; shares are 0 on an empty denominator.
    """
    y, p = F.col(label), F.col(prediction)
    pairs = F.array(*[F.struct(F.lit(n).alias("characteristic"), F.col(groups)[n].cast("string").alias("value"))
                      for n in names])
    counts = (scored.select(y, p, F.inline(pairs)).groupBy("characteristic", "value")
              .agg(F.count(F.lit(1)).alias("enrolments"), F.count_if(y == 1).alias("withdrawn"),
                   F.count_if(p == 1).alias("flagged"), F.count_if((y == 1) & (p == 1)).alias("found")))
    false_alarms = F.col("flagged") - F.col("found")
    return counts.select("characteristic", "value", "enrolments", "withdrawn", "flagged",
                         _ratio(F.col("found"), F.col("flagged")).alias("precision"),
                         _ratio(F.col("found"), F.col("withdrawn")).alias("recall"),
                         _ratio(false_alarms, F.col("enrolments") - F.col("withdrawn")).alias("false_alarm_rate"))


def threshold_table(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Counts, precision, recall and F1 of class 1 at every threshold from 0 to 100 percent.

    A row is class 1 when its score is at least the threshold. Rows are first
    counted by the highest threshold they reach, so only 101 groups are expanded.
    """
    p, near = F.col(score), F.floor(F.col(score) * 100)
    reached = F.when(p >= (near + 1) / 100, near + 1).when(p >= near / 100, near).otherwise(near - 1)
    groups = scored.groupBy(reached.alias("reached")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    above = F.col("reached") >= F.col("threshold_pct")
    counts = (groups.withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
              .groupBy("threshold_pct").agg(*[
                  F.sum(F.when(above == side, F.col(n)).otherwise(0)).alias(name)
                  for name, n, side in (("tp", "pos", True), ("fp", "neg", True), ("tn", "neg", False), ("fn", "pos", False))]))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return counts.select("*", precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, count); an empty cell has count 0."""
    c = _counts(scored, label, prediction)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    rows = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                              F.col(n).cast("long").alias("count")) for a, p, n in cells])
    return c.select(F.inline(rows))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    c = _counts(scored, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    # Class 0 ('Stayed') taken as positive swaps the roles of the cells.
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, total)

    null = F.lit(None).cast("double")

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("class_name"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("Stayed", p0, r0, f0, s0),
        row("Dropped", p1, r1, f1, s1),
        row("accuracy", null, null, _ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total))
    return c.select(F.inline(rows))


SCORE_RANGES = 65_536


def _auc_from_groups(groups: DataFrame, score: str, ranges: Column) -> DataFrame:
    """Area from rows (score, pos, neg): sum of pos * (negatives below + half the ties)."""
    ranked = prefix_sum(groups, [score], weight="neg", out="neg_below", bucket=ranges)
    totals = ranked.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                        F.sum(F.col("pos").cast("double")
                              * (F.col("neg_below").cast("double")
                                 + F.lit(0.5) * F.col("neg").cast("double"))).alias("A"))
    return totals


def _check_two_classes(totals_row) -> None:
    if not totals_row or not totals_row["P"] or not totals_row["N"]:
        raise ValueError("the ROC area needs rows of both labels")


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Exact area under the ROC curve: P(score of a positive > score of a negative), ties half."""
    groups = scored.groupBy(F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # Probabilities lie in [0, 1]: equal-width score ranges are ordered.
    ranges = F.least(F.floor(F.col("_score") * F.lit(SCORE_RANGES)),
                     F.lit(SCORE_RANGES - 1)).cast("long")
    totals = _auc_from_groups(groups, "_score", ranges).first()
    _check_two_classes(totals)
    value = float(totals["A"]) / (float(totals["P"]) * float(totals["N"]))
    return scored.sparkSession.createDataFrame([(value,)], "roc_auc double")


def approx_roc_auc(scored: DataFrame, label: str = "label", score: str = "probability",
                   bins: int = 10_000) -> DataFrame:
    """ROC area from ``bins`` equal-width score bins; rows sharing a bin count as ties."""
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("long")
    groups = scored.groupBy(b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    totals = _auc_from_groups(groups, "_bin", F.col("_bin")).first()
    _check_two_classes(totals)
    value = float(totals["A"]) / (float(totals["P"]) * float(totals["N"]))
    return scored.sparkSession.createDataFrame([(value,)], "roc_auc_approx double")


def course_risk_summary(scored: DataFrame) -> DataFrame:
    """Per course: scored enrolments, mean risk, how many are flagged and how many withdrew."""
    return scored.groupBy("code_module", "code_presentation").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.count_if(F.col("label") == 1).alias("withdrawn"))


# Risk tier bounds on the withdrawal probability: low below the first, high from the second.
RISK_TIER_BOUNDS = (0.30, 0.60)


def risk_tiers(scored: DataFrame, bounds: tuple[float, float] = RISK_TIER_BOUNDS) -> DataFrame:
    """Per course: scored enrolments in the low, medium and high risk tiers, and withdrawals."""
    low, high = bounds
    p = F.col("probability")
    return scored.groupBy("code_module", "code_presentation").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count_if(p < F.lit(low)).alias("low_risk"),
        F.count_if((p >= F.lit(low)) & (p < F.lit(high))).alias("medium_risk"),
        F.count_if(p >= F.lit(high)).alias("high_risk"),
        F.count_if((p >= F.lit(high)) & (F.col("label") == 1)).alias("high_risk_withdrawn"),
        F.count_if(F.col("label") == 1).alias("withdrawn"))
