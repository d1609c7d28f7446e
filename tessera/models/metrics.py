"""Model metrics as Spark aggregates over scored rows.

Metrics take a scored DataFrame, so a fixed score column gives them an exact test. The ROC AUC is
the exact area (ties counted half) from ``BinaryClassificationMetrics`` without down-sampling, which
sorts the distinct scores across the cluster. Curves bin scores to at most 101 thresholds before the
cumulative sums, so their window is tiny whatever the row count.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-15


def prob_of_one(col: str = "probability") -> Column:
    """P(label = 1): the probability vector is indexed by the numeric label value."""
    return vector_to_array(F.col(col))[1]


def classification_metrics(scored: DataFrame, label: str, prob: str, threshold: float = 0.5) -> dict:
    """precision, recall, accuracy, f1_score, log_loss and roc_auc of P(label = 1) scores.

    The label and score are cached as a narrow two-column frame, so the counting pass and the AUC's
    sort do not both recompute the scoring.
    """
    narrow = scored.select(F.col(label).cast("double").alias("y"), F.col(prob).cast("double").alias("p")).persist()
    try:
        return _classification_metrics(narrow, threshold)
    finally:
        narrow.unpersist()


def _classification_metrics(scored: DataFrame, threshold: float) -> dict:
    y, p = F.col("y"), F.col("p")
    pred = (p > threshold).cast("double")
    clipped = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    loss = -F.when(y == 1, F.log(clipped)).otherwise(F.log(1 - clipped))
    r = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.when((pred == 1) & (y == 1), 1).otherwise(0)).alias("tp"),
                   F.sum(F.when((pred == 1) & (y == 0), 1).otherwise(0)).alias("fp"),
                   F.sum(F.when((pred == 0) & (y == 1), 1).otherwise(0)).alias("fn"),
                   F.sum(F.when(pred == y, 1).otherwise(0)).alias("correct"),
                   F.avg(loss).alias("log_loss"), F.min(y).alias("ymin"), F.max(y).alias("ymax")).first()
    n, tp, fp, fn = r["n"], r["tp"] or 0, r["fp"] or 0, r["fn"] or 0
    precision = tp / (tp + fp) if tp + fp else None
    recall = tp / (tp + fn) if tp + fn else None
    f1 = (2 * precision * recall / (precision + recall)
          if precision is not None and recall is not None and precision + recall > 0 else None)
    auc = None
    if n and r["ymin"] != r["ymax"]:
        ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", metricName="areaUnderROC", numBins=0)
        auc = ev.evaluate(scored)
    return {"precision": precision, "recall": recall, "accuracy": (r["correct"] / n) if n else None,
            "f1_score": f1, "log_loss": r["log_loss"], "roc_auc": auc}


CLASSIFICATION_SCHEMA = ("precision double, recall double, accuracy double, f1_score double, log_loss double, "
                         "roc_auc double")
REGRESSION_SCHEMA = ("mean_absolute_error double, mean_squared_error double, mean_squared_log_error double, "
                     "median_absolute_error double, r2_score double, explained_variance double")


def classification_frame(spark, m: dict) -> DataFrame:
    """One-row frame of classification metrics in ``CLASSIFICATION_SCHEMA`` order."""
    cols = ["precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc"]
    return spark.createDataFrame([tuple(m[c] for c in cols)], CLASSIFICATION_SCHEMA)


def regression_frame(spark, m: dict, grade: bool = False) -> DataFrame:
    """One-row frame of regression metrics, optionally with the fit grade of its R^2."""
    cols = ["mean_absolute_error", "mean_squared_error", "mean_squared_log_error", "median_absolute_error",
            "r2_score", "explained_variance"]
    row = tuple(m[c] for c in cols)
    schema = REGRESSION_SCHEMA
    if grade:
        row += (fit_grade(m["r2_score"]),)
        schema += ", fit_grade string"
    return spark.createDataFrame([row], schema)


def exact_median(df: DataFrame, col: str, max_gather: int = 100_000) -> float | None:
    """Exact median of the non-NULL values without gathering them in one place.

    Each round brackets the middle ranks with an approximate quantile pass over the values still in
    the bracket and counts what falls below and inside it, so the bracket shrinks by about the
    sketch's accuracy per round. Once at most ``max_gather`` distinct values remain, their
    ``(value, count)`` pairs reach the driver and the ranks are read off. Heavy ties (one value
    holding many rows) collapse into a single pair, so the driver never holds more than
    ``max_gather`` pairs whatever the row count.
    """
    # Every round re-reads the values; keep the one column at hand instead of recomputing its lineage.
    x = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x")).persist()
    try:
        return _bracketed_median(x, max_gather)
    finally:
        x.unpersist()


def _bracketed_median(x: DataFrame, max_gather: int) -> float | None:
    n = x.count()
    if n == 0:
        return None
    k_lo, k_hi = (n - 1) // 2, n // 2
    lo, hi, below, inside = float("-inf"), float("inf"), 0, n
    accuracy = 10_000
    for _ in range(64):
        sub = x.filter((F.col("x") >= lo) & (F.col("x") <= hi))
        if inside <= max_gather or lo == hi:
            return _median_from_pairs(sub, k_lo - below, k_hi - below)
        a, b = (k_lo - below) / inside, (k_hi - below) / inside
        margin = 3.0 / accuracy
        new_lo, new_hi = sub.agg(F.percentile_approx("x", [max(0.0, a - margin), min(1.0, b + margin)],
                                                     accuracy)).first()[0]
        c = sub.agg(F.count_if(F.col("x") < new_lo).alias("below"),
                    F.count_if((F.col("x") >= new_lo) & (F.col("x") <= new_hi)).alias("inside")).first()
        if below + c["below"] <= k_lo and below + c["below"] + c["inside"] > k_hi:
            shrunk = c["inside"] < inside
            lo, hi, below, inside = new_lo, new_hi, below + c["below"], c["inside"]
            if not shrunk and sub.groupBy("x").count().count() <= max_gather:
                return _median_from_pairs(sub, k_lo - below, k_hi - below)
            accuracy = min(accuracy * 4, 1_000_000) if not shrunk else accuracy
        else:
            accuracy = max(accuracy // 4, 10)
    raise RuntimeError("exact median did not converge")


def _median_from_pairs(sub: DataFrame, a: int, b: int) -> float:
    """Mean of the values at ranks ``a`` and ``b`` (0-based) of ``sub``, from its distinct-value counts."""
    pairs = sorted((r[0], r[1]) for r in sub.groupBy("x").count().collect())
    seen, at_a, at_b = 0, None, None
    for value, count in pairs:
        if at_a is None and seen + count > a:
            at_a = value
        if seen + count > b:
            at_b = value
            break
        seen += count
    return (at_a + at_b) / 2.0


def regression_metrics(scored: DataFrame, label: str, pred: str) -> dict:
    """MAE, MSE, MSLE (NULL when a value is at or below -1), exact median |e|, R^2, explained variance."""
    narrow = scored.select(F.col(label).cast("double").alias("y"), F.col(pred).cast("double").alias("p")).persist()
    try:
        return _regression_metrics(narrow)
    finally:
        narrow.unpersist()


def _regression_metrics(scored: DataFrame) -> dict:
    y, p = F.col("y"), F.col("p")
    e = y - p
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                   F.sum(e * e).alias("sse"), F.var_pop(y).alias("var_y"), F.var_pop(e).alias("var_e"),
                   F.min(F.least(y, p)).alias("lowest"),
                   F.avg(F.pow(F.log1p(p) - F.log1p(y), 2)).alias("msle_raw")).first()
    if not r["n"]:
        return dict.fromkeys(["mean_absolute_error", "mean_squared_error", "mean_squared_log_error",
                              "median_absolute_error", "r2_score", "explained_variance"])
    sst = r["var_y"] * r["n"]
    msle = r["msle_raw"] if r["lowest"] is not None and r["lowest"] > -1 else None
    return {"mean_absolute_error": r["mae"], "mean_squared_error": r["mse"], "mean_squared_log_error": msle,
            "median_absolute_error": exact_median(scored.select(F.abs(e).alias("ae")), "ae"),
            "r2_score": 1 - r["sse"] / sst if sst else None,
            "explained_variance": 1 - r["var_e"] / r["var_y"] if r["var_y"] else None}


def fit_grade(r2: float | None) -> str:
    if r2 is not None and r2 > 0.9:
        return "Excellent"
    if r2 is not None and r2 > 0.7:
        return "Good"
    if r2 is not None and r2 > 0.5:
        return "Moderate"
    return "Weak"


def _threshold_bins(scored: DataFrame, label: str, prob: str, bins: int = 100) -> DataFrame:
    """Per score bin b/bins (b = 0..bins): positives and negatives with score in [b/bins, (b+1)/bins)."""
    p = F.col(prob)
    b0 = F.floor(p * bins)
    b = (F.when(p < b0 / bins, b0 - 1).when(p >= (b0 + 1) / bins, b0 + 1).otherwise(b0))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins))
    y = F.col(label).cast("double")
    return scored.groupBy(b.alias("b")).agg(F.sum(F.when(y == 1, 1).otherwise(0)).alias("pos"),
                                           F.sum(F.when(y == 1, 0).otherwise(1)).alias("neg"))


def threshold_counts(scored: DataFrame, label: str, prob: str, bins: int = 100) -> DataFrame:
    """TP, FP, TN, FN at each threshold t = b/bins present, predicting positive when score >= t."""
    per = _threshold_bins(scored, label, prob, bins)
    w = Window.orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = per.select(
        (F.col("b") / F.lit(float(bins))).alias("threshold"),
        F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"),
        F.sum("pos").over(tot).alias("P"), F.sum("neg").over(tot).alias("N"))
    return out.select("threshold", F.col("tp").cast("bigint").alias("true_positives"),
                      F.col("fp").cast("bigint").alias("false_positives"),
                      (F.col("N") - F.col("fp")).cast("bigint").alias("true_negatives"),
                      (F.col("P") - F.col("tp")).cast("bigint").alias("false_negatives"))


def roc_curve(scored: DataFrame, label: str, prob: str) -> DataFrame:
    c = threshold_counts(scored, label, prob)
    tp, fp, tn, fn = (F.col(x) for x in ("true_positives", "false_positives", "true_negatives", "false_negatives"))
    return c.select("threshold", F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
                    F.try_divide(fp.cast("double"), fp + tn).alias("false_positive_rate"),
                    "true_positives", "false_positives", "true_negatives", "false_negatives").orderBy("threshold")


def pr_curve(scored: DataFrame, label: str, prob: str) -> DataFrame:
    c = threshold_counts(scored, label, prob)
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return c.select("threshold", F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
                    F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
                    "true_positives", "false_positives", "false_negatives").orderBy("threshold")


def best_f1_threshold(pr: DataFrame) -> DataFrame:
    """The curve row with the largest F1, ties by the larger threshold."""
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNotNull() & r.isNotNull() & ((p + r) > 0), 2 * p * r / (p + r))
    return (pr.select("threshold", "precision", "recall", f1.alias("f1_score"))
            .orderBy(F.desc_nulls_last("f1_score"), F.desc("threshold")).limit(1))


def confusion_matrix(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    """Actual x predicted counts, one row per actual class."""
    return (scored.groupBy(F.col(label).cast("bigint").alias("expected_label"))
            .agg(F.count_if(F.col(predicted) == 0).cast("bigint").alias("predicted_0"),
                 F.count_if(F.col(predicted) == 1).cast("bigint").alias("predicted_1")))
