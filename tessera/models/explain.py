"""Per-row explanations of linear models: signed attributions against the training means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_attributions(model: PipelineModel, meta: dict, df: DataFrame, keep: Sequence[str],
                        top_k: int = 5) -> DataFrame:
    """``predicted_price_usd``, ``baseline_prediction`` and the ``top_k`` largest attributions.

    For a linear model on numeric features, attribution_i = w_i * (x_i - mean_i) and the baseline is
    the prediction at the training means, so baseline + sum(attributions) equals the prediction. The
    largest magnitudes come first, ties by feature name; the sort is per row, inside the JVM.
    """
    features, weights, means = meta["features"], meta["coefficients"], meta["training_means"]
    baseline = meta["intercept"] + sum(w * means[f] for f, w in zip(features, weights))
    scored = model.transform(df)
    terms = [F.struct(F.lit(f).alias("feature"),
                      (F.lit(w) * (F.col(f).cast("double") - F.lit(means[f]))).alias("attribution"))
             for f, w in zip(features, weights)]
    ordered = F.array_sort(F.array(*terms), lambda a, b: F.when(F.abs(a["attribution"]) > F.abs(b["attribution"]), -1)
                           .when(F.abs(a["attribution"]) < F.abs(b["attribution"]), 1)
                           .when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0))
    return scored.select(*keep, F.col("prediction").alias("predicted_price_usd"),
                         F.lit(baseline).alias("baseline_prediction"),
                         F.slice(ordered, 1, top_k).alias("top_feature_attributions"))
