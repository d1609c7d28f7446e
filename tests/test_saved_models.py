"""Reported metrics against those recomputed with numpy from the saved models' own held-out predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.models import train
from tessera.models.store import load_model
from tessera.plans import airline, market
from tessera.sources.store import Workspace


def scored(ws, name, rows):
    return load_model(ws.model_path(name)).transform(rows)


def check_regression(reported, rows, label):
    data = rows.select(F.col(label).cast("double").alias("y"), F.col("prediction").alias("p")).toPandas()
    y, p = data["y"].to_numpy(), data["p"].to_numpy()
    error = y - p
    log_error = None if min(y.min(), p.min()) <= -1 else np.mean((np.log1p(p) - np.log1p(y)) ** 2)
    expected = {"mean_absolute_error": np.abs(error).mean(), "mean_squared_error": (error ** 2).mean(), "mean_squared_log_error": log_error,
                "median_absolute_error": np.median(np.abs(error)), "r2_score": 1 - (error ** 2).sum() / ((y - y.mean()) ** 2).sum(),
                "explained_variance": 1 - error.var() / y.var()}
    for name, value in expected.items():
        assert reported[name] is None if value is None else reported[name] == pytest.approx(value, rel=1e-6, abs=1e-6), name


def area(y, p):
    """Area under the ROC curve: the share of pairs in the right order, ties counting half."""
    order = np.unique(p, return_inverse=True)[1]
    positive, negative = np.bincount(order[y == 1], minlength=order.max() + 1), np.bincount(order[y == 0], minlength=order.max() + 1)
    below = np.cumsum(negative) - negative
    return (positive * (below + negative / 2)).sum() / (positive.sum() * negative.sum())


def check_classifier(reported, rows, label, score=None):
    score = F.col(score) if score else train.metrics.prob_of_one("probability")
    data = rows.select(F.col(label).cast("double").alias("y"), score.alias("p")).toPandas()
    y, p = data["y"].to_numpy(), data["p"].to_numpy()
    hit, said, clipped = ((p > 0.5) & (y == 1)).sum(), (p > 0.5).sum(), np.clip(p, 1e-15, 1 - 1e-15)
    assert reported["accuracy"] == pytest.approx(((p > 0.5) == (y == 1)).mean())
    assert reported["recall"] == pytest.approx(hit / (y == 1).sum())
    if said:
        assert reported["precision"] == pytest.approx(hit / said)
    assert reported["log_loss"] == pytest.approx(-(y * np.log(clipped) + (1 - y) * np.log(1 - clipped)).mean())
    assert reported["roc_auc"] == pytest.approx(area(y, p), abs=1e-6)
    return data


def test_flight_delays(spark, sf001):
    ws = Workspace(spark, sf001)
    reported = airline.flight_arrival_delay_regression(spark, sf001).first()
    rows = ws.table("flights_cleaned").where("ArrDelay IS NOT NULL")
    held_out = train.hash_split(rows, ["file_name", "line_number"])
    check_regression(reported, scored(ws, "flight_delay_predictor", rows.where(held_out)), "ArrDelay")
    assert reported["r2_score"] > 0.5

    delays = airline.flight_delay_classifier(spark, sf001)
    meta = train.load_meta(spark, ws.model_path("flight_delay_classifier"))
    check_classifier(meta["metrics"], delays.where(held_out), "is_arrival_delayed", "prob_delayed")
    assert delays.count() == ws.table("flights_cleaned").count() and delays.where("predicted_is_arrival_delayed <> (prob_delayed > 0.5)").count() == 0
    assert meta["metrics"]["roc_auc"] > 0.8 and "ArrDelay" not in meta["features"]


def test_delay_histogram(spark, sf001):
    delays = np.array([row[0] for row in spark.read.parquet(f"{sf001}/flight_ops.parquet").select("arr_delay_min").collect()], dtype=float)
    rows = airline.arrival_delay_histogram(spark, sf001).orderBy("bin").collect()
    low, width = delays.min(), (delays.max() - delays.min()) / 50
    bins = np.minimum(np.floor(50 * (delays - low) / (delays.max() - low)), 49).astype(int)
    assert [row["flight_count"] for row in rows] == np.bincount(bins, minlength=50).tolist()
    reach = 1.06 * delays.std(ddof=1) * len(delays) ** -0.2
    for row in rows:
        assert (row["bin_start"], row["bin_end"]) == pytest.approx((low + (row["bin"] - 1) * width, low + row["bin"] * width))
        middle = (row["bin_start"] + row["bin_end"]) / 2
        assert row["density"] == pytest.approx(np.exp(-((delays - middle) / reach) ** 2 / 2).mean() / (reach * np.sqrt(2 * np.pi)), rel=0.01, abs=1e-12)


def test_price_models(spark, sf0001):
    ws = Workspace(spark, sf0001)
    reported = market.price_linear_model(spark, sf0001).first()
    rows = ws.table("price_training_rows")
    check_regression(reported, scored(ws, "bitcoin_combined_predictor", rows.where(train.hash_split(rows, rows.columns))), "price_usd")

    meta = train.load_meta(spark, ws.model_path("bitcoin_combined_predictor"))
    combined = {(row["asset"], row["ingestion_time"]): row for row in scored(ws, "bitcoin_combined_predictor", market.combined_features(ws)).collect()}
    for row in market.price_attributions(spark, sf0001).collect():
        own = combined[row["asset"], row["ingestion_time"]]
        parts = {name: weight * (own[name] - meta["training_means"][name]) for name, weight in zip(meta["features"], meta["coefficients"])}
        assert row["predicted_price_usd"] == pytest.approx(own["prediction"])
        assert row["baseline_prediction"] + sum(parts.values()) == pytest.approx(own["prediction"], abs=1e-6)
        assert [one["attribution"] for one in row["top_feature_attributions"]] == pytest.approx(sorted(parts.values(), key=abs, reverse=True)[:5])

    errors = market.price_prediction_errors(spark, sf0001).toPandas().sort_values(["ingestion_time", "predicted_price_usd"], ascending=[False, True])
    view = market.predictions_view(spark, sf0001).toPandas()
    newest = {row["asset"]: row for row in market.latest_ml_metrics(spark, sf0001).collect()}
    for asset, own in errors.groupby("asset"):
        shown = view[view["asset"] == asset].sort_values(["prediction_time", "predicted_price"], ascending=[False, True])
        assert shown["predicted_price"].tolist() == pytest.approx(own["predicted_price_usd"].tolist()[:25])
        assert shown["average_absolute_error"].tolist() == pytest.approx(own["prediction_error"].tolist()[:25])
        assert newest[asset]["predicted_price"] == pytest.approx(own["predicted_price_usd"].iloc[0])

    reported = market.bar_direction_classifier(spark, sf0001).first()
    rows = market.market.with_held_out_tail(ws.table("bar_features").where("up_next_min IS NOT NULL"))
    check_classifier(reported, scored(ws, "bar_direction_classifier", rows.where("held_out")), "up_next_min")


def test_market_kpis(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/price_ticks.parquet").where("price_usd IS NOT NULL").distinct().toPandas()
    ticks["hour"] = ticks["ingestion_time"].dt.floor("h")
    rows = {(row["asset"], row["window_start"]): row for row in market.market_kpis(spark, sf001).collect()}
    groups = ticks.sort_values(["ingestion_time", "volume_usd_24h"]).groupby(["asset", "hour"])
    assert len(rows) == len(groups)
    for (asset, hour), own in groups:
        row = rows[asset, hour.to_pydatetime()]
        assert row["tick_count"] == len(own)
        assert row["price_deviation"] == (pytest.approx(own["price_usd"].std(), rel=1e-6) if len(own) > 1 else None)
        assert row["volume_trend"] == pytest.approx(own["volume_usd_24h"].iloc[-1] - own["volume_usd_24h"].iloc[0])
