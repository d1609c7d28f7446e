"""Forecasts of the next close: exact held-out parts, and errors recomputed from the stored predictions."""

import datetime as dt
import random

import numpy as np
import pytest

from tessera.operators.airline import kpi_cards_filtered
from tessera.plans import market
from tessera.sources.store import Workspace


def bars(symbol, count, price):
    """A made-up random walk of one-minute bars."""
    pick = random.Random(symbol)
    for i in range(count):
        price *= 1 + pick.gauss(0, 0.001)
        yield symbol, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), price, price, price, price, 1.0 + pick.random()


def test_forecasts_by_symbol(spark, scratch_dir):
    rows = [*bars("big", 3001, 40_000.0), *bars("small", 1500, 0.02), *bars("few", 5, 1.0), *bars("six", 7, 1.0)]
    rows += [("flat", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), 2.0, 2.0, 2.0, 2.0, 1.0) for i in range(41)]
    schema = "symbol string, datetime timestamp_ntz, Open double, High double, Low double, Close double, Volume double"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch_dir}/price_bars.parquet")
    found = {row["symbol"]: row for row in market.next_close_regression(spark, scratch_dir).collect()}
    assert {symbol: row["held_out_rows"] for symbol, row in found.items()} == {"big": 600, "small": 299, "six": 1, "flat": 8}
    ws = Workspace(spark, scratch_dir)
    predictions = ws.table("next_close_predictions").toPandas()
    training = ws.table("next_close_rows").where("NOT held_out").toPandas()
    for symbol, row in found.items():
        own = predictions[predictions["symbol"] == symbol]
        assert own["bar_time"].min() > training.loc[training["symbol"] == symbol, "bar_time"].max()
        error = own["next_close"] - own["predicted_close"]
        spread = ((own["next_close"] - own["next_close"].mean()) ** 2).sum()
        assert row["mean_absolute_error"] == pytest.approx(error.abs().mean())
        assert row["mean_squared_error"] == pytest.approx((error ** 2).mean())
        assert row["r2_score"] is None if spread == 0 else row["r2_score"] == pytest.approx(1 - (error ** 2).sum() / spread)
        assert row["naive_mean_absolute_error"] == pytest.approx((own["next_close"] - own["close"]).abs().mean())
    for symbol in ("big", "small"):
        assert found[symbol]["mean_absolute_error"] < 2 * found[symbol]["naive_mean_absolute_error"]


def test_direction_model_holds_out_the_newest_fifth(spark):
    rows = spark.createDataFrame([(s, dt.datetime(2024, 1, 1 + i // 5, i % 5)) for s, n in (("a", 23), ("b", 4), ("c", 5)) for i in range(n)],
                                 "symbol string, bar_time timestamp")
    held = market.market.with_held_out_tail(rows).where("held_out").toPandas()
    assert held.groupby("symbol").size().to_dict() == {"a": 4, "c": 1}
    assert held["bar_time"].min() >= np.datetime64("2024-01-01T04")


def test_a_missing_carrier_is_not_all_carriers(spark):
    kpis = spark.createDataFrame([("A", "2024-01"), (None, "2024-01"), (None, "2024-02")], "carrier string, month string").selectExpr(
        "*", "1 AS on_time", "2 AS arr_delay_min", "0 AS cancelled", "0.5D AS load_factor")
    found = {tuple(row)[:2] + tuple(row)[-2:]: row["flights"] for row in kpi_cards_filtered(kpis).collect()}
    assert found[None, None, False, True] == 2 and found[None, None, True, True] == 3 and found[None, "2024-01", True, False] == 2
    assert len(found) == 3 + 2 + 2 + 1
