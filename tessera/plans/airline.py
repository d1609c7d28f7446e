"""Jobs over the on-time CSV lines and the per-flight operations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models import metrics, train
from tessera.models.store import load_meta
from tessera.operators import airline
from tessera.sources import archives, ontime
from tessera.sources.store import Workspace, report
from tessera.sources.tables import scan

LOAD_MONTHS = ((2024, 1), (2024, 3))
REGRESSION_FEATURES = ["DepDelay", "CARRIER", "Distance", "DAY_OF_WEEK"]
CLASSIFIER_FEATURES = ["DepDelay", "CARRIER", "Origin", "Dest", "Distance", "DAY_OF_WEEK"]
CLUSTER_FEATURES = ["DepDelay", "ArrDelay", "Distance"]

# View over the typed flight table: the modelling subset of flights.
FLIGHTS_CLEANED_VIEW = """
SELECT file_name, line_number,
  CASE WHEN Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
       THEN try_to_date(format_string('%04d-%02d-%02d', Year, Month, DayofMonth), 'yyyy-MM-dd') END AS FL_DATE,
  IATA_CODE_Reporting_Airline AS CARRIER, Origin, Dest, DepDelay, ArrDelay, Distance,
  CAST(DayOfWeek AS STRING) AS DAY_OF_WEEK, coalesce(ArrDelay > 15, false) AS is_arrival_delayed
FROM {table} WHERE Cancelled = 0 AND Diverted = 0
"""


def load_flights(ws: Workspace) -> DataFrame:
    """Typed flight table of the January-March 2024 files, replaced on every run."""
    lines = ontime.select_months(scan(ws.spark, ws.data_dir, "ontime_lines"), *LOAD_MONTHS)
    out = ws.save(ontime.parse_ontime(lines), "flights_raw")
    report("ontime_csv_load", rows_loaded=out.count())
    return out


ONTIME_CSV_LOAD_SQL = r"""
WITH l AS (SELECT file_name, line_number, regexp_replace(trim(line), ',$', '') AS line FROM ontime_lines
  WHERE line_number > 1
    AND TRY_CAST(regexp_extract(file_name, 'ontime_(\d{4})_(\d{2})', 1) AS INTEGER) * 100
      + TRY_CAST(regexp_extract(file_name, 'ontime_(\d{4})_(\d{2})', 2) AS INTEGER) BETWEEN 202401 AND 202403),
f AS (SELECT file_name, line_number, regexp_extract_all(line, '(?:^|,)("[^"]*"?|[^,]*)', 1) AS raw FROM l
  WHERE length(line) > 0),
p AS (SELECT file_name, line_number,
    list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN regexp_replace(substr(x, 2), '"$', '') ELSE x END) AS a
  FROM f)
SELECT file_name, line_number,
  TRY_CAST(nullif(a[1], '') AS BIGINT) AS Year,
  TRY_CAST(nullif(a[2], '') AS BIGINT) AS Month,
  TRY_CAST(nullif(a[3], '') AS BIGINT) AS DayofMonth,
  TRY_CAST(nullif(a[4], '') AS BIGINT) AS DayOfWeek,
  CAST(TRY_STRPTIME(nullif(a[5], ''), '%Y-%m-%d') AS DATE) AS FlightDate,
  nullif(a[6], '') AS IATA_CODE_Reporting_Airline,
  TRY_CAST(nullif(a[7], '') AS BIGINT) AS Flight_Number_Reporting_Airline,
  nullif(a[8], '') AS Origin,
  nullif(a[9], '') AS OriginCityName,
  nullif(a[10], '') AS Dest,
  nullif(a[11], '') AS DestCityName,
  nullif(a[12], '') AS CRSDepTime,
  TRY_CAST(nullif(a[13], '') AS DOUBLE) AS DepDelay,
  TRY_CAST(nullif(a[14], '') AS DOUBLE) AS ArrDelay,
  TRY_CAST(nullif(a[15], '') AS DOUBLE) AS Cancelled,
  TRY_CAST(nullif(a[16], '') AS DOUBLE) AS Diverted,
  TRY_CAST(nullif(a[17], '') AS DOUBLE) AS Distance
FROM p
"""

def load_archives(ws: Workspace) -> DataFrame:
    """Typed flight table of all delivered archives, replaced on every run; unusable archives are listed beside it."""
    delivered = scan(ws.spark, ws.data_dir, "ontime_archives")
    ending = F.concat(F.lit("_"), F.col("year"), F.lit("_"), F.col("month"), F.lit(".csv"))
    text = ws.save(archives.unpack_archives(delivered, "archive_id", "content", ending), "ontime_archive_text")
    records = archives.csv_records(text, ontime.ONTIME_COLUMNS)
    flights = ws.save(records.select(
        F.col("archive").alias("archive_id"), "line_number", *[ontime.typed_field(c, F.col(c)).alias(c) for c in ontime.ONTIME_COLUMNS],
    ), "archived_flights")
    skipped = ws.save(text.where(F.col("problem").isNotNull()).select(F.col("archive").alias("archive_id"), "problem"), "skipped_archives")
    report("ontime_archive_load", rows_loaded=flights.count(), archives_skipped=skipped.count())
    return flights


def ontime_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_archives(Workspace(spark, data_dir))


FLIGHTS_CLEANED_SQL = "WITH r AS (" + ONTIME_CSV_LOAD_SQL + """)
SELECT file_name, line_number, TRY_CAST(make_date(Year, Month, DayofMonth) AS DATE) AS FL_DATE,
  IATA_CODE_Reporting_Airline AS CARRIER, Origin, Dest, DepDelay, ArrDelay, Distance,
  CAST(DayOfWeek AS VARCHAR) AS DAY_OF_WEEK, coalesce(ArrDelay > 15, false) AS is_arrival_delayed
FROM r WHERE Cancelled = 0 AND Diverted = 0
"""


def ontime_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_flights(Workspace(spark, data_dir))


def cleaned(ws: Workspace) -> DataFrame:
    load_flights(ws)
    return ws.replace_view("flights_cleaned", FLIGHTS_CLEANED_VIEW.format(table=ws.qualified("flights_raw")))


def flights_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and diverted flights dropped; flight date, weekday text and delay label; a stored view."""
    return cleaned(Workspace(spark, data_dir))


ONTIME_PARSE_REJECTS_SQL = r"""
WITH l AS (SELECT file_name, line_number, regexp_replace(trim(line), ',$', '') AS line FROM ontime_lines
  WHERE line_number > 1
    AND TRY_CAST(regexp_extract(file_name, 'ontime_(\d{4})_(\d{2})', 1) AS INTEGER) * 100
      + TRY_CAST(regexp_extract(file_name, 'ontime_(\d{4})_(\d{2})', 2) AS INTEGER) BETWEEN 202401 AND 202403),
f AS (SELECT file_name, line_number, regexp_extract_all(line, '(?:^|,)("[^"]*"?|[^,]*)', 1) AS raw FROM l
  WHERE length(line) > 0),
p AS (SELECT file_name, line_number, len(raw) AS n,
    list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN regexp_replace(substr(x, 2), '"$', '') ELSE x END) AS a
  FROM f),
c AS (SELECT file_name, line_number, n, list_filter([
      CASE WHEN nullif(a[1], '') IS NOT NULL AND TRY_CAST(nullif(a[1], '') AS BIGINT) IS NULL THEN 'Year' END,
      CASE WHEN nullif(a[2], '') IS NOT NULL AND TRY_CAST(nullif(a[2], '') AS BIGINT) IS NULL THEN 'Month' END,
      CASE WHEN nullif(a[3], '') IS NOT NULL AND TRY_CAST(nullif(a[3], '') AS BIGINT) IS NULL THEN 'DayofMonth' END,
      CASE WHEN nullif(a[4], '') IS NOT NULL AND TRY_CAST(nullif(a[4], '') AS BIGINT) IS NULL THEN 'DayOfWeek' END,
      CASE WHEN nullif(a[5], '') IS NOT NULL AND TRY_STRPTIME(nullif(a[5], ''), '%Y-%m-%d') IS NULL THEN 'FlightDate' END,
      CASE WHEN nullif(a[7], '') IS NOT NULL AND TRY_CAST(nullif(a[7], '') AS BIGINT) IS NULL THEN 'Flight_Number_Reporting_Airline' END,
      CASE WHEN nullif(a[13], '') IS NOT NULL AND TRY_CAST(nullif(a[13], '') AS DOUBLE) IS NULL THEN 'DepDelay' END,
      CASE WHEN nullif(a[14], '') IS NOT NULL AND TRY_CAST(nullif(a[14], '') AS DOUBLE) IS NULL THEN 'ArrDelay' END,
      CASE WHEN nullif(a[15], '') IS NOT NULL AND TRY_CAST(nullif(a[15], '') AS DOUBLE) IS NULL THEN 'Cancelled' END,
      CASE WHEN nullif(a[16], '') IS NOT NULL AND TRY_CAST(nullif(a[16], '') AS DOUBLE) IS NULL THEN 'Diverted' END,
      CASE WHEN nullif(a[17], '') IS NOT NULL AND TRY_CAST(nullif(a[17], '') AS DOUBLE) IS NULL THEN 'Distance' END],
    lambda x: x IS NOT NULL) AS unconverted FROM p)
SELECT file_name, line_number, CAST(n AS BIGINT) AS field_count, n < 17 AS short_row, n > 17 AS long_row, unconverted
FROM c WHERE n <> 17 OR len(unconverted) > 0
"""


def ontime_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the loaded months that the permissive load padded (short), cut (long) or partly blanked
    (values that did not convert), so a load can be audited instead of trusted."""
    lines = ontime.select_months(scan(spark, data_dir, "ontime_lines"), *LOAD_MONTHS)
    return ontime.parse_rejects(lines)


def ontime_file_inventory(spark: SparkSession, data_dir: str, expected: int | None = None) -> DataFrame:
    return ontime.file_inventory(scan(spark, data_dir, "ontime_lines"), expected)


ONTIME_FILE_INVENTORY_SQL = """
WITH f AS (SELECT file_name, count(*)::BIGINT AS line_count, sum(octet_length(encode(line)) + 1)::BIGINT AS byte_count
  FROM ontime_lines GROUP BY file_name)
SELECT file_name, CAST(regexp_extract(file_name, 'ontime_(\\d{4})_(\\d{2})', 1) AS BIGINT) AS year,
  CAST(regexp_extract(file_name, 'ontime_(\\d{4})_(\\d{2})', 2) AS BIGINT) AS month, line_count, byte_count,
  (SELECT count(*) FROM f)::BIGINT AS files_total, true AS count_ok FROM f
"""


def flight_arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of arrival delay; held-out metrics; saved as ``flight_delay_predictor``."""
    ws = Workspace(spark, data_dir)
    rows = cleaned(ws).filter(F.col("ArrDelay").isNotNull())
    model, m, _, meta = train.train_regressor(rows, "ArrDelay", REGRESSION_FEATURES,
                                              train.hash_split(rows, ["file_name", "line_number"]))
    train.store(ws, "flight_delay_predictor", model, meta)
    return metrics.regression_frame(spark, m)


def flight_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic classifier of arrival delay over 15 minutes on pre-arrival features; every flight scored."""
    ws = Workspace(spark, data_dir)
    rows = cleaned(ws)
    model, _, _, meta = train.train_classifier(rows, "is_arrival_delayed", CLASSIFIER_FEATURES,
                                               train.hash_split(rows, ["file_name", "line_number"]))
    train.store(ws, "flight_delay_classifier", model, meta)
    scored = train.score_classifier(model, rows)
    return scored.select("file_name", "line_number", "is_arrival_delayed",
                         (F.col("__prob") > 0.5).alias("predicted_is_arrival_delayed"),
                         F.col("__prob").alias("prob_delayed"))


def _clusters(ws: Workspace) -> DataFrame:
    rows = cleaned(ws).filter(F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull() & F.col("Distance").isNotNull())
    model = train.train_kmeans(rows, CLUSTER_FEATURES, k=5)
    train.store(ws, "flight_clusterer", model, {"features": CLUSTER_FEATURES, "k": 5})
    out = model.transform(rows).select("file_name", "line_number", (F.col("__cluster") + 1).cast("bigint").alias("CENTROID_ID"),
                                       *CLUSTER_FEATURES)
    return ws.save(out, "flight_cluster_assignments")


def flight_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means clusters of standardized delays and distance; each flight's cluster id (1..5)."""
    return _clusters(Workspace(spark, data_dir))


def flight_cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and feature, the mean of the assigned flights in original units.

    Reads the stored assignments of the saved clusterer; clusters first when there are none yet.
    """
    ws = Workspace(spark, data_dir)
    stored = ws.exists("flight_cluster_assignments") and load_meta(spark, ws.model_path("flight_clusterer"))
    assigned = ws.table("flight_cluster_assignments") if stored else _clusters(ws)
    means = assigned.groupBy(F.col("CENTROID_ID").alias("centroid_id")).agg(*[F.avg(c).alias(c) for c in CLUSTER_FEATURES])
    return means.unpivot(["centroid_id"], CLUSTER_FEATURES, "feature", "numerical_value")


# ---------------------------------------------------------------------------------------------------
# Dashboard tables over the operations table


def kpis(ws: Workspace) -> DataFrame:
    return airline.airline_kpis(scan(ws.spark, ws.data_dir, "flight_ops"))


def airline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-flight KPIs, also exported as CSV with a header for the dashboard."""
    ws = Workspace(spark, data_dir)
    out = kpis(ws).select("date", "carrier", "origin", "dest", "on_time", "load_factor", "yield_usd_per_pax_mile",
                          "asm", "casm", "month")
    out.write.mode("overwrite").option("header", True).csv(ws.export_path("airline_kpis"))
    return out


_KPI_CTE = """WITH k AS (SELECT *, CAST(CASE WHEN arr_delay_min <= 15 THEN 1 ELSE 0 END AS BIGINT) AS on_time,
  round_even(passengers::DOUBLE / seats, 3) AS load_factor,
  round_even(revenue_usd / greatest(passengers * distance_miles, 1), 4) AS yield_usd_per_pax_mile,
  CAST(seats * distance_miles AS BIGINT) AS asm, round_even(cost_usd / (seats * distance_miles), 4) AS casm,
  strftime(date, '%Y-%m') AS month FROM flight_ops)
"""

AIRLINE_KPIS_SQL = _KPI_CTE + """SELECT date, carrier, origin, dest, on_time, load_factor, yield_usd_per_pax_mile, asm, casm, month FROM k"""


def carrier_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline.on_time_rate(kpis(Workspace(spark, data_dir)))


CARRIER_ON_TIME_RATE_SQL = _KPI_CTE + "SELECT carrier, 100 * avg(on_time) AS on_time_pct FROM k GROUP BY carrier"


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline.daily_delay_trend(scan(spark, data_dir, "flight_ops"))


DAILY_DELAY_TREND_SQL = """WITH d AS (SELECT date, avg(arr_delay_min) AS arr_delay_min FROM flight_ops GROUP BY date)
SELECT date, arr_delay_min, CASE WHEN count(*) OVER w = 7 THEN avg(arr_delay_min) OVER w END AS rolling_avg_delay
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) ORDER BY date"""


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline.histogram(scan(spark, data_dir, "flight_ops"), "arr_delay_min", 50)


def delay_share_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline.share_in_range(scan(spark, data_dir, "flight_ops"), "arr_delay_min", -5, 15)


DELAY_SHARE_IN_RANGE_SQL = """SELECT count(*) FILTER (WHERE arr_delay_min BETWEEN -5 AND 15)::BIGINT AS flights_in_range,
  count(*)::BIGINT AS total_flights, 100.0 * count(*) FILTER (WHERE arr_delay_min BETWEEN -5 AND 15) / count(*) AS percent_in_range
FROM flight_ops"""


def top_routes_by_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline.top_routes(kpis(Workspace(spark, data_dir)), 15)


TOP_ROUTES_BY_LOAD_FACTOR_SQL = _KPI_CTE + """SELECT origin || ' - ' || dest AS route, avg(load_factor) AS load_factor
FROM k GROUP BY 1 ORDER BY load_factor DESC NULLS LAST, route LIMIT 15"""


def cost_vs_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline.cost_vs_revenue(kpis(Workspace(spark, data_dir)))


COST_VS_REVENUE_POINTS_SQL = _KPI_CTE + """SELECT revenue_usd, cost_usd, casm,
  least((SELECT min(cost_usd) FROM flight_ops), (SELECT min(revenue_usd) FROM flight_ops)) AS line_min,
  greatest((SELECT max(cost_usd) FROM flight_ops), (SELECT max(revenue_usd) FROM flight_ops)) AS line_max FROM k"""


def kpi_cards(spark: SparkSession, data_dir: str, carriers: list[str] | None = None,
              months: list[str] | None = None) -> DataFrame:
    return airline.kpi_cards(kpis(Workspace(spark, data_dir)), carriers, months)


KPI_CARDS_SQL = _KPI_CTE + """SELECT carrier, month, count(*)::BIGINT AS flights, 100 * avg(on_time) AS on_time_pct,
  avg(arr_delay_min) AS avg_arr_delay, 100 * avg(cancelled) AS cancel_pct,
  sum(load_factor::DECIMAL(18, 3))::DOUBLE / count(load_factor) AS load_factor
FROM k GROUP BY carrier, month"""


def kpi_cards_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI cards for every filter setting of the dashboard; NULL stands for all carriers or months."""
    return airline.kpi_cards_filtered(kpis(Workspace(spark, data_dir))).drop("all_carriers", "all_months")


KPI_CARDS_FILTERED_SQL = _KPI_CTE + """SELECT carrier, month, count(*)::BIGINT AS flights, 100 * avg(on_time) AS on_time_pct,
  avg(arr_delay_min) AS avg_arr_delay, 100 * avg(cancelled) AS cancel_pct,
  sum(load_factor::DECIMAL(18, 3))::DOUBLE / count(load_factor) AS load_factor
FROM k GROUP BY CUBE (carrier, month)"""
