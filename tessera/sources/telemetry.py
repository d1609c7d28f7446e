"""Aircraft state vectors: positional JSON arrays from polls and JSON objects from the message stream."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import lenient_bool, lenient_double, lenient_long

SLOTS = 17

# Declared schema of the polled telemetry table.
TELEMETRY_SCHEMA = (
    "icao24 string, callsign string, origin string, time bigint, contact bigint, longitude double, latitude double, "
    "altitude double, on_ground boolean, velocity double, heading double, vertical_rate double, sensors string, "
    "baro_altitude double, squawk bigint, spi boolean, position_source bigint, time_bq timestamp, "
    "contact_bq timestamp, query_time_bq timestamp"
)

# Declared schema of the realtime (streamed) flight table.
REALTIME_FIELDS = [
    ("icao24", T.StringType()), ("callsign", T.StringType()), ("origin_country", T.StringType()),
    ("time_position", T.LongType()), ("last_contact", T.LongType()), ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()), ("baro_altitude", T.DoubleType()), ("geo_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()), ("velocity", T.DoubleType()), ("heading", T.DoubleType()),
    ("vertical_rate", T.DoubleType()), ("squawk", T.StringType()), ("spi", T.BooleanType()),
    ("position_source", T.LongType()), ("sensor_timestamp", T.TimestampType()),
]


#: Marks a number while it travels through the JSON parser as a string; a private-use character.
NUMBER_MARK = "\uE000"
#: What lies before a number, whole strings included, and the number itself.
NEXT_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def decode_state_vectors(polls: DataFrame) -> DataFrame:
    """One row per positional state array; slots as text (numbers keep their JSON literal).

    ``from_json`` with ``array<array<string>>`` decodes mixed-type arrays without a Python parser. It would
    rewrite numbers (1.50 as 1.5), so they pass it as marked strings. A null or absent ``states`` yields no rows.
    """
    marked = F.regexp_replace("payload", NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')
    parsed = polls.select("poll_id", "query_time",
                          F.from_json(marked, "struct<states: array<array<string>>>").alias("j"))
    exploded = parsed.select("poll_id", "query_time", F.posexplode("j.states").alias("state_index", "s"))
    return exploded.select("poll_id", "query_time", F.col("state_index").cast("bigint"),
                           F.size("s").cast("bigint").alias("slot_count"),
                           *[F.regexp_replace(F.get(F.col("s"), i), f'"{NUMBER_MARK}([^"]*)"|{NUMBER_MARK}', "$1").alias(f"s{i}")
                             for i in range(SLOTS)])


def normalize_states(states: DataFrame, limit_per_poll: int | None = None) -> DataFrame:
    """States of each poll (all, or the first ``limit_per_poll``) in the declared telemetry schema, leniently typed."""
    s = states if limit_per_poll is None else states.filter(F.col("state_index") < limit_per_poll)
    return s.select(
        "poll_id", "state_index",
        F.trim(F.col("s0")).alias("icao24"), F.trim(F.col("s1")).alias("callsign"), F.col("s2").alias("origin"),
        lenient_long("s3").alias("time"), lenient_long("s4").alias("contact"),
        lenient_double("s5").alias("longitude"), lenient_double("s6").alias("latitude"),
        lenient_double("s13").alias("altitude"), lenient_bool("s8").alias("on_ground"),
        lenient_double("s9").alias("velocity"), lenient_double("s10").alias("heading"),
        lenient_double("s11").alias("vertical_rate"), F.col("s12").alias("sensors"),
        lenient_double("s7").alias("baro_altitude"), lenient_long("s14").alias("squawk"),
        lenient_bool("s15").alias("spi"), lenient_long("s16").alias("position_source"),
        F.timestamp_seconds(lenient_long("s3")).alias("time_bq"),
        F.timestamp_seconds(lenient_long("s4")).alias("contact_bq"),
        F.timestamp_seconds(F.col("query_time")).alias("query_time_bq"),
        F.col("query_time"),
    )


def state_messages(states: DataFrame) -> DataFrame:
    """Stream messages from decoded states; states lacking velocity or geo altitude are dropped."""
    s = states.filter(F.col("s9").isNotNull() & F.col("s13").isNotNull())
    return s.select(
        "poll_id", "state_index",
        F.col("s0").alias("icao24"), F.trim(F.col("s1")).alias("callsign"), F.col("s2").alias("origin_country"),
        lenient_long("s3").alias("time_position"), lenient_long("s4").alias("last_contact"),
        lenient_double("s5").alias("longitude"), lenient_double("s6").alias("latitude"),
        lenient_double("s7").alias("baro_altitude"), lenient_double("s13").alias("geo_altitude"),
        lenient_bool("s8").alias("on_ground"), lenient_double("s9").alias("velocity"),
        lenient_double("s10").alias("heading"), lenient_double("s11").alias("vertical_rate"),
        F.col("s14").alias("squawk"), lenient_bool("s15").alias("spi"), lenient_long("s16").alias("position_source"),
        F.timestamp_seconds(F.col("query_time")).alias("sensor_timestamp"),
    )


def message_json(messages: DataFrame) -> Column:
    """One UTF-8 JSON object per message; NULL fields are written as ``null``."""
    fields = [c for c in messages.columns if c not in ("poll_id", "state_index")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse message JSON into the realtime fields plus ``_bad``.

    A message is bad when it is not one JSON object or a present field has a JSON type that does not
    fit its column. Spark's parser rejects such a record and, in permissive mode, reports its text in
    the corrupt-record column; ``squawk`` is read as text so either JSON type fits, and
    ``sensor_timestamp`` is read as text and parsed from ISO-8601 with its offset.
    """
    fields = [T.StructField(n, T.StringType() if n == "sensor_timestamp" else t) for n, t in REALTIME_FIELDS]
    schema = T.StructType(fields + [T.StructField("_corrupt", T.StringType())])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = raw.withColumn("_m", F.from_json("data", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                                                               **strict}))
    is_object = F.ltrim(F.col("data")).startswith("{")
    # Inside brackets, anything before or after the one object makes the array malformed or longer.
    alone = F.size(F.from_json(F.concat(F.lit("["), "data", F.lit("]")), "array<string>", strict)) == 1
    kinds = [(n, "^(STRING|VOID|BIGINT|DOUBLE|DECIMAL.*)$" if n == "squawk" else "^(STRING|VOID)$")
             for n, t in REALTIME_FIELDS if isinstance(t, T.StringType) or n == "sensor_timestamp"]
    variant = F.try_parse_json("data")
    misfit = [F.coalesce(~F.schema_of_variant(F.try_variant_get(variant, f"$.{n}", "variant")).rlike(kind), F.lit(False))
              for n, kind in kinds]
    not_a_number = [F.coalesce(F.isnan(f"_m.{n}"), F.lit(False)) for n, t in REALTIME_FIELDS if isinstance(t, T.DoubleType)]
    bad = (~F.coalesce(is_object & alone, F.lit(False)) | F.col("_m").isNull() | F.col("_m._corrupt").isNotNull()
           | reduce(or_, misfit + not_a_number))
    cols = [F.col(f"_m.{n}").alias(n) for n, _ in REALTIME_FIELDS if n != "sensor_timestamp"]
    cols.append(F.col("_m.sensor_timestamp").try_cast("timestamp").alias("sensor_timestamp"))
    return parsed.select("message_id", "publish_time", "data", *cols, bad.alias("_bad"))


def bounding_box_filter(df: DataFrame, lamin: float = 35, lamax: float = 60, lomin: float = -10, lomax: float = 30,
                        icao24: list[str] | None = None, time_range: tuple[int, int] | None = None) -> DataFrame:
    """States inside an inclusive box, optionally for given aircraft and a time range."""
    for v in (lamin, lamax):
        if not -90 <= v <= 90:
            raise ValueError(f"latitude {v} outside [-90, 90]")
    for v in (lomin, lomax):
        if not -180 <= v <= 180:
            raise ValueError(f"longitude {v} outside [-180, 180]")
    cond = F.col("latitude").between(lamin, lamax) & F.col("longitude").between(lomin, lomax)
    if icao24:
        cond = cond & F.col("icao24").isin(list(icao24))
    if time_range:
        cond = cond & F.col("time").between(time_range[0], time_range[1])
    return df.filter(cond)
