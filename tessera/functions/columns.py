"""Column expressions shared by the operators: lenient casts, time zones, rates and names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column) -> Column:
    """Text or number to double; anything that does not convert becomes NULL."""
    return col_(c).try_cast("double")


def lenient_long(c: str | Column) -> Column:
    """Text or number to long, truncating fractions toward zero ('12.7' -> 12); failures are NULL."""
    return col_(c).try_cast("double").try_cast("bigint")


def lenient_bool(c: str | Column) -> Column:
    return col_(c).try_cast("boolean")


def ntz_as_utc(c: str | Column) -> Column:
    """Read a zone-less timestamp as UTC wall-clock time, whatever the session zone is."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col_(c)).cast("timestamp")


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_(c).cast("timestamp_ntz")))


def utc_hour_start(c: str | Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(c)) / 3600) * 3600)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return (micros / F.lit(60_000_000)).cast("bigint")


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """round(100 * n / d, places), half away from zero; NULL when d is 0 or NULL."""
    return F.round(F.try_divide(numerator * F.lit(100.0), denominator), places)


def rate(numerator: Column, denominator: Column, places: int = 3) -> Column:
    return F.round(F.try_divide(numerator.cast("double"), denominator), places)


def churn_summary(label: str = "churn_label") -> list[Column]:
    """``total_users``, ``churned_users`` and ``churn_rate`` of a group; NULL labels count in the total."""
    total = F.count(F.lit(1))
    churned = F.sum(F.col(label)).cast("bigint")
    return [total.alias("total_users"), churned.alias("churned_users"),
            F.round(F.try_divide(churned.cast("double"), total), 3).alias("churn_rate")]


def clean_name(name: str) -> str:
    """Lower case; spaces and hyphens become underscores."""
    return re.sub(r"[ \-]", "_", name.lower())


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its clean name; two columns mapping to one name is an error."""
    names = [clean_name(n) for n in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both become {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def row_checksum(df: DataFrame, double_places: int = 6) -> Column:
    """Order-free checksum of a table: sum of per-row hashes of the row's JSON, as decimal(38,0).

    Doubles are rounded first so that equal values computed along different paths hash alike; the
    JSON form keeps NULL positions distinct, and the decimal sum cannot overflow.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float"):
            c = F.round(c, double_places)
        fields.append(c.alias(f.name))
    h = F.xxhash64(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))
    return F.sum(h.cast("decimal(38,0)"))
