"""CSV exports with a header line, read so that every value comes back as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for quoted empty text while a file is parsed, so that it stays apart from a missing value; a private-use character.
EMPTY_TEXT = "\uE001"
#: How the files are written: quotes are doubled inside quotes, nothing is trimmed, and only text that is there is quoted when empty.
DIALECT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "lineSep": "\n", "nullValue": "", "encoding": "UTF-8"}


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A typed table from the CSV files at ``path``; quoted values may hold line breaks, quotes and backslashes.

    An unquoted empty field is NULL and a quoted one empty text. The header must name the columns of ``schema`` in their
    order, and a value of another type is an error, so that a changed export is noticed. One file is one task:
    let large exports come in several files.
    """
    options = DIALECT | {"multiLine": "true", "emptyValue": EMPTY_TEXT, "enforceSchema": "false", "mode": "FAILFAST"}
    table = spark.read.schema(schema).options(**options).csv(path)
    texts = [name for name, kind in table.dtypes if kind == "string"]
    return table.withColumns({name: F.when(F.col(name) == EMPTY_TEXT, "").otherwise(F.col(name)) for name in texts})
