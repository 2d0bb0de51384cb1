"""CSV export that round-trips text faithfully.

Fields holding a comma, a double quote or a line break are quoted with
embedded quotes doubled; null is an empty unquoted field; times keep their
microseconds; amounts are plain decimals with two places.  Outer spaces stay,
and empty text is a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


# What a quoted empty field is read as, to tell it from null until it becomes empty text.
_EMPTY = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV part files, replacing any earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with an explicit schema."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue=_EMPTY)
    rows = reader.csv(path)
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns(
        {c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts}
    )
