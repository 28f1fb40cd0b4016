"""Headed CSV input and output that round-trips text, nulls and money exactly.

Writing quotes with ``"`` and keeps outer spaces; a null is an empty field
and an empty string is ``""``. Reading uses the declared types, never inferred
ones, finds the columns by their names in the header, allows quoted newlines
and fails on the first value that does not parse.

Spark's reader turns both an empty field and ``""`` into null. To keep the
empty string, the reader maps ``""`` to a NUL character first and the
string columns turn it back into ``""`` (so a text that is exactly one NUL
character does not survive; such text is not valid in any of the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EMPTY_MARK = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    # Files with newlines in their text cannot be split, so none may be large.
    "maxRecordsPerFile": "1000000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "emptyValue": _EMPTY_MARK,
}


def plain_money(frame: DataFrame) -> DataFrame:
    """Double columns as two-place decimals, so money never prints as 1.5E7."""
    return frame.select(
        *[
            F.col(f.name).cast("decimal(38,2)").alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in frame.schema.fields
        ]
    )


def write_csv(frame: DataFrame, path: str, single_file: bool = False, compression: str | None = None) -> None:
    """Write a headed CSV output at ``path``, replacing what was there.

    With ``single_file`` the rows go to one file in the frame's order
    (meant for small, sorted results such as a top-k report). ``compression``
    names a codec such as gzip; the readers here recognise it.
    """
    out = plain_money(frame)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path, compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame:
    """The columns of ``schema`` from a headed CSV output, found by their names in the header.

    They may stand in any order, with others between them, which are left out.
    Fails when the path is missing, when a column is, when files of one output
    have different headers, or when a value does not parse. Any text may hold
    newlines.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", "true")
    declared = {f.name.lower(): f for f in schema.fields}
    header = reader.csv(path).columns or schema.fieldNames()  # reads the first row only; an output may have none
    if missing := declared.keys() - {name.lower() for name in header}:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    as_stored = [declared.get(name.lower(), T.StructField(name, T.StringType())) for name in header]
    raw = reader.schema(T.StructType(as_stored)).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
