"""Comma-separated extracts, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridgeline.sources.schemas import struct

# How the source systems write their extracts: a header line, no quoting,
# NULL as an empty field, padding kept.
EXTRACT_OPTIONS = {
    "header": "true",
    "quote": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Bind columns by position and skip the header's names.
    "enforceSchema": "true",
}


def csv_ingest(
    spark: SparkSession, path: str, schema: str | StructType, strict: bool = True
) -> DataFrame:
    """Read one extract (a file, a directory or a glob) with its declared schema.

    Columns bind by position; empty fields become NULL, padding is kept, and
    LF and CRLF line ends both work. With ``strict`` (the default) a line with
    the wrong number of fields or a value that does not parse fails the read;
    otherwise such fields become NULL.
    """
    schema = struct(schema) if isinstance(schema, str) else schema
    return (
        spark.read.schema(schema)
        .options(**EXTRACT_OPTIONS)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )
