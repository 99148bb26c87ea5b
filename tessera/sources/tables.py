"""Readers for the raw inputs: Parquet tables and headed CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Stand-in the CSV reader gives a quoted empty field ("") so that it stays
# distinct from an empty, unquoted field, which is null.
_EMPTY_MARK = "\u0000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a folder of headed, comma-separated UTF-8 files.

    With a schema, fields are typed without an inference pass (the right
    choice at scale); without one the types are inferred. An empty, unquoted
    field reads as null and a quoted empty field (``""``) as empty text;
    timestamps without an offset are read as UTC. Files are split across
    tasks unless ``multiline`` is set for exports whose quoted text holds line
    breaks (such files are read whole, one task per file).
    """
    reader = (spark.read.option("header", "true").option("encoding", "UTF-8")
              .option("multiLine", str(multiline).lower()).option("escape", '"')
              .option("emptyValue", _EMPTY_MARK)
              .option("timeZone", "UTC").option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])

