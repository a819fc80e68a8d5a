"""File stream sources for the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import is_directory, table_path


def read_table_stream(spark: SparkSession, source_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` with its declared schema.

    A table stored as a folder is streamed as new files land in it; a table
    stored as a single file is picked out of its folder by name.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def row_key(df: DataFrame, columns: list[str] | None = None) -> F.Column:
    """SHA-256 of a row's exact content, used as a compact de-duplication key.

    Values are encoded as JSON with timestamps as epoch microseconds and negative
    zero as zero, so rows have the same encoding exactly when they are equal.
    Streaming state then holds 32 bytes per row instead of the row itself.
    """
    cols = columns or df.columns
    types = dict(df.dtypes)
    parts = [
        (F.unix_micros(F.col(c)) if types[c] == "timestamp"
         else F.col(c) + F.lit(0.0) if types[c] == "double" else F.col(c)).alias(c)
        for c in cols
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256))
