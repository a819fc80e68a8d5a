"""Stored tables whose files are sorted by key, with the range of keys that each file holds.

Looking keys up reads only files whose range can hold one, so a small batch of new rows
doesn't cost a scan of a large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS_PER_FILE = 8


def _ranges(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}.ranges/{name}"


def write_by_key(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` to the new folder ``path``, sorted by a whole-number ``key``.

    The ranges are written after the rows, to a folder beside the one that holds ``path``.
    """
    df.repartitionByRange(key).sortWithinPartitions(key).write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(key).alias("low"), F.max(key).alias("high")).coalesce(1).write.parquet(_ranges(path))


def files_with_keys(spark: SparkSession, paths: list[str], keys: DataFrame) -> list[str]:
    """The files of ``paths`` whose range of keys may hold a value of the one column of ``keys``.

    Keys and ranges meet in buckets of equal width, about eight to a file.
    """
    ranges = spark.read.schema("file string, low long, high long").parquet(
        *(_ranges(path) for path in paths)).where("low is not null")
    files, low, high = ranges.agg(F.count(F.lit(1)), F.min("low"), F.max("high")).first()
    if not files:
        return []
    width = (high - low) // (BUCKETS_PER_FILE * files) + 1

    def bucket(column: str) -> Column:
        return F.floor((F.col(column) - low) / width)

    wanted = keys.toDF("key").where(F.col("key").between(low, high)).select(
        bucket("key").alias("bucket")).distinct()
    held = ranges.select("file", F.explode(F.sequence(bucket("low"), bucket("high"))).alias("bucket"))
    return [row.file for row in held.join(wanted, "bucket").select("file").distinct().collect()]


def rows_with_keys(
    like: DataFrame, paths: list[str], key: str, keys: DataFrame
) -> DataFrame:
    """The rows stored in ``paths`` whose ``key`` is in the one column of ``keys``.

    ``like`` has the columns of the table.
    """
    files = files_with_keys(like.sparkSession, paths, keys)
    if not files:
        return like.limit(0)
    stored = like.sparkSession.read.schema(like.schema).parquet(*files)
    return stored.join(keys.toDF(key).distinct(), key, "left_semi").select(like.columns)
