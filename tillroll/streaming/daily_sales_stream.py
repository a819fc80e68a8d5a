"""Keep per-day sales and a running total current as store lines arrive.

Lines are de-duplicated against every line seen before (content hash of the
eleven line columns), parsed to an order day and summed per day in streaming
state.  The state holds one row per day, so each micro-batch emits the
complete day table, which is written as a new version of the day-totals
table.  A late line, whatever its date, updates its own day, and the running
total is taken over the current day table when it is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from tillroll.functions import parse_mdy
from tillroll.operators import normalize, windows
from tillroll.sources.tables import job_root, latest_version
from tillroll.streaming.sources import read_table_stream, row_key


def day_totals_stream(raw: DataFrame) -> DataFrame:
    """Streaming per-day sales over distinct order lines."""
    cols = [
        (F.col(c).try_cast(normalize.LINE_TYPES[c]) if c in normalize.LINE_TYPES
         else F.col(c)).alias(c)
        for c in normalize.LINE_COLUMNS
    ]
    lines = raw.select(*cols)
    unique = lines.withColumn("_line", row_key(lines)).dropDuplicates(["_line"])
    return (
        unique.withColumn("order_day", parse_mdy("order_date"))
        .where(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.sum("sales").alias("daily_sales"))
    )


def start_daily_sales_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the day-totals table current; returns the running query.

    With ``processing_time`` the query keeps running; without it, it
    processes everything available and stops.
    """
    root = out_dir or job_root(spark, "stream_daily_sales", source_dir)
    tables = f"{root}/day_totals"

    def write_version(batch: DataFrame, batch_id: int) -> None:
        # Versions sort by micro-batch; a replayed micro-batch writes an equal table
        # under a new name, so nothing written before is ever replaced.
        batch.write.parquet(f"{tables}/v={batch_id:020d}-{uuid.uuid4().hex[:8]}")

    raw = read_table_stream(spark, source_dir, "store_lines", max_files_per_trigger)
    writer = (
        day_totals_stream(raw)
        .writeStream.outputMode("complete")
        .foreachBatch(write_version)
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def current_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The newest day-totals table under ``root`` with running totals."""
    current = latest_version(spark, f"{root}/day_totals")
    if current is None:
        return spark.createDataFrame([], "order_day date, daily_sales double, "
                                         "cumulative_sales double")
    return windows.cumulative_daily_sales_from(spark.read.parquet(current))


def stream_daily_sales(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the day-totals table from everything available; return days with running totals."""
    root = out_dir or job_root(spark, "stream_daily_sales", source_dir)
    start_daily_sales_stream(spark, source_dir, root, max_files_per_trigger).awaitTermination()
    return current_daily_sales(spark, root)
