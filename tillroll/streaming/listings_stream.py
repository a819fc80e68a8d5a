"""Clean listings continuously as scraped rows arrive.

The stream applies the same steps as the batch clean-up.  Repeated rows are
dropped against every row seen before, across micro-batches, through a
streaming de-duplication on a content hash; the file sink and the checkpoint
give each cleaned row exactly once in the CSV folder, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import clean
from tillroll.sources.csv import CSV_WRITE_OPTIONS, read_written_csv
from tillroll.sources.schemas import CLEAN_LISTINGS
from tillroll.sources.tables import job_root
from tillroll.streaming.sources import read_table_stream, row_key


def clean_listings_stream(raw: DataFrame) -> DataFrame:
    """Streaming version of :func:`tillroll.operators.clean.clean_listings`."""
    rated = clean.fill_and_rate(raw)
    unique = rated.withColumn("_row", row_key(rated)).dropDuplicates(["_row"]).drop("_row")
    priced = clean.parse_price(unique, "final_price")
    with_qty = clean.add_quantity(priced, key=clean.listing_key(priced))
    return clean.line_total(with_qty)


def start_clean_listings_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming clean-up; returns the running query.

    With ``processing_time`` (for example ``"1 minute"``) the query keeps
    running and picks up new files as they land; without it, it processes
    everything available and stops.
    """
    root = out_dir or job_root(spark, "stream_clean_listings", source_dir)
    raw = read_table_stream(spark, source_dir, "listings", max_files_per_trigger)
    writer = (
        clean_listings_stream(raw)
        .writeStream.format("csv")
        .options(**CSV_WRITE_OPTIONS)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
    )
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start(f"{root}/csv")


def stream_clean_listings(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming clean-up over everything available, then return the CSV rows.

    Re-running resumes from the checkpoint: rows already written are neither
    rewritten nor repeated.
    """
    root = out_dir or job_root(spark, "stream_clean_listings", source_dir)
    start_clean_listings_stream(spark, source_dir, root, max_files_per_trigger).awaitTermination()
    return read_written_csv(spark, f"{root}/csv", CLEAN_LISTINGS)
