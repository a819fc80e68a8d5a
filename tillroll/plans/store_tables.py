"""Load the flat store export and derive the store's normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import normalize
from tillroll.sources.csv import read_csv_encoded
from tillroll.sources.schemas import STORE_LINES
from tillroll.sources.tables import (
    append_rows_once,
    complete_versions,
    create_table_as,
    job_root,
    load_table,
    read_current,
    read_parts,
    read_table,
    run_concurrently,
)

DERIVED = {
    "store_customers": normalize.extract_customers,
    "store_products": normalize.extract_products,
    "store_order_lines": normalize.extract_order_lines,
}


def load_store_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Write ``store_raw`` and the three derived tables; report each table's row count.

    ``store_raw`` replaces any earlier copy: it is written as a new version of
    its folder, and the newest complete version is the table.  A derived table that already
    exists is left as it is (``create_table_as``), so running the
    job twice gives the same tables.  Counts are read from the written tables.
    """
    root = out_dir or job_root(spark, "load_store_tables", source_dir)
    source = read_table(spark, source_dir, "store_lines")
    paths = {name: f"{root}/{name}" for name in ["store_raw", *DERIVED]}

    def write_raw() -> DataFrame:
        return load_table(source, paths["store_raw"])

    def derive(name):
        return lambda: create_table_as(DERIVED[name](source), paths[name])

    # The four writes are independent: the derived tables come from the same input
    # the raw copy holds, so they run as concurrent jobs.
    run_concurrently([write_raw, *[derive(name) for name in DERIVED]])
    tables = {name: read_current(spark, path) for name, path in paths.items()}
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LOAD_STORE_TABLES_SQL = """
SELECT 'store_raw' AS table_name, count(*) AS row_count FROM store_lines
UNION ALL SELECT 'store_customers', count(*) FROM (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM store_lines)
UNION ALL SELECT 'store_products', count(*) FROM (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM store_lines)
UNION ALL SELECT 'store_order_lines', count(*) FROM (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
           sales, quantity, discount, profit FROM store_lines)
"""


def load_store_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load the Windows-1252 CSV export and derive the store tables from it; return the raw rows.

    Headers such as ``Customer ID`` become ``customer_id``.  All four tables are new
    versions under ``out_dir``, where the newest complete version is the table.
    """
    export = normalize.snake_case_columns(read_csv_encoded(spark, csv_path, multi_line=True))
    load_table(export.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                               for f in STORE_LINES.fields]), f"{out_dir}/store_raw")
    raw = read_current(spark, f"{out_dir}/store_raw")
    run_concurrently([lambda name=name, derive=derive: load_table(derive(raw), f"{out_dir}/{name}")
                      for name, derive in DERIVED.items()])
    return raw


def refresh_store_tables(export: DataFrame, folder: str) -> DataFrame:
    """Add what the next sales export brings to the stored tables at ``folder``; report row counts.

    Stored rows stay, so a restated line lies beside its earlier version.  The same
    export again, also after a stop midway, adds nothing that is there already.
    """
    spark = export.sparkSession

    def refresh(name: str) -> tuple[str, int, int, int]:
        held = complete_versions(spark, f"{folder}/{name}")
        before = read_parts(spark, f"{folder}/{name}").count() if held else 0
        append_rows_once(DERIVED[name](export), f"{folder}/{name}")
        after = read_parts(spark, f"{folder}/{name}").count()
        return name, before, after - before, after

    counts = run_concurrently([lambda name=name: refresh(name) for name in DERIVED])
    return spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")
