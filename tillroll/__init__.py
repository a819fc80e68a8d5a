"""tillroll: retail analytics on Spark DataFrames.

The library cleans a scraped product-listings export, splits a flat store sales
export into customer, product and order-line tables, checks and updates a
four-table shop schema, applies incoming order batches all or nothing, and
reports on revenue, products and customers.  Every operator is a function over
DataFrames built from Spark's own expressions, so Catalyst plans the work and
the cluster runs it.

Subpackages:

* ``functions`` - column expressions (lenient number parsing, dates, money).
* ``sources``   - declared table schemas, CSV and Parquet readers and writers.
* ``operators`` - the DataFrame operators (profiling, cleaning, filters,
  joins, aggregates, rankings, constraints and data changes).
* ``plans``     - complete jobs that read a folder of tables and return a
  report, with SQL stating the result of the ones SQL can express.
* ``streaming`` - Structured Streaming versions of the listings clean-up and
  the daily sales totals.
"""

__version__ = "0.5.0"
