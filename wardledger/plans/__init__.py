"""Batch jobs, grouped by subject area.

Transformations take and return DataFrames, so they are independent of the data source. Each area's `jobs`
module holds the entry points `(spark, data_dir, ...) -> DataFrame`, which only read an extract directory and
write results. Jobs that write tables take a `location`, which defaults to scratch space.

Jobs that can be expressed in SQL have a DuckDB file of the same name alongside them, and the tests compare results.
"""

from datetime import date

# The date the extracts were taken, used as the default run date for jobs.
EXTRACT_DATE = date(2025, 1, 1)
