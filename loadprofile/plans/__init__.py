"""Named jobs and reports.

Each public function takes a SparkSession and the folder holding the input
tables (``meter_days``, ``households``, ``bank_holidays``, ``weather_hourly``,
``resent_days``) and returns a DataFrame.  Where a report's result can be
stated in SQL, a DuckDB query that computes it is kept beside it as a
``*_SQL`` constant; the tests compare the two.
"""
