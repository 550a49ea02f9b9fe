"""Named queries: each takes a session and the folder that holds the tables.

These functions fix the parameters of the operators to the project's
standard settings (frames of 7, 14 and 30 bars, a 1,095-day lookback, a
seven-day forecast) and return a DataFrame. Queries whose SQL can state the
result carry it beside them as a constant ending in ``_SQL``; tests run that
SQL in DuckDB over the same tables and compare.
"""
