"""Predefined queries over the shop's tables, grouped by topic.

Each query takes a SparkSession and the data directory containing the tables defined in
`sources.tables`, and returns a DataFrame with amounts as doubles. Queries that write data use a
scratch folder; to keep their output, call the underlying job with your own output path.

Queries that can be expressed in plain SQL have a `.sql` file of the same name alongside them. The
tests run these on DuckDB as reference implementations; see `definitions`.
"""
