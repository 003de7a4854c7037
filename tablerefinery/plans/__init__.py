"""Jobs for the literacy warehouse, composed from sources, operators and sinks.

Each job takes a SparkSession and the raw data directory, and returns a DataFrame. Jobs that write
tables also accept a `Warehouse`; without one they do a trial run in a new scratch warehouse.
Report logic is implemented as DataFrame transformations, so it also runs on stored tables.
A `.sql` file next to a job holds the equivalent DuckDB query, and the tests compare their results.
"""
