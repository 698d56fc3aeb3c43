"""Sources and sinks for trip data: Parquet files, tables and message topics."""
