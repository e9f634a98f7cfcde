"""Sources and sinks: Parquet tables, scratch space, HTTP services and relational databases."""
