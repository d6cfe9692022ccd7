"""Sources and sinks: Parquet tables, CSV files and the delivered booking feed."""
