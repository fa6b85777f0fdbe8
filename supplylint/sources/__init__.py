"""Sources and sinks: Parquet tables, CSV sheet files, workbooks and databases."""
