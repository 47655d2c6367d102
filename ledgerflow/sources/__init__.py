"""Sources and sinks: Parquet tables, document exports, statement workbooks and CSV reports."""
