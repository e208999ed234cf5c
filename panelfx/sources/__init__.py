"""Sources (parquet tables, raw CSV export lines) and sinks."""
