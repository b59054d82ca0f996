"""Data I/O: declared schemas, Parquet and CSV tables, uploaded files and published outputs."""
