"""Data I/O: source schemas, the raw CSV zone, the Parquet lake and persisted tables."""
