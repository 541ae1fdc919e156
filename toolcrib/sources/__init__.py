"""Reading and writing tables: parquet snapshots, legacy CSV exports, photo files."""
