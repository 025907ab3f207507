"""I/O for CSV extracts, the staging layer and atomically published Parquet tables."""
