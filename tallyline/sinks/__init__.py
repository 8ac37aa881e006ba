"""Writers for per-owner output files in xlsx, CSV or Parquet format."""
