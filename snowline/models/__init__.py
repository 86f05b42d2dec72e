"""Models that are trained with Spark ML, stored as small Parquet tables and scored with native expressions."""
