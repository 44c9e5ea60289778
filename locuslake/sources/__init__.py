"""Input file readers and the Parquet tables that back the warehouse."""
