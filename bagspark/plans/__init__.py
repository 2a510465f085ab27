"""Named jobs over a project root of Parquet tables, one per workflow step."""
