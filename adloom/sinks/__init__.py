"""Writers for CSV extracts, the staging area, Parquet tables and SQL warehouses."""
