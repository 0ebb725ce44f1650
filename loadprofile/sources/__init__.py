"""Reading and writing tables: Parquet tables by name, CSV files and JDBC."""
