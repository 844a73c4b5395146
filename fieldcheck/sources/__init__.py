"""Reading and writing tables: CSV exports, stored Parquet tables and database tables."""
