"""Reading and writing: schemas, CSV files, Parquet tables and the shared scratch folder."""
