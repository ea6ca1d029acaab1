"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
Parquet tables, and returns the result DataFrame; jobs whose output is a table
or files also write it (under ``out_dir`` or a fresh folder below the session's
checkpoint dir) and return what they wrote, read back."""
