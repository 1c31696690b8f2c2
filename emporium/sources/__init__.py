"""Sources: raw exports (Parquet or CSV) read as text in file order."""
