"""Read the loan book from Parquet or its source database, and validate it."""
