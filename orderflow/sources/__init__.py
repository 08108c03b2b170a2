"""Reading the regional feeds: delivered tables, CSV and Parquet files, and landing them."""
