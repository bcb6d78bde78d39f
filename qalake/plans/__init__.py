"""End-to-end jobs. Each job takes a SparkSession and the folder that holds the raw
tables (``<table>.parquet``) and returns a DataFrame; jobs with side effects write
under a fresh run folder in the shared checkpoint folder and return what they read
back."""
