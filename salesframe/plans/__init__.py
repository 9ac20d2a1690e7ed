"""The named jobs. Each takes ``(spark, base_dir)``, where ``base_dir`` holds one
parquet table per raw CRM object, and returns a DataFrame."""
