"""End-to-end jobs. Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; ``data_dir`` holds one parquet table per name (see ``wayfarer.sources``)."""
