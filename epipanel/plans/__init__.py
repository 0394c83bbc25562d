"""The analyses, each a job of ``(spark, data_dir)`` returning a DataFrame."""
