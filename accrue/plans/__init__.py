"""Jobs: each query function takes ``(spark, source_dir)`` and returns a DataFrame."""
