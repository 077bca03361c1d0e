"""Reports and jobs over a data directory; each report takes ``(spark, data_dir)``."""
