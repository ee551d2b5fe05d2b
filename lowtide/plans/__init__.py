"""Jobs and reports, each callable as ``job(spark, data_dir, settings)``."""
