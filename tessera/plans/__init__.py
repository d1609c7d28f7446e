"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the raw tables under ``data_dir`` and
returns a DataFrame; jobs that store stages write them into the dataset's workspace."""
