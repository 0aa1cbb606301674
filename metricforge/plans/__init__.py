"""Complete jobs: each takes ``(spark, data_dir)``, reads the raw tables it needs and returns
the report as a DataFrame (writing published outputs where the job's purpose is to publish)."""
