"""Complete jobs over a folder of source tables; each job takes ``(spark, folder)``."""
