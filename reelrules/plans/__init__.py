"""End-to-end jobs. Each public job takes a SparkSession and the folder holding the source
tables, and returns a DataFrame; jobs that load or publish tables write them under the
session's shared folder (``spark.checkpoint.dir``)."""
