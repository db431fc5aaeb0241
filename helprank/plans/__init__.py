"""End-to-end batch jobs.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that write
output also take a `root` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
