"""Batch jobs.

A job takes a SparkSession and the input table directory and returns a DataFrame. Its logic is a
DataFrame transformation in the same module, and a `.sql` file of the same name gives the
equivalent query in plain SQL. Jobs that write tables put them in `output_dir`, by default a new
directory under `spark.checkpoint.dir`, and return the written data.
"""
