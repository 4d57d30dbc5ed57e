"""Prebuilt batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same one overwrites or resumes the existing output.
"""
