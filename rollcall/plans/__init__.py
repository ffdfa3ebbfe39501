"""Named jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` -- a session and a folder holding one
``<table>.parquet`` per input table -- plus keyword parameters with the
defaults a daily run uses, and returns a DataFrame.  Jobs that maintain stored
tables write them under a fresh folder below ``spark.checkpoint.dir``.
"""
