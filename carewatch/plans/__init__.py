"""Whole jobs and reports over a dataset folder.

Each function takes a Spark session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write
outputs put them in a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
