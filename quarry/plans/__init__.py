"""Ready-made jobs over the company's record tables.

Each job takes a session and the folder holding the tables (one Parquet file
per table, ``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
publish data write into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
