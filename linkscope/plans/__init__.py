"""Named jobs over a folder of input tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a DataFrame. Jobs whose purpose is to
write a table write it under the session's checkpoint root and return what
they read back. Where plain SQL over the input tables states the same result,
the SQL sits next to the job as a constant named for what it computes.
"""
