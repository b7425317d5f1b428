"""Ready-made jobs over the standard raw tables.

Every job is a function ``(spark, folder) -> DataFrame`` where ``folder`` holds the raw
tables as ``<table>.parquet``.  Jobs that write (text folders, labelled folders, alert
tables, streaming sinks) write under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
