"""Jobs: the operators composed over stored tables, with their writes.

Each function of the form ``name(spark, data_dir)`` runs one job over the
tables of a folder of ``<table>.parquet`` files and returns its result as a
DataFrame.  Jobs that write keep their output below the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
