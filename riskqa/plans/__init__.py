"""Jobs: each reads the source tables from a data folder and returns its result DataFrame.

Every job has the signature ``job(spark, data_dir)``. Jobs that write tables
also accept ``out_dir``; by default they write under the session's shared folder.
"""
