"""Whole batch jobs. Each takes a session and locations, and publishes its output only when complete.

The arguments that name inputs mean the same in every job:

``store``    the document store, or for jobs that only read it, a Parquet table in its layout
``ledger``   the key map and hash ledger
``config``   a folder of hand-kept text files, or a Parquet table of their lines
``models``   a Parquet table of linear text models, or the output of a job that trains one
``output``   a folder of the job's own, in which every run adds a version
"""
