"""Preparation of text corpora for training language models.

One module per operation.  Each takes and returns DataFrames; Spark partitions
and shuffles the work, and text kernels run on Arrow batches inside the tasks.
"""
