"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and, where it has a
standing job over the stored ``documents`` or ``pages`` table, a function of (spark, data_dir).
"""
