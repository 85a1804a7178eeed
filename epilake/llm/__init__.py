"""Operators that prepare text for training language models.

Each module holds one operator: a function over DataFrames with an interface
of its own, and a job that applies it to a folder of Parquet tables.
"""
