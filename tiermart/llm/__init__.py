"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and the
``(spark, data_dir)`` job that runs it over a folder of tables. Nothing outside
this package imports it.
"""
