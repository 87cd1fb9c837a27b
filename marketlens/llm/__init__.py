"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; `queries` applies
them to a folder of tables. Nothing else in the library depends on this subpackage.
"""
