"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; `queries` applies
them to the tables of a data folder. Nothing outside this package imports it.
"""
