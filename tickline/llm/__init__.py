"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a thin query that runs
it over a folder of tables. Nothing else in the package imports this subpackage.
"""
