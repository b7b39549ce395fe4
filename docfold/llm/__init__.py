"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing outside this package imports it.
"""
