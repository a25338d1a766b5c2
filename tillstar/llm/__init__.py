"""Preparation of text corpora for training language models.

Each module holds one job on a table of documents or conversations: an operator with
its own interface, and a function of ``(spark, root)`` that applies it to the tables
stored below ``root``.
"""
