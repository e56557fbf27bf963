"""Preparation of text corpora for training language models.

Each module holds one operation as a function of DataFrames; ``jobs`` applies them to the tables
of a data folder (``documents``, ``embeddings``, ``pages``). Nothing outside this package imports
it, so a deployment that only analyses crash records can leave it out.
"""
