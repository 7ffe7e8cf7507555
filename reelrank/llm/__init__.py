"""Preparing text and vectors for training language models.

Each module holds one operator on DataFrames and the job that applies it to a folder of
``documents``, ``labels`` and ``embeddings`` tables. Nothing outside this package imports it.
"""
