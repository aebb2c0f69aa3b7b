"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents, conversations or
embeddings, and the job that applies it to a folder of tables.
"""
