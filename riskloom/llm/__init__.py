"""Operators that prepare web documents, chats and embeddings for training language models.

Each module holds one operator (a function from DataFrames to a DataFrame) and the query that applies it to a
folder of tables. Nothing outside this subpackage imports it.
"""
