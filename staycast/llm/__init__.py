"""Operators that transform a table of documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` (integer) and ``text`` columns. It reads only its
declared input columns and returns its own output schema, so extra columns cannot cause name
collisions. ``queries`` applies each operator to a directory of Parquet tables.
"""
