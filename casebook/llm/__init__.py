"""Operators that turn a raw text corpus into training data.

Every operator takes and returns DataFrames and works on whole texts. Reports
over the `documents` and `embeddings` tables are in `casebook.llm.queries`.
"""
