"""Prepare a corpus for training language models: filter, deduplicate, scan, tokenize and pack.

Per-document operators add their results as columns. They preserve all rows and other columns, and
overwrite any input column with the same name as a result. Cross-document operators read only the
columns they specify and return new DataFrames.
"""
