"""Operators that prepare text for training language models: cleaning, deduplication, scoring, tokens.

Each operator takes DataFrames and column names and returns a DataFrame; ``jobs`` applies them to
the tables of a source folder.
"""
