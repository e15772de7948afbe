"""Operators for preparing language-model training data: formatting, deduplication,
decontamination, search, filtering, extraction, scoring and packing.

Each module holds one operator, which takes and returns DataFrames, and the query that
applies it to a folder of tables.
"""
