"""Operators for preparing text corpora: cleaning, de-duplication, scoring, tokenising, packing.

Each module holds one operator with a general interface; :mod:`tripclimate.llm.jobs`
applies the operators to a folder of tables and returns one row per document.
"""
