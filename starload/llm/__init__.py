"""Preparing text corpora for language models: counting, cleaning, deduplicating, mixing and encoding.

Operators take a DataFrame of documents (or messages) and return a DataFrame.
They read only the columns they name, so further columns of any name do no
harm. ``queries`` holds one function per job over a folder of tables.
"""
