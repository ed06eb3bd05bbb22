"""Prepare text corpora for language model training. Nothing else in the library depends on this package.

*Documents* are rows with an integer `doc_id` and a string `text`. An operator that adds columns to documents
overwrites input columns with the same names and passes all other columns through unchanged.
"""
