"""Operators that prepare text tables as training data for language models.

Every operator takes and returns DataFrames; ``queries`` applies each of them with
production parameters to the tables of a folder.
"""
