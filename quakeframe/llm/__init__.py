"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Nothing outside this subpackage imports it.
"""
