"""Preparation of text corpora for training language models.

Operators take DataFrames and return DataFrames; ``jobs`` applies them to the
tables of a folder.
"""
