"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and the job that applies it to a whole table of a data folder.
"""
