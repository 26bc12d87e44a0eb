"""Operators that prepare text corpora for language-model training.

Each module holds one operator working on DataFrames; ``queries`` applies them
to the tables of a source folder.  Texts are read by Spark, and the per-text
work runs in Arrow batches: ``textarrays`` turns a whole column of texts into
arrays of words and hashes, so no Python code runs per word.
"""
