"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame; the
functions taking ``(spark, folder)`` apply one operator to the whole table it
is meant for.
"""
