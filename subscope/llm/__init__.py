"""Preparation of text corpora for language-model training.

Each module holds one operator on plain DataFrames of documents; ``queries``
applies them to a folder of tables. Text work runs in Arrow batches inside
Spark tasks, with the words of a whole batch hashed at once by numpy.
"""
