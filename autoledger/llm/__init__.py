"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator and the job that applies it to a whole table.
"""
