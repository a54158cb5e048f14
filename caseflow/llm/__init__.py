"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table; ``jobs`` has one
function of ``(spark, data_dir)`` per operator that applies it to a whole
table with production parameters.
"""
