"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface and a small query
function of ``(spark, data_dir)`` that applies it to a whole input table.
"""
