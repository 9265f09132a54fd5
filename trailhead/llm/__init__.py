"""Operators that prepare text corpora for model training.

Each module is one operator with a DataFrame interface and a ``*_report``
function of ``(spark, base_dir)`` that applies it to a stored table.
"""
