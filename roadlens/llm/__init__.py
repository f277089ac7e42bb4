"""Operators for preparing language-model training data.

Each module holds one operator with its own interface, and a function of
``(spark, data_dir)`` that applies it to a whole table.  Nothing outside this
package imports it.
"""
