"""Column -> Column expressions, all built from Spark's own functions.

Nothing here is a Python UDF: every expression compiles into whole-stage
generated code on the executors.
"""
