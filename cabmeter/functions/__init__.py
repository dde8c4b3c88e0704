"""Column expressions: trip features, named quality rules, the fare model and metrics.

All are built from Spark built-in functions so they run inside whole-stage code
generation; none is a Python UDF.
"""
