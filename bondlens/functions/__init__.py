"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the expressions run inside whole-stage code generation on the executors.
"""
