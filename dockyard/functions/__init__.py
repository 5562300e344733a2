"""Column-expression builders: pure functions from Columns to Columns.

Everything here is a composition of ``pyspark.sql.functions`` built-ins, so it
stays inside whole-stage code generation.
"""
