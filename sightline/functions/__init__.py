"""Column-expression building blocks shared by the reports.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs in the JVM under whole-stage code generation.
"""
