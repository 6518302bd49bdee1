"""Column expressions shared by the operators.

Everything here builds built-in Spark expressions, so the work stays inside
the JVM and in whole-stage code generation; there are no Python UDFs.
"""
