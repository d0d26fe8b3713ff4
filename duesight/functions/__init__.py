"""Scalar and aggregate Spark SQL expression builders.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``expr``.
Each expression is sent to the JVM in a single call, which keeps wide plans fast to build.
"""
