"""Scalar logic, written as Spark SQL expressions.

Every function takes SQL strings (usually column names) and returns a SQL string for use in
``selectExpr``, ``where`` or ``functions.expr``. A wide projection therefore needs only one JVM
call per column, and the same expression also works inside a SQL lambda.
"""
