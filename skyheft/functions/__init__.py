"""Scalar Spark SQL expression builders.

Each function takes Spark SQL expression strings (such as column names) and returns an expression
string for use with ``F.expr``, ``selectExpr`` or ``operators.columns.with_columns``. Strings are used
instead of ``Column`` objects because the tables have hundreds of columns, and a string needs only
one JVM call per expression rather than one per operator.
"""
