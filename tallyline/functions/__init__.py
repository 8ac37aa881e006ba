"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL strings for ``selectExpr``, ``where`` or ``expr``.
All expressions run in the JVM. A SQL string needs one Py4J call, whereas a Column tree needs
several per node, which adds seconds on plans this wide. Always escape values with `sql.literal`
and externally supplied column names with `sql.quote_identifier`.
"""
