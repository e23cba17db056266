"""Scalar transformations, written as SQL macros.

Each macro takes column names or SQL expressions and returns a Spark SQL expression. A rule such as
"round to cents" is thus defined once and works in ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``. Only built-in functions are used, so execution stays in the JVM.
"""
