"""Column expressions for amounts, months and labels.

Operands are column names or SQL expression strings, and every function returns a
``Column`` that uses only Spark built-in functions.
"""
