"""Column-level building blocks: casts, keys, metric formulas, rounding.

Each function takes SQL expressions (column names or larger expressions) and
returns a SQL expression string.  Models put them into ``selectExpr`` or
``F.expr``, so a wide projection is handed to Spark in one call and Catalyst
sees exactly the same expression tree as with the Column API.
"""


def sql_str(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
