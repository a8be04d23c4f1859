"""Small helpers shared by all column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote and escape an arbitrary column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def named_exprs(**expressions: str) -> list[Column]:
    """Alias SQL expressions by keyword, as in ``agg(*named_exprs(n="count(*)"))``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]
