"""Comparing results with SQL run by DuckDB over the same files."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from coursetrail.definitions import prepend_definitions
from coursetrail.sources.schemas import SCHEMAS
from coursetrail.sources.tables import table_path


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of a statement over the source tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(folder: str, statement: str, uses: str | None = None) -> list[tuple]:
    """The rows of a statement that may select from the library's definitions named in ``uses``."""
    header = f"-- Uses: {uses}\n" if uses else ""
    return run_sql(folder, prepend_definitions(header + statement))[1]


def assert_matches_sql(result: DataFrame, folder: str, statement: str) -> None:
    """Same columns in the same order, and the same rows the same number of times.

    There must be some: two empty results would agree whatever the query did.
    """
    columns, rows = run_sql(folder, statement)
    assert rows, "The data set gives this statement no rows"
    assert result.columns == columns
    found = _to_multiset(result.collect())
    wanted = _to_multiset(rows)
    assert (
        found == wanted
    ), f"extra: {list(found - wanted)[:3]}, missing: {list(wanted - found)[:3]}"


def _to_multiset(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
