"""Small synthetic corpora and reference implementations of shared operator helpers."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.utf8(), "lang": pa.utf8(), "source": pa.utf8()}
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.utf8()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.utf8()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.utf8(),
            "text": pa.utf8(),
        }
    ),
}
CLASHING_COLUMNS = (
    "doc size rate copies weight content digest keep_id kept node text_hash row count score "
    "found seed spans tie term masks row_id quality block position state segments page address "
    "host path pattern action verdict token runs collapsed conv part turns cost audit repeated"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase + "éß"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_ASCII_LOWER)


def split(text: str | None, pattern: str) -> list[str]:
    """Return all matches of ``pattern`` in the ASCII-lowercased text."""
    return re.findall(pattern, ascii_lower(text or ""))


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\n\x0b", "en", "blank only"),
    (9004, "One", None, "a"),
    (9005, "one", "en", None),
    (9006, "\x00 😀 É é \x00", "fr", "😀"),
    (9007, random_text(9007, 60), "en", "a"),
    (9007, random_text(9007, 60), "en", "a"),
    (9008, random_text(9008, 60), "en", "b"),
    (9008, random_text(9012, 70), "de", "￿"),
    (None, random_text(9007, 60), "en", "b"),
    (None, random_text(9009, 50), "en", "b"),
    (None, None, None, None),
    (-(2**63), random_text(9010, 30), "en", "a"),
    (2**62, random_text(9010, 30), "en", "a"),
    (9011, random_text(9011, 200_000), "en", "long"),
]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, padding short rows with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with operators' columns."""
    extra_cols = dict.fromkeys(
        set(CLASHING_COLUMNS) - set(SCHEMAS[table_name].names), lit("extra")
    )
    df = spark.createDataFrame(make_arrow_table(table_name, rows))
    return df.repartition(3).withColumns(dict(sorted(extra_cols.items())))


def write_corpus(folder, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the folder path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str = "documents") -> list[tuple]:
    """Read a corpus table from Parquet as a list of tuples."""
    table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 5) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(result: DataFrame, folder: str, query: str) -> None:
    """Assert that the leading columns of ``result`` match a DuckDB query, ignoring row order."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        expected = connection.execute(query)
        columns = [column[0] for column in expected.description]
        assert result.columns[: len(columns)] == columns
        assert to_multiset(result.select(columns)) == to_multiset(expected.fetchall())
