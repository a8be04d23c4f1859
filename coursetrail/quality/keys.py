"""Checks for null and dangling foreign keys, which cause missing or unlabeled audit rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import union_all
from coursetrail.sources.tables import Tables

# Table -> foreign key column -> referenced table.
FOREIGN_KEYS = {
    "web_logs": {
        "user_id": "pseudonyms",
        "assignment_id": "assignments",
        "quiz_id": "quizzes",
        "conversation_id": "lms_conversations",
        "discussion_id": "discussion_topics",
        "course_id": "courses",
    },
    "submissions": {"user_id": "pseudonyms", "assignment_id": "assignments"},
    "enrollments": {"user_id": "pseudonyms", "course_id": "courses"},
    "assignments": {"context_id": "courses"},
}
_FOREIGN_KEY_FILTERS = {"assignments": "context_type = 'Course'"}
_REFERENCED_KEYS = {"pseudonyms": "user_id"}


def dangling_references(tables: Tables) -> DataFrame:
    """Count the null and dangling values of each foreign key.

    Each table is scanned once for all its foreign keys. Values are deduplicated before the join.
    """
    referenced_tables = sorted(
        {
            target
            for foreign_keys in FOREIGN_KEYS.values()
            for target in foreign_keys.values()
        }
    )
    referenced_keys_df = union_all(
        tables[name].selectExpr(
            f"'{name}' AS target",
            f"{_REFERENCED_KEYS.get(name, 'id')} AS key",
            "true AS is_known",
        )
        for name in referenced_tables
    )
    foreign_keys_df = union_all(
        _unpivot_foreign_keys(tables, table) for table in FOREIGN_KEYS
    )
    checked_df = (
        foreign_keys_df.groupBy("reference", "target", "key")
        .count()
        .join(referenced_keys_df.distinct(), ["target", "key"], "left")
        .selectExpr("*", "key IS NOT NULL AND is_known IS NULL AS dangles")
    )
    reference_names = [
        f"{table}.{column}"
        for table, foreign_keys in FOREIGN_KEYS.items()
        for column in foreign_keys
    ]
    zero_counts_df = foreign_keys_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(reference_names)).alias("reference"), lit(0).alias("count")
    )
    return (
        union_all([checked_df, zero_counts_df])
        .groupBy("reference")
        .agg(
            *named_exprs(
                row_count="sum(count)",
                null_rows="sum(if(key IS NULL, count, 0))",
                dangling_rows="sum(if(dangles, count, 0))",
                dangling_keys="count_if(dangles)",
            )
        )
    )


def _unpivot_foreign_keys(tables: Tables, table: str) -> DataFrame:
    foreign_keys = FOREIGN_KEYS[table]
    stack_args = ", ".join(
        f"'{table}.{column}', '{target}', {column}"
        for column, target in foreign_keys.items()
    )
    referencing_df = tables[table].where(_FOREIGN_KEY_FILTERS.get(table, "true"))
    return referencing_df.selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (reference, target, key)"
    )
