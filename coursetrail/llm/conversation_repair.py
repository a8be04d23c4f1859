"""Validate conversations and repair them with minimum-cost edits.

Column expressions detect faults and apply edits. Only role initials and fault codes are sent to
Python, where :mod:`~coursetrail.llm.turn_edits` searches for the minimum-cost edit sequence.

A short conversation is shuffled once and repaired as a whole. One that exceeds the part size is
sorted across many tasks and split into parts. The repair options of those parts are combined in a
tree reduction, which gives each part its entry and exit states in the globally optimal repair.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sha2,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_type

from coursetrail.functions.columns import named_exprs
from coursetrail.llm import turn_edits
from coursetrail.llm.arrays import split_batches
from coursetrail.llm.frames import grouped_by, get_shuffle_partitions
from coursetrail.llm.turn_edits import END, SOUND, START, TRUNCATED, UNUSABLE, EditCosts
from coursetrail.operators import running
from coursetrail.operators.joins import broadcast_if_small
from coursetrail.storage.scratch import (
    drop_materialized,
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
)

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_LAST_CHARACTER_SQL = r"right(btrim(text, ' \t\n\u000B\u000C\r'), 1)"
_FAULT_SQL = f"""CASE WHEN {_LAST_CHARACTER_SQL} = '' THEN 'blank'
                  WHEN repeated THEN 'duplicate'
                  WHEN {_LAST_CHARACTER_SQL} NOT IN ('.', '!', '?') THEN 'truncated' END"""
_SHAPE_SQL = f"""array_join(transform(turns, t -> rpad(t.role, 1) || CASE
    WHEN t.fault IS NULL THEN '{SOUND}' WHEN t.fault = 'truncated' THEN '{TRUNCATED}'
    ELSE '{UNUSABLE}' END), '')"""
_KEY_ROW_BYTES = 64
_PARTS_NUMBERED_TOGETHER = 256

_OPTIONS_TYPE = pa.list_(pa.list_(pa.int64()))
_PLAN_TYPE = pa.list_(pa.struct({"source": pa.int32(), "role": pa.utf8()}))
_REPAIR_TYPE = pa.struct({"cost": pa.int64(), "audit": pa.utf8(), "plan": _PLAN_TYPE})


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 256
) -> DataFrame:
    """Repair rows of ``conv_id, turn, role, text`` and return one row per conversation part.

    A repaired conversation is empty, or alternates from user to assistant after an optional system
    turn. Roles are identified by their initial. The result has ``conv_id``, the zero-based ``part``,
    a ``whole`` flag for unsplit conversations, and the repaired ``turns`` of ``role, text``. These
    columns are additive across a conversation's parts, with totals independent of ``part_turns``:

    * ``gaps``: the count of skipped turn numbers; null if it overflows a bigint.
    * ``blank``, ``duplicate`` and ``truncated``: turns that are only whitespace, repeat an earlier
      role and text, or don't end in ``.``, ``!`` or ``?``. Only a turn's first fault is counted.
    * ``illegal``: turns with an invalid role transition from the previous turn.
    * ``cost`` and ``audit``: the cost and the initials of the minimum-cost edits: Keep, Rerole,
      Delete, or Insert an empty turn. Blank and duplicate turns must be deleted. Ties are broken
      by the lexicographically smallest audit.

    Turns are ordered by ``turn`` with nulls first, then by role and text. A null role or text is
    treated as empty, a repeated row is a duplicate turn, and rows with a null ``conv_id`` form one
    conversation. Texts are never truncated. Other columns are ignored, and empty input gives empty
    output.
    """
    if part_turns < 2:
        raise ValueError(f"part_turns must be at least 2, not {part_turns}")
    normalized_df = turns_df.selectExpr(
        "struct(bigint(conv_id) AS id) AS conv",
        "bigint(turn) AS turn",
        "ifnull(string(role), '') AS role",
        "ifnull(string(text), '') AS text",
    )
    long_counts_df, metrics = materialize_with_metrics(
        normalized_df.groupBy("conv").count().where(col("count") > part_turns),
        number="count(*)",
        longest="max(count)",
    )
    if not metrics["number"]:
        drop_materialized(long_counts_df)
        return _repair_parts(
            _collect_whole_conversations(normalized_df), costs, whole=True
        )
    long_keys_df = broadcast_if_small(
        long_counts_df.select("conv"), metrics["number"] * _KEY_ROW_BYTES
    )
    with discarding_intermediates(turns_df.sparkSession) as retain:
        parts_df = retain(
            materialize(
                _split_into_parts(
                    normalized_df.join(long_keys_df, "conv", "left_semi"), part_turns
                )
            )
        )
        shapes_df = _repartition_for_search(
            parts_df.selectExpr("conv", "part", f"{_SHAPE_SQL} AS shape")
        )
        options = _make_cached_search_udf(
            partial(turn_edits.options_of, costs), _OPTIONS_TYPE
        )("shape")
        options_df = shapes_df.select("conv", "part", options.alias("options"))
        states_df = retain(
            materialize(
                _compute_boundary_states(
                    options_df, part_turns, -(-metrics["longest"] // part_turns)
                )
            )
        )
    repaired_short_df = _repair_parts(
        _collect_whole_conversations(
            normalized_df.join(long_keys_df, "conv", "left_anti")
        ),
        costs,
        True,
    )
    return repaired_short_df.union(
        _repair_parts(parts_df.join(states_df, ["conv", "part"]), costs, whole=False)
    )


def explode_repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Explode repaired parts into rows of ``conv_id, turn, role, text`` for chat formatting.

    Turns are renumbered from 0 without gaps, and a conversation left empty by its repair has no
    rows. Whole conversations are numbered without a shuffle, and long ones across many tasks.
    """
    columns = ["conv_id", "part", "turns"]
    whole_df = parts_df.where("whole").selectExpr(*columns, "0L AS earlier")
    split_df = running.with_running_aggregates(
        materialize(
            parts_df.where("NOT whole").selectExpr("struct(conv_id) AS conv", *columns)
        ),
        ["conv"],
        ["part"],
        before={"earlier": running.total("size(turns)")},
        chunk=expr(f"part DIV {_PARTS_NUMBERED_TOGETHER}"),
    )
    return (
        whole_df.unionByName(split_df.drop("conv"))
        .selectExpr("conv_id", "earlier", "posexplode(turns) AS (place, said)")
        .selectExpr("conv_id", "earlier + place AS turn", "said.role", "said.text")
    )


def summarize_repairs(parts_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns as newline-separated ``role:text``. It must be computed
    sequentially, so the parts of a long conversation stream through one task, in order.
    """
    lines_sql = (
        "array_join(transform(turns, t -> t.role || ':' || t.text), '\\n') AS lines"
    )
    serialized_df = parts_df.selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "part", "whole", lines_sql
    )
    digest = sha2("lines", 256).alias("repaired_sha256")
    whole_df = serialized_df.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    sorted_parts_df = grouped_by(serialized_df.where("NOT whole"), "conv_id", "part")
    return whole_df.union(
        sorted_parts_df.mapInArrow(_aggregate_parts, whole_df.schema.toNullable())
    )


def _collect_whole_conversations(turns_df: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conv", "role", "text").orderBy("turn")
    flagged_df = turns_df.repartition("conv").withColumn(
        "repeated", row_number().over(duplicate_window) > 1
    )
    return _collect_turns(flagged_df, "conv").selectExpr(
        "*",
        "0L AS part",
        "CAST(NULL AS struct<turn bigint, role string>) AS before",
        f"{START} AS entry",
        f"{END} AS exit",
    )


def _split_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations, returning each ``part``'s ``turns`` and the turn ``before`` them."""
    positioned_df = _with_turn_positions(turns_df).withColumn(
        "part", expr(f"place DIV {part_turns}")
    )
    first_occurrences_df = (
        positioned_df.groupBy("conv", "role", sha2("text", 256))
        .agg(*named_exprs(place="min(place)"))
        .groupBy("conv", *named_exprs(part=f"place DIV {part_turns}"))
        .agg(*named_exprs(originals="collect_list(place)"))
    )
    flagged_df = positioned_df.join(
        first_occurrences_df, ["conv", "part"], "left"
    ).withColumn("repeated", expr("array_contains(originals, place) IS NOT TRUE"))
    last_turns_df = positioned_df.where(f"(place + 1) % {part_turns} = 0")
    previous_turns_df = last_turns_df.selectExpr(
        "conv", "part + 1 AS part", "struct(turn, role) AS before"
    )
    return _collect_turns(flagged_df, "conv", "part").join(
        previous_turns_df, ["conv", "part"], "left"
    )


def _with_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based position as ``place``, using sorted range partitions and offsets.

    The source partition id acts as a salt, so even identical rows can be spread across partitions.
    """
    sort_keys = ["conv", "turn", "role", "text", "origin"]
    sorted_df = materialize(
        materialize(turns_df.withColumn("origin", spark_partition_id()))
        .repartitionByRange(get_shuffle_partitions(turns_df), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("conv").orderBy("range"))
    offsets_df = (
        sorted_df.groupBy("conv", "range")
        .agg(*named_exprs(size="count(*)", last_row="max(row)"))
        .select(
            "conv", "range", (cumulative_size - col("last_row") - 1).alias("offset")
        )
    )
    joined_df = sorted_df.join(offsets_df, ["conv", "range"])
    return joined_df.selectExpr(*turns_df.columns, "row + offset AS place")


def _collect_turns(flagged_df: DataFrame, *keys: str) -> DataFrame:
    turn_sql = f"struct(turn, role, text, repeated, {_FAULT_SQL} AS fault)"
    return flagged_df.groupBy(*keys).agg(
        *named_exprs(turns=f"sort_array(collect_list({turn_sql}))")
    )


def _compute_boundary_states(
    options_df: DataFrame, fan_in: int, max_parts: int
) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` states on its conversation's minimum-cost path.

    Parts are grouped recursively: up to ``fan_in`` parts form a single part at the next level.
    """
    groups_df = materialize(
        _repartition_for_search(
            options_df.groupBy("conv", *named_exprs(group=f"part DIV {fan_in}"))
            .agg(
                *named_exprs(
                    members="sort_array(collect_list(struct(part, options))).options"
                )
            )
            .withColumnRenamed("group", "part")
        )
    )
    if max_parts <= fan_in:
        groups_with_states_df = groups_df.withColumns(
            {"entry": lit(START), "exit": lit(END)}
        )
    else:
        chained_options = _make_cached_search_udf(
            turn_edits.chain_options, _OPTIONS_TYPE, memory=0
        )("members")
        parent_states_df = _compute_boundary_states(
            groups_df.withColumn("options", chained_options),
            fan_in,
            -(-max_parts // fan_in),
        )
        groups_with_states_df = groups_df.join(parent_states_df, ["conv", "part"])
    chosen_options = _make_cached_search_udf(
        turn_edits.choose_options, _OPTIONS_TYPE, memory=0
    )("members", "entry", "exit")
    return groups_with_states_df.select(
        "conv", "part", posexplode_outer(chosen_options)
    ).selectExpr(
        "conv",
        f"part * {fan_in} + pos AS part",
        "int(col[0]) AS entry",
        "int(col[1]) AS exit",
    )


def _repartition_for_search(parts_df: DataFrame) -> DataFrame:
    """Fix the partition count so AQE doesn't coalesce small, CPU-heavy rows into a few tasks."""
    return parts_df.repartition(get_shuffle_partitions(parts_df), "conv", "part")


def _repair_parts(parts_df: DataFrame, costs: EditCosts, whole: bool) -> DataFrame:
    repair_udf = _make_cached_search_udf(
        partial(turn_edits.repair, costs), _REPAIR_TYPE
    )
    previous_sql = """transform(turns,
                            (t, n) -> if(n = 0, before, (turns[n - 1].turn, turns[n - 1].role)))"""
    gaps_sql = """zip_with(previous, turns,
                          (p, t) -> greatest(CAST(t.turn AS decimal(20)) - p.turn - 1, 0))"""
    illegal_sql = f"""zip_with(previous, turns,
                           (p, t) -> rpad(p.role, 1) || rpad(t.role, 1) NOT IN {_VALID_ROLE_TRANSITIONS})"""
    fault_count_exprs = (
        f"bigint(size(filter(turns, t -> t.fault = '{fault}'))) AS {fault}"
        for fault in ("blank", "duplicate", "truncated")
    )
    repaired_turns_sql = """transform(repair.plan, p -> struct(
        ifnull(p.role, get(turns, p.source).role) AS role,
        ifnull(get(turns, p.source).text, '') AS text))"""
    return parts_df.withColumns(
        {
            "repair": repair_udf(expr(_SHAPE_SQL), "entry", "exit"),
            "previous": expr(previous_sql),
        }
    ).selectExpr(
        "conv.id AS conv_id",
        "part",
        f"{whole} AS whole",
        f"{repaired_turns_sql} AS turns",
        f"aggregate({gaps_sql}, 0L, (sum, n) -> try_cast(sum + n AS bigint)) AS gaps",
        *fault_count_exprs,
        f"bigint(size(filter({illegal_sql}, found -> found))) AS illegal",
        "repair.cost",
        "repair.audit",
    )


def _make_cached_search_udf(
    search_fn: Callable, return_type: pa.DataType, memory: int = 4096
) -> Callable[..., Column]:
    """Wrap ``search_fn`` in an LRU-cached Arrow UDF, since most conversations share a few shapes."""

    def search_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cached_search = lru_cache(memory)(search_fn)
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else [batch]
            yield pa.array(
                map(cached_search, *(column.to_pylist() for column in columns)),
                return_type,
            )

    return arrow_udf(search_batches, from_arrow_type(return_type))


def _aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = dict.fromkeys(["conv_id", *COUNT_COLUMNS], pa.int64())
    schema = pa.schema(fields | {"audit": pa.utf8(), "repaired_sha256": pa.utf8()})
    parts = (
        part for batch in split_batches(batches, "lines") for part in batch.to_pylist()
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for part in conv_parts:
            totals = {
                name: _try_add_bigint(total, part[name])
                for name, total in totals.items()
            }
            audits.append(part["audit"])
            if part["lines"]:
                digest.update(f"{separator}{part['lines']}".encode())
                separator = "\n"
        string_values = {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | totals | string_values], schema
        )


def _try_add_bigint(total: int | None, value: int | None) -> int | None:
    return (
        None
        if total is None or value is None or total + value >= 2**63
        else total + value
    )
