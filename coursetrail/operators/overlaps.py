"""Overlap detection for time spans per key, in O(n log n) regardless of how many overlap.

Two spans of a key *conflict* if they overlap and have different labels. A sweep-line pass counts
the conflicts and numbers the endpoints. The longest overlap is then a range-maximum query over
those positions, computed as an equi-join on aligned power-of-two cells (dyadic intervals).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import lookup_join
from coursetrail.operators.ranking import top_per_key
from coursetrail.operators.running import total, with_running_aggregates
from coursetrail.storage.scratch import materialize_with_metrics


def find_conflicting_spans(
    spans: DataFrame, keys: Sequence[str], span_id_col: str
) -> DataFrame:
    """Return conflicting spans with their conflict count (``rivals``) and ``longest_overlap_us``.

    Spans run from ``from_us`` to ``to_us`` inclusive and have a string ``label``. The input is
    read twice.
    """
    conflicting, metrics = materialize_with_metrics(
        _count_conflicts(spans, keys, span_id_col).where("rivals > 0"),
        widest="max(closes - opens)",
    )
    num_levels = (metrics["widest"] or 1).bit_length()
    boundary_conflicts = _with_boundary_conflicts(conflicting, keys, num_levels)
    # Conflicts that start before the first one extending past a span are fully contained in it.
    contained_conflicts = _join_best_conflict(
        asks=_explode_covering_cells(
            boundary_conflicts, "opens", "least(closes, -outlasts.rank)", num_levels
        ),
        offers=_explode_containing_cells(conflicting, "opens", num_levels),
        place=keys,
        offer="to_us - from_us",
    )
    overlap_expr = """greatest(offer,
                          if(precedes.time > to_us, to_us, precedes.time) - from_us,
                          to_us - if(outlasts.time < from_us, from_us, outlasts.time))"""
    return contained_conflicts.groupBy(*spans.columns, "rivals").agg(
        *named_exprs(longest_overlap_us=f"max({overlap_expr})")
    )


def _count_conflicts(
    spans: DataFrame, keys: Sequence[str], span_id_col: str
) -> DataFrame:
    """Count each span's conflicts: all overlaps within its key minus those with the same label.

    A span overlaps those that start before it ends, except those that end before it starts.
    ``opens`` and ``closes`` are the positions of its endpoints in the key's sweep order.
    """
    endpoints = spans.selectExpr(
        "*", "stack(2, from_us, 0, to_us, 1) AS (at_us, is_end)"
    ).selectExpr("*", "stack(2, 1, '', -1, label) AS (weight, among)")
    cumulative = with_running_aggregates(
        endpoints,
        [*keys, "weight", "among"],
        ["at_us", "is_end", span_id_col],
        before={"opened": total("1 - is_end"), "closed": total("is_end")},
    )
    return cumulative.groupBy(*spans.columns).agg(
        *named_exprs(
            rivals="sum(weight * if(is_end = 1, opened, -closed))",
            opens="min(if(weight = 1, opened + closed, NULL))",
            closes="max(if(weight = 1, opened + closed, NULL))",
        )
    )


def _with_boundary_conflicts(
    spans: DataFrame, keys: Sequence[str], num_levels: int
) -> DataFrame:
    """Add the longest-overlapping conflict that is active at each endpoint of a span.

    ``precedes`` is the latest end among conflicts active at the span's start, and ``outlasts`` is
    the earliest start among those active at its end.
    """
    endpoints = spans.selectExpr("*", "explode(array(true, false)) AS at_start")
    matches = _join_best_conflict(
        asks=_explode_containing_cells(
            endpoints, "if(at_start, opens, closes)", num_levels
        ),
        offers=_explode_covering_cells(endpoints, "opens", "closes", num_levels),
        place=[*keys, "at_start"],
        offer="struct(if(at_start, closes, -opens) AS rank, if(at_start, to_us, from_us) AS time)",
    )
    return matches.groupBy(*spans.columns).agg(
        *named_exprs(
            precedes="max(if(at_start, offer, NULL))",
            outlasts="max(if(at_start, NULL, offer))",
        )
    )


def _join_best_conflict(
    asks: DataFrame, offers: DataFrame, place: Sequence[str], offer: str
) -> DataFrame:
    """Left-join ``asks`` to the highest ``offer`` values in the same cell with a different label.

    The top two labels per cell are enough, since at most one can equal the left row's label.
    """
    join_keys = [*place, "level", "cell"]
    max_per_label = offers.groupBy(*join_keys, *named_exprs(other="label")).agg(
        *named_exprs(offer=f"max({offer})")
    )
    top_labels = top_per_key(
        max_per_label, join_keys, [desc("offer"), "other"], 2, "_rank"
    )
    joined = lookup_join(asks, top_labels, join_keys, "left")
    return joined.withColumn("offer", expr("if(other <> label, offer, NULL)"))


def _explode_containing_cells(
    df: DataFrame, position_expr: str, num_levels: int
) -> DataFrame:
    """Explode each row into one row per level, with the cell that contains its position."""
    return _explode_levels(df, num_levels).selectExpr(
        "*", f"shiftright({position_expr}, level) AS cell"
    )


def _explode_covering_cells(
    df: DataFrame, lower_bound: str, upper_bound: str, num_levels: int
) -> DataFrame:
    """Explode each row into the fewest cells that cover the positions strictly between the bounds.

    Rows with an empty range are kept with a null cell.
    """
    bounded = _explode_levels(df, num_levels).selectExpr(
        "*",
        f"shiftright({lower_bound}, level) + 1 AS _from",
        f"shiftright({upper_bound}, level) AS _until",
    )
    cell_expr = """stack(2, if(_from < _until AND _from % 2 = 1, _from, NULL),
                        if(_from < _until AND _until % 2 = 1, _until - 1, NULL)) AS cell"""
    return bounded.selectExpr("*", cell_expr).where("cell IS NOT NULL OR level = 0")


def _explode_levels(df: DataFrame, num_levels: int) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS level")
