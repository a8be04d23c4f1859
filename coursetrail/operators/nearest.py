"""Finding the events nearest in time to each probe, without pairing the two.

Joining probes to all events within reach costs their product on a busy key. Instead both are
sorted together in time buckets, and each probe reads off the event next to it. Buckets are twice
the radius wide, so a probe's closed window touches exactly two and events are never copied.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    expr,
    isnull,
    last,
    when,
    xxhash64,
)

from coursetrail.functions.times import floor_to
from coursetrail.operators.bloom import BloomFilter
from coursetrail.operators.joins import (
    BROADCAST_BYTES,
    fits_broadcast_threshold,
    materialize_distinct_keys,
)

_SORT_DIRECTIONS = {"_earlier": asc, "_later": desc}


def with_time_bucket(events: DataFrame, radius_us: int) -> DataFrame:
    """Add the time ``bucket`` that each event lies in."""
    return events.withColumn("bucket", floor_to("at_us", 2 * radius_us))


def explode_window_buckets(probes: DataFrame, radius_us: int) -> DataFrame:
    """Repeat each probe for the two values of ``bucket`` that its window touches."""
    first = floor_to(expr(f"at_us - {radius_us}"), 2 * radius_us)
    return probes.withColumn("bucket", explode(array(first, first + 2 * radius_us)))


def filter_by_probe_buckets(
    events: DataFrame, probes: DataFrame, keys: Sequence[str], radius_us: int
) -> DataFrame:
    """Drop the events in buckets that no probe reaches; all within the radius of one remain.

    The buckets are measured first. If they are few, the events are reduced without a shuffle.
    """
    place = [*keys, "bucket"]
    reached = materialize_distinct_keys(
        explode_window_buckets(probes, radius_us), place
    )
    return (
        with_time_bucket(events, radius_us)
        .join(reached, place, "left_semi")
        .select(events.columns)
    )


def prefilter_events(
    events: DataFrame, probes: DataFrame, keys: Sequence[str], radius_us: int
) -> DataFrame:
    """Spare a join with the probes most events that are far from all of them, without a shuffle.

    All events within the radius of a probe remain, and so do some others. The buckets in reach are
    kept in a Bloom filter, at four bytes for each probe. Probes that can be broadcast need none,
    as their join moves no events. Others are read twice.
    """
    if fits_broadcast_threshold(probes):
        return events
    typed = (col(key).try_cast(events.schema[key].dataType) for key in keys)
    # A generator keeps the filter from working the place out again for each of its bits.
    place = explode(array(xxhash64(*typed, col("bucket").cast("bigint")))).alias(
        "_place"
    )
    reached = explode_window_buckets(probes, radius_us).select(place)
    in_reach = BloomFilter.of(reached, "_place", 2 * probes.count(), BROADCAST_BYTES)
    placed = with_time_bucket(events, radius_us).select("*", place)
    return in_reach.admit(placed, "_place").select(events.columns)


def find_nearest_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], radius_us: int
) -> DataFrame:
    """Shortlist the events of the same key closest to each probe, on either side.

    Events need an ``id``; among those at one instant the lowest is taken. Every probe comes back
    four times with an ``event`` struct that is null or within the radius. The nearest event at or
    before the probe and the nearest at or after it are among the four.
    """
    rows = _union_probes_and_events(probes, events, keys, radius_us)
    for side, direction in _SORT_DIRECTIONS.items():
        passed = last("event", ignorenulls=True).over(
            _running_window([*keys, "bucket"], direction)
        )
        rows = rows.withColumn(side, when(isnull("event"), passed))
    return _select_probe_candidates(rows, probes.columns, radius_us)


def find_nearest_events_excluding(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    radius_us: int,
    avoid: str,
) -> DataFrame:
    """Like :func:`nearest_events`, passing over events whose ``tags`` hold the probe's ``avoid``.

    Consecutive events with a tag form a run. The row that opens the run notes the event before it,
    and a second window, per tag, hands that note on to the rest of the run and to the probe.
    """
    rows = _union_probes_and_events(probes, events, keys, radius_us)
    for side, direction in _SORT_DIRECTIONS.items():
        others = _running_window([*keys, "bucket"], direction, last_row=-1)
        rows = rows.withColumn(side, last("event", ignorenulls=True).over(others))
    rows = rows.selectExpr(
        "*", f"explode(if(event IS NULL, array({avoid}), event.tags)) AS _tag"
    )
    for side, direction in _SORT_DIRECTIONS.items():
        note = expr(
            f"if(array_contains({side}.tags, _tag), NULL, struct({side} AS outside))"
        )
        run = _running_window([*keys, "bucket", "_tag"], direction)
        rows = rows.withColumn(side, last(note, ignorenulls=True).over(run)["outside"])
    return _select_probe_candidates(rows, probes.columns, radius_us)


def _union_probes_and_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], radius_us: int
) -> DataFrame:
    """Probes and events as one table. Copies of an event collapse before they are shuffled."""
    details = ", ".join(column for column in events.columns if column not in keys)
    packed = with_time_bucket(events.distinct(), radius_us).selectExpr(
        *keys, "bucket", "at_us", f"struct({details}) AS event"
    )
    return explode_window_buckets(probes, radius_us).unionByName(
        packed, allowMissingColumns=True
    )


def _running_window(
    partition: Sequence[str], direction: Callable[[str], Column], last_row: int = 0
) -> WindowSpec:
    """Within one instant the probes come last, directly after the event with the lowest id."""
    ordered = Window.partitionBy(*partition).orderBy(
        direction("at_us"), desc("event.id")
    )
    return ordered.rowsBetween(Window.unboundedPreceding, last_row)


def _select_probe_candidates(
    rows: DataFrame, probe_columns: Sequence[str], radius_us: int
) -> DataFrame:
    within = (
        f"if(abs({side}.at_us - at_us) <= {radius_us}, {side}, NULL)"
        for side in _SORT_DIRECTIONS
    )
    found = f"explode(array({', '.join(within)})) AS event"
    return rows.where("event IS NULL").selectExpr(*probe_columns, found)
