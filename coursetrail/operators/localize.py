"""Convert a DataFrame's timestamp columns to local time."""

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType, TimestampType

from coursetrail.functions.columns import quote_identifier
from coursetrail.functions.times import LOCAL_ZONE, instant_to_utc, utc_to_local


def localize_timestamps(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert every timestamp-typed column to wall-clock time in ``zone``.

    Timestamps without a time zone are treated as UTC. Apply this once, as the final step: local
    times are ambiguous when daylight saving time ends, and a second call would shift them again.
    """
    converted = {}
    for field in rows.schema:
        if isinstance(field.dataType, TimestampNTZType):
            converted[field.name] = utc_to_local(quote_identifier(field.name), zone)
        elif isinstance(field.dataType, TimestampType):
            converted[field.name] = utc_to_local(
                instant_to_utc(quote_identifier(field.name)), zone
            )
    return rows.withColumns(converted)
