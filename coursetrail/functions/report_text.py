"""Text formatting for the summary report."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    day,
    format_string,
    isnotnull,
    minute,
    month,
    when,
    year,
)

from coursetrail.functions.columns import ColumnOrName, as_column, null_if_empty


def format_report_time(timestamp: ColumnOrName) -> Column:
    """Format a local timestamp like ``09/21/2025 at 01:05 AM``, preserving nulls.

    Avoids ``date_format``, which shifts times that fall in a DST gap of the session time zone.
    """
    hour = F.hour(timestamp)
    formatted = format_string(
        "%02d/%02d/%04d at %02d:%02d %s",
        month(timestamp),
        day(timestamp),
        year(timestamp),
        (hour + 11) % 12 + 1,
        minute(timestamp),
        when(hour < 12, "AM").otherwise("PM"),
    )
    return when(isnotnull(timestamp), formatted)


def format_location(
    city: ColumnOrName, region: ColumnOrName, country: ColumnOrName
) -> Column:
    """Join city, region and country with commas, skipping null and empty values."""
    return concat_ws(
        ", ", null_if_empty(city), null_if_empty(region), null_if_empty(country)
    )


def format_report_title(
    username: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Format the report title, using the local start and end dates as requested."""
    dates = (as_column(bound).cast("date").cast("string") for bound in (start, end))
    return format_string("%s logs summary report (%s to %s)", username, *dates)
