"""Create and validate audit requests, each covering one login over a local time range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from coursetrail.functions.times import LOCAL_ZONE, local_to_utc, parse_local_time

VALID = "valid"

_STATUS_SQL = f"""
    CASE WHEN ifnull(username, '') = '' THEN 'bad_username'
         WHEN start_local IS NULL THEN 'bad_start'
         WHEN end_local IS NULL THEN 'bad_end'
         WHEN end_local <= start_local THEN 'bad_range'
         ELSE '{VALID}' END"""


def validate_requests(requests: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Add a ``status`` to each request, plus the UTC range and output folder for valid requests.

    Invalid requests are flagged instead of raising an error, so they never block the others. Bounds
    are compared in local time, so a valid range within a DST transition can be empty in UTC.
    """
    parsed = requests.withColumns(
        {
            "start_local": parse_local_time("start_text"),
            "end_local": parse_local_time("end_text"),
        }
    )
    validated = parsed.withColumns(
        {
            "status": expr(_STATUS_SQL),
            "start_utc": local_to_utc("start_local", time_zone),
            "end_utc": local_to_utc("end_local", time_zone),
            "folder": expr("if(output_name <> '', output_name, username)"),
        }
    )
    valid_only_cols = ("start_utc", "end_utc", "folder")
    return validated.selectExpr(
        "request_id",
        "status",
        "username",
        "start_local",
        "end_local",
        *(
            f"if(status = '{VALID}', {column}, NULL) AS {column}"
            for column in valid_only_cols
        ),
    )


def get_valid_requests(requests: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return only the valid rows from :func:`validate_requests`."""
    return validate_requests(requests, time_zone).where(f"status = '{VALID}'")


def create_single_request(
    spark: SparkSession,
    username: str,
    start: str,
    end: str,
    output_name: str | None = None,
    request_id: int = 0,
) -> DataFrame:
    """Create a DataFrame containing a single audit request."""
    string_fields = {
        "username": username,
        "start_text": start,
        "end_text": end,
        "output_name": output_name,
    }
    return spark.range(request_id, request_id + 1, numPartitions=1).select(
        col("id").alias("request_id"),
        *(
            lit(value).cast("string").alias(name)
            for name, value in string_fields.items()
        ),
    )
