"""Parse the raw responses of the two geolocation providers.

Each parser returns a ``(source, country, region, city, isp)`` struct for a valid response and null
otherwise, so that fallback applies to whole records rather than individual fields. A non-string
field is returned as its raw JSON text, exactly as the provider sent it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coursetrail.functions.strict_json import raw_value_sql, json_object_sql

PRIMARY = "primary"
FALLBACK = "fallback"
UNRESOLVED = "none"

# DDL schemas of the fields read from each provider's JSON response.
_PRIMARY_FIELDS = "country string, region string, city string, org string"
_FALLBACK_FIELDS = (
    "success boolean, country_code string, region string, city string, "
    "connection struct<isp string, org string>"
)


def parse_primary_location(
    status_col: str = "status", body_col: str = "body"
) -> Column:
    """Parse a primary provider response. Any JSON object is valid, even one without a location."""
    field_exprs = [
        _response_field_sql(name) for name in ("country", "region", "city", "org")
    ]
    return _parse_location(
        PRIMARY, status_col, body_col, _PRIMARY_FIELDS, "true", field_exprs
    )


def parse_fallback_location(
    status_col: str = "status", body_col: str = "body"
) -> Column:
    """Parse a fallback provider response. Its ``success`` must be the JSON boolean ``true``."""
    isp = f"if(a.connection.isp <> '', {_response_field_sql('connection', 'isp')}, {_response_field_sql('connection', 'org')})"
    field_exprs = [
        _response_field_sql("country_code"),
        _response_field_sql("region"),
        _response_field_sql("city"),
        isp,
    ]
    return _parse_location(
        FALLBACK, status_col, body_col, _FALLBACK_FIELDS, "a.success", field_exprs
    )


def _response_field_sql(*path: str) -> str:
    """Build SQL for a struct of a field's value in the parsed response ``a`` and its key path."""
    return f"struct(a.{'.'.join(path)} AS parsed, array({', '.join(map(repr, path))}) AS path)"


def _parse_location(
    source: str,
    status_col: str,
    body_col: str,
    schema: str,
    predicate: str,
    field_exprs: list[str],
) -> Column:
    """Parse the body once as ``a`` and extract the four location fields if ``predicate`` holds."""
    valid_responses = f"filter(array({json_object_sql(body_col, schema)}), a -> a IS NOT NULL AND {predicate})"
    raw_value = raw_value_sql("v.parsed", body_col, "v.path")
    field_values = f"transform({valid_responses}, a -> transform(array({', '.join(field_exprs)}), v -> {raw_value}))"
    location = f"""named_struct('source', '{source}', 'country', four[0], 'region', four[1],
                                'city', four[2], 'isp', four[3])"""
    return expr(
        f"if({status_col} = 200, get(transform({field_values}, four -> {location}), 0), NULL)"
    )
