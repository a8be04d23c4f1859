"""Institution-level configuration options for audits."""

from dataclasses import dataclass

from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.functions.times import LOCAL_ZONE
from coursetrail.geo.resolve import Resolver

EXTERNAL_TOOL_NOTICE = (
    "Third-party tool: activity is not logged; the time shows grade arrival."
)
ROWS_PER_PART = 250_000
EXTRACT_FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class AuditOptions:
    """Settings shared by all steps of an audit.

    Attributes:
        zone: The time zone used to interpret request ranges and display results.
        rules: How submissions are matched to web requests.
        dedupe: Include each submission once per request, even if its login or enrollment is
            duplicated in the source tables.
        notice: The report text shown for submissions made through a third-party tool.
        resolver: The IP geolocation resolver used for delivery. Defaults to the tables of stored
            lookup results.
        rows_per_part: The number of rows or lines in each part file of an output, except the last.
        extract_format: The file format of both extracts. Defaults to CSV for activity and Parquet
            for submissions.
    """

    zone: str = LOCAL_ZONE
    rules: MatchRules = DEFAULT_RULES
    dedupe: bool = False
    notice: str = EXTERNAL_TOOL_NOTICE
    resolver: Resolver | None = None
    rows_per_part: int = ROWS_PER_PART
    extract_format: str | None = None

    def __post_init__(self) -> None:
        if self.rows_per_part < 1:
            raise ValueError(
                f"rows_per_part must be at least 1, not {self.rows_per_part}"
            )
        if self.extract_format not in (None, *EXTRACT_FORMATS):
            raise ValueError(f"extract_format must be {' or '.join(EXTRACT_FORMATS)}")


DEFAULT_OPTIONS = AuditOptions()
CORRECTED_OPTIONS = AuditOptions(rules=MatchRules(strict_url=True), dedupe=True)
