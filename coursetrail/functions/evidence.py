"""Rules and expressions for matching web requests to submissions as evidence.

These expressions reference ``web_logs`` and ``submissions`` columns by their schema names.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit, lower, when

from coursetrail.functions.columns import ColumnOrName, as_column
from coursetrail.functions.times import MINUTE_US

SUBMIT_TIER = 1
PARTICIPATION_TIER = 2
NEARBY_TIER = 3

# Platform values that identify submitted work, submit routes and external tools.
SUBMITTED_STATES = ("submitted", "graded")
SUBMIT_CONTROLLERS = ("submissions", "assignment_submissions", "quiz_submissions")
SUBMIT_ACTIONS = ("create", "update", "submit", "finish", "complete")
SUBMIT_METHODS = ("POST", "PUT")
EXTERNAL_TOOL_TYPES = ("external_tool", "basic_lti_launch")

_CONTEXT_ID_SQL = (
    "if(web_application_context_type = 'Assignment', web_application_context_id, NULL)"
)
_URL_ID_PATTERN = "/assignments/(0|-?[1-9][0-9]{0,18})"
_FULL_URL_ID_PATTERN = f"{_URL_ID_PATTERN}(?![0-9])"
# Matches at every digit of an assignment id and captures the prefix ending at that digit.
_URL_ID_PREFIX_PATTERN = f"[0-9](?<={_URL_ID_PATTERN})"


@dataclass(frozen=True)
class MatchRules:
    """Criteria for eligible submissions and for the web requests that count as their evidence.

    By default assignment ids in URLs are matched by prefix, so ``/assignments/123`` also matches
    assignment 12. ``strict_url`` requires an exact id match.
    """

    window_minutes: int = 20
    strict_url: bool = False
    states: tuple[str, ...] = SUBMITTED_STATES
    controllers: tuple[str, ...] = SUBMIT_CONTROLLERS
    actions: tuple[str, ...] = SUBMIT_ACTIONS
    methods: tuple[str, ...] = SUBMIT_METHODS

    def __post_init__(self) -> None:
        if self.window_minutes <= 0:
            raise ValueError(
                f"window_minutes must be positive, not {self.window_minutes}"
            )

    @property
    def window_us(self) -> int:
        """The match window on either side of a submission, in microseconds."""
        return self.window_minutes * MINUTE_US


DEFAULT_RULES = MatchRules()


def is_submit_route(rules: MatchRules = DEFAULT_RULES) -> Column:
    """Return whether a web request targets a submit route, regardless of its HTTP status."""
    return (
        col("web_application_controller").isin(*rules.controllers)
        & col("web_application_action").isin(*rules.actions)
        & col("http_method").isin(*rules.methods)
    )


def extract_assignment_ids(rules: MatchRules = DEFAULT_RULES) -> Column:
    """Extract distinct assignment ids from a web request's ``assignment_id``, context and URL."""
    pattern = _FULL_URL_ID_PATTERN if rules.strict_url else _URL_ID_PREFIX_PATTERN
    path = "if(contains(url, '/assignments/'), substr(url, instr(url, '/assignments/')), '')"
    url_ids = f"try_cast(regexp_extract_all({path}, '{pattern}') AS array<bigint>)"
    return expr(
        f"array_except(array(assignment_id, {_CONTEXT_ID_SQL}) || {url_ids}, array(NULL))"
    )


def refers_to_assignment(
    referenced_ids: ColumnOrName, assignment_id: ColumnOrName
) -> Column:
    """Return whether an assignment is in a web request's :func:`extract_assignment_ids` array."""
    return array_contains(referenced_ids, as_column(assignment_id))


def evidence_tier(rules: MatchRules = DEFAULT_RULES) -> Column:
    """Return a web request's evidence tier for the assignments it references; lower is stronger."""
    return (
        when(is_submit_route(rules), SUBMIT_TIER)
        .when(expr("participated = 1"), PARTICIPATION_TIER)
        .otherwise(NEARBY_TIER)
    )


def match_tier(
    tier: ColumnOrName, referenced_ids: ColumnOrName, assignment_id: ColumnOrName
) -> Column:
    """Return a request's :func:`evidence_tier` if it references the assignment, else tier 3."""
    is_referenced = refers_to_assignment(referenced_ids, assignment_id)
    return when(is_referenced, as_column(tier)).otherwise(NEARBY_TIER)


def extract_primary_assignment_id() -> Column:
    """Extract the first non-null id from a web request's ``assignment_id``, context and URL."""
    url_id = "try_cast(regexp_substr(url, '(?<=/assignments/)[0-9]+') AS bigint)"
    return expr(f"coalesce(assignment_id, {_CONTEXT_ID_SQL}, {url_id})")


def is_external_tool(submission_type: ColumnOrName) -> Column:
    """Return whether the submission came from a third-party tool; never null."""
    return coalesce(lower(submission_type).isin(*EXTERNAL_TOOL_TYPES), lit(False))
