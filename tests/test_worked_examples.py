"""Test queries against hand-computed results, each covering a boundary, a tie and a null.

All people, places and addresses are synthetic. The examples share no code or SQL with the library.
"""

import hashlib
import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.support.catalog import discover_queries
from tests.support.rows import (
    HOUR,
    MINUTE,
    NOON,
    SUBMIT_FIELDS,
    request_row,
    make_sample_tables,
    collect_multiset,
)
from tests.support.rows import MICROSECOND as TICK
from tests.support.rows import log_row as log
from tests.support.rows import submission_row as work

DAY = timedelta(days=1)
MINUTE_US = 60_000_000
LOCAL_NOON = NOON - 4 * HOUR
LOCAL_MIDNIGHT_UTC = datetime(2025, 9, 11, 4)
RANGE_END = datetime(2025, 12, 1, 5)
ASSIGNMENT_SUBMIT_FIELDS = {**SUBMIT_FIELDS, "assignment_id": 12}
STUDENT_ENROLLMENT = {
    "course_id": 5,
    "type": "StudentEnrollment",
    "workflow_state": "active",
}
AUDIT_TABLES = {"audit_requests": [request_row(1), request_row(2, None)]}

EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def example(name: str, expected: list[tuple], **tables: list[dict]) -> None:
    EXAMPLES[name] = tables, expected


def at(minutes: float) -> datetime:
    return NOON + minutes * MINUTE


def geo_response_row(ip: str, **fields) -> dict:
    return {"ip": ip, "status": 200, "body": json.dumps(fields)}


def route(controller: str, action: str | None = None) -> dict:
    return {"web_application_controller": controller, "web_application_action": action}


GEO_TABLES = {
    "geo_primary": [
        geo_response_row("a", country="XA", region="", city="Aby", org="Net"),
        geo_response_row("b", country="XB"),
    ]
}
CHAINED_SESSION_LOGS = [
    log(10 * user + offset, user_id=user + offset, session_id=f"shared {user}")
    for user in (1, 2, 3, 4, 8)
    for offset in (0, 1)
] + [
    log(1, user_id=None, remote_ip="a"),
    log(2, user_id=7, remote_ip="a", session_id=""),
]

example(
    "session_summaries",
    [
        (1, "s", NOON, at(1), 3, 1, 0, None, "/last", 2),
        (2, "s", NOON, NOON, 1, 0, 1, "/ben", "/ben", 2),
    ],
    web_logs=[
        *[log(2, session_id="s", url="/tied", remote_ip="a")] * 2,
        log(1, session_id="s", remote_ip=""),
        log(3, at(1), session_id="s", url="/last", remote_ip="a"),
        log(4, user_id=2, session_id="s", url="/ben", user_agent="x"),
        log(5, None, user_id=3, session_id="s"),
        log(6, session_id=""),
    ],
)
example(
    "submit_paths",
    [
        ("(start)", "(start)", "pages#?", "submissions#create", 2, 2, 1),
        ("pages#?", "submissions#create", "?#?", "submissions#create", 1, 1, 0),
    ],
    web_logs=[
        log(1, session_id="s", **route("pages")),
        *[log(2, session_id="s", http_status=400, **SUBMIT_FIELDS)] * 2,
        log(3, at(200), session_id="s"),
        log(4, at(400), session_id="s", **SUBMIT_FIELDS),
        log(5, at(-90), user_id=2, session_id="s", **route("pages")),
        log(6, user_id=2, session_id="s", http_status=399, **SUBMIT_FIELDS),
        log(7, **SUBMIT_FIELDS),
    ],
)
example(
    "activity_visits",
    [(1, 1, NOON, at(30), 3, 1), (1, 2, at(60) + TICK, at(60) + TICK, 1, 0)],
    web_logs=[
        log(1, participated=1),
        log(2),
        log(2),
        log(3, at(30)),
        log(4, at(60) + TICK),
    ]
    + [log(5, None), log(6, at(45), user_id=None)],
)
example(
    "outage_windows",
    [(NOON, at(30), 15, 6, 2)],
    web_logs=[log(n, http_status=500 if n < 3 else None) for n in range(12)]
    + [
        log(20 + n, at(15), http_status=599, user_id=user)
        for n, user in enumerate([1, 2, None])
    ]
    + [log(30 + n, at(30), http_status=500 if n < 3 else 600) for n in range(13)]
    + [log(50, NOON - TICK, http_status=500)] * 3,
)
example(
    "outage_claims",
    [
        (NOON, 1, 12, 2, NOON, at(5), True),
        (NOON, 2, 12, 1, NOON, at(20) + TICK, False),
        (NOON, 3, 12, 1, at(15) - TICK, None, False),
    ],
    web_logs=[
        log(n, time, user_id=user, http_status=503, **ASSIGNMENT_SUBMIT_FIELDS)
        for n, (user, time) in enumerate(
            [
                (1, NOON),
                (1, NOON),
                (2, NOON),
                (None, NOON),
                (3, at(15) - TICK),
                (4, at(15)),
            ]
        )
    ],
    submissions=[work(1, at(5)), work(2, at(20) + TICK, user_id=2)],
)
example(
    "late_and_missing_work",
    [
        (1, 12, 5, NOON, 1, NOON, "on_time", None, None, None, None),
        (2, 12, 5, NOON, 3, NOON + TICK, "late", 1, 3, NOON, 502),
        (3, 12, 5, NOON, 4, at(9), "unknown", None, None, None, None),
        (4, 12, 5, NOON, None, None, "missing", None, 5, at(-999), None),
    ],
    assignment_deadlines=[{"assignment_id": 12, "due_at": NOON}],
    enrollments=[
        {"user_id": user, **STUDENT_ENROLLMENT} for user in (1, 1, 2, 3, 4, None)
    ],
    submissions=[work(2), work(1), work(3, NOON + TICK, user_id=2)]
    + [
        work(4, at(9), user_id=3, submission_type="External_Tool"),
        work(5, None, user_id=4),
    ],
    web_logs=[
        log(1, **ASSIGNMENT_SUBMIT_FIELDS),
        log(4, NOON + TICK, user_id=2, **ASSIGNMENT_SUBMIT_FIELDS),
    ]
    + [
        log(n, user_id=2, http_status=499 + n, **ASSIGNMENT_SUBMIT_FIELDS)
        for n in (2, 3)
    ]
    + [log(5, at(-999), user_id=4, url="/assignments/12", **SUBMIT_FIELDS)],
)
example(
    "daily_course_activity",
    [
        (5, date(2025, 9, 10), 2, 1, 1, 1),
        (5, date(2025, 9, 11), 1, 1, 0, 2),
        (5, date(2025, 9, 17), 1, 1, 0, 2),
    ],
    web_logs=[
        *[log(1, LOCAL_MIDNIGHT_UTC - TICK, course_id=5, participated=1)] * 2,
        log(2, LOCAL_MIDNIGHT_UTC - TICK, course_id=5),
        log(3, LOCAL_MIDNIGHT_UTC, course_id=5, user_id=2),
        log(4, LOCAL_MIDNIGHT_UTC + 6 * DAY, course_id=5, user_id=3),
        log(5, course_id=5, user_id=None),
    ],
)
example(
    "last_attendance",
    [
        (1, 5, 3, date(2025, 9, 15), date(2025, 9, 10), date(2025, 9, 11), 3),
        (2, 5, 0, None, None, None, None),
    ],
    web_logs=[
        log(1, LOCAL_MIDNIGHT_UTC - TICK, course_id=5, participated=1),
        log(2, user_id=2),
    ]
    + [
        log(n, LOCAL_MIDNIGHT_UTC + days * DAY, course_id=5)
        for n, days in ((3, 0), (4, 0), (5, 4))
    ],
    submissions=[
        work(1, LOCAL_MIDNIGHT_UTC),
        work(2, at(9999), workflow_state="deleted"),
    ],
)
example(
    "work_before_submission",
    [(1, 5, 3, 1, NOON - DAY, NOON - TICK), (2, 5, 0, 0, None, None)],
    submissions=[work(1), work(2, user_id=2), work(3, assignment_id=99)],
    web_logs=[log(9, NOON - DAY, course_id=5, **route("files"))] * 2
    + [
        log(n, time, course_id=5)
        for n, time in enumerate(
            [NOON - DAY - TICK, NOON - DAY, NOON - TICK, NOON, None]
        )
    ],
)
example(
    "activity_by_location",
    [
        (0, "(all)", "(all)", "(all)", 4, 1, 1),
        (1, "XA", "(all)", "(all)", 2, 1, 1),
        (2, "XA", "(unknown)", "(all)", 2, 1, 1),
        (3, "XA", "(unknown)", "Aby", 2, 1, 1),
        (1, "(unknown)", "(all)", "(all)", 2, 1, 0),
        (2, "(unknown)", "(unknown)", "(all)", 2, 1, 0),
        (3, "(unknown)", "(unknown)", "(unknown)", 2, 1, 0),
    ],
    web_logs=[log(1, remote_ip="a")] * 2
    + [log(2, remote_ip="a", user_id=None), log(3), log(4, remote_ip="")],
    **GEO_TABLES,
)
example(
    "user_address_history",
    [
        (
            1,
            "a",
            "Aby, XA",
            "Net",
            LOCAL_MIDNIGHT_UTC - TICK,
            LOCAL_MIDNIGHT_UTC,
            3,
            2,
            0.75,
        ),
        (1, "z", "", None, NOON, NOON, 1, 1, 0.25),
    ],
    web_logs=[
        log(n, LOCAL_MIDNIGHT_UTC - n // 2 * TICK, remote_ip="a") for n in (0, 0, 1, 2)
    ]
    + [log(3, remote_ip="z"), log(4, None, remote_ip="z"), log(5, remote_ip="")],
    **GEO_TABLES,
)
example(
    "dangling_references",
    [
        ("web_logs.user_id", 3, 1, 2, 1),
        ("web_logs.course_id", 3, 2, 0, 0),
        *((f"web_logs.{entity}_id", 3, 3, 0, 0) for entity in ("assignment", "quiz")),
        *(
            (f"web_logs.{entity}_id", 3, 3, 0, 0)
            for entity in ("conversation", "discussion")
        ),
        ("submissions.user_id", 0, 0, 0, 0),
        ("submissions.assignment_id", 0, 0, 0, 0),
        ("enrollments.user_id", 2, 0, 1, 1),
        ("enrollments.course_id", 2, 0, 0, 0),
        ("assignments.context_id", 1, 0, 1, 1),
    ],
    web_logs=[log(1, user_id=9), log(1, user_id=9), log(2, user_id=None, course_id=5)],
    pseudonyms=[{"user_id": 1}, {"user_id": 1}, {"user_id": None}],
    assignments=[
        {"id": n, "context_type": kind, "context_id": 6}
        for n, kind in enumerate(["Course", "x"])
    ],
)
example(
    "login_conflicts",
    [("éva", 3, 2, 2, 2, 1)],
    pseudonyms=[
        {"user_id": user, "unique_id": login}
        for user, login in [
            (1, "éva"),
            (1, "éva"),
            (2, " ÉVA"),
            (None, "éva"),
            (3, "\téva"),
        ]
    ],
    audit_requests=[request_row(1, "Éva ", end_text=None), request_row(2, None)],
)
example(
    "audit_timeline",
    [
        (1, 1, "log", 8, LOCAL_NOON, None, None),
        (1, 2, "submission", 1, LOCAL_NOON, 0, 8),
        (1, 3, "submission", 2, datetime(2025, 11, 30, 23, 59), 117_659 * MINUTE_US, 9),
    ],
    web_logs=[log(8), log(8), log(9, RANGE_END), log(7, None)],
    submissions=[work(1), work(2, RANGE_END - MINUTE)],
    **AUDIT_TABLES,
)
example(
    "audit_content_access",
    [
        (1, "assignment", 12, "Lab 1", 2, 1, LOCAL_NOON, LOCAL_NOON),
        (1, "quiz", 12, None, 1, 0, LOCAL_NOON, LOCAL_NOON),
    ],
    web_logs=[log(1, assignment_id=12, quiz_id=12)] * 2
    + [
        log(2, assignment_id=12, participated=1),
        log(3, RANGE_END, assignment_id=12),
        log(4),
    ],
    **AUDIT_TABLES,
)
example(
    "audit_address_neighbours",
    [(1, 1, "a", 2, 2, 20 * MINUTE_US), (1, 2, "b", 0, None, None)],
    submissions=[work(1), work(2, at(100)), work(3, at(200))],
    web_logs=[log(1, remote_ip="a"), log(2, at(100), remote_ip="b"), log(3, at(200))]
    + [
        log(10 + n, time, user_id=user, remote_ip="a")
        for n, (user, time) in enumerate(
            [(3, at(-20)), (2, at(20)), (4, at(20) + TICK)]
        )
    ]
    + [log(20, user_id=None, remote_ip="a")],
    **AUDIT_TABLES,
)
example(
    "audit_completeness",
    [(1, 3, 2, RANGE_END + DAY), (3, 0, 0, RANGE_END)],
    web_logs=[log(1, received_at=RANGE_END - TICK), log(3, received_at=RANGE_END + DAY)]
    + [log(2, received_at=RANGE_END)] * 2
    + [log(4, None, received_at=RANGE_END + 9 * DAY)],
    audit_requests=[request_row(1), request_row(2, None), request_row(3, "nobody")],
)
example(
    "excluded_submissions",
    [
        (1, 1, 1, NOON, "state"),
        (1, 2, 1, NOON, "no_type"),
        (1, 3, 1, NOON, "no_assignment"),
        (1, 4, 1, RANGE_END - TICK, "not_active"),
    ],
    submissions=[
        work(1, workflow_state=None, submission_type=None),
        work(2, submission_type=None, assignment_id=None),
        work(3, assignment_id=None),
        work(4, RANGE_END - TICK),
        work(5, RANGE_END),
    ],
    enrollments=[
        {"user_id": 1, **STUDENT_ENROLLMENT, "workflow_state": "Active"},
        {"user_id": 1, **STUDENT_ENROLLMENT, "type": "TaEnrollment"},
    ],
    **AUDIT_TABLES,
)
example(
    "match_candidates",
    [
        (1, 1, 5, 1, 20 * MINUTE_US, "a"),
        (1, 2, 3, 3, -MINUTE_US, None),
        (1, 3, 1, 3, MINUTE_US, None),
        (1, 4, 2, 3, MINUTE_US, None),
        (2, 1, None, 3, None, None),
    ],
    submissions=[work(1), work(2, user_id=2)],
    web_logs=[log(2, at(1)), log(1, at(1)), log(1, at(1)), log(3, at(-1)), log(4, None)]
    + [
        log(5, at(20), remote_ip="a", **ASSIGNMENT_SUBMIT_FIELDS),
        log(6, at(-20) - TICK, **ASSIGNMENT_SUBMIT_FIELDS),
    ],
)
example(
    "match_quality_by_course",
    [(5, "Biology", 5, 2, 1, 1, 1, 1.5 * MINUTE_US)],
    submissions=[work(1), work(2), work(3, at(100)), work(4, at(200)), work(5, at(300))]
    + [work(6, assignment_id=None)],
    web_logs=[
        log(1, at(1), **ASSIGNMENT_SUBMIT_FIELDS),
        log(2, at(102), assignment_id=12, participated=1),
    ]
    + [log(3, at(220)), log(4, at(320) + TICK)],
)
example(
    "match_window_sensitivity",
    [
        (1, "online_upload", 0, 0, 0, 1, 1),
        (5, "online_upload", 0, 0, 1, 0, 0),
        (10, "online_upload", 0, 0, 1, 0, 0),
        (20, "online_upload", 0, 0, 1, 0, 0),
        (60, "online_upload", 1, 0, 0, 0, 1),
    ],
    submissions=[work(1), work(2, submission_type=None)],
    web_logs=[
        log(1, at(5)),
        log(2, at(-5)),
        log(3, at(60), **ASSIGNMENT_SUBMIT_FIELDS),
    ],
)
example(
    "url_prefix_false_matches",
    [(1, 2, 1, 1, 3, True)],
    submissions=[work(1), work(2, at(100))],
    web_logs=[
        log(1),
        log(2, url="/assignments/123", remote_ip="a", **SUBMIT_FIELDS),
        log(3, at(100), url="/assignments/123/assignments/12", **SUBMIT_FIELDS),
    ],
)
example(
    "ambiguous_matches",
    [(1, 2, 3, 2, 0, 1), (2, 3, 3, 1, 2, 1), (3, 5, 3, 1, 0, 2), (4, 5, 3, 1, 0, 2)],
    submissions=[work(n, at(100 * n - 100)) for n in (1, 2, 3, 5)]
    + [work(4, at(200), assignment_id=13)],
    web_logs=[log(1, at(1), remote_ip=""), log(2, at(-1)), log(5, at(200))]
    + [
        log(3, at(100), remote_ip="a"),
        log(4, at(120), remote_ip="b"),
        *[log(6, at(400))] * 2,
    ],
)
SAMPLED_IDS = sorted(
    range(26), key=lambda n: hashlib.sha256(b"review:%d" % n).digest()
)[:25]
example(
    "sample_matches_for_review",
    [
        (n, 3, "online_upload", 1, rank, 26 / 25)
        for rank, n in enumerate(SAMPLED_IDS, start=1)
    ]
    + [(30, 3, "", 1, 1, 1.0)],
    submissions=[
        *map(work, range(26)),
        work(30, submission_type=""),
        work(31, user_id=2),
    ],
    web_logs=[log(2), log(1), log(0, None)],
)
example(
    "unrecorded_submit_attempts",
    [
        (2, 1, 12, at(-20) - TICK, 500, "a", NOON),
        (4, 1, 12, at(20) + TICK, None, None, None),
    ],
    submissions=[work(1), work(2)],
    web_logs=[
        log(
            2,
            at(-20) - TICK,
            http_status=500,
            remote_ip="a",
            **ASSIGNMENT_SUBMIT_FIELDS,
        )
    ]
    * 2
    + [
        log(1, at(-20), **ASSIGNMENT_SUBMIT_FIELDS),
        log(3, at(20), **ASSIGNMENT_SUBMIT_FIELDS),
        log(5, at(99), **SUBMIT_FIELDS),
    ]
    + [log(4, at(20) + TICK, url="/assignments/12/x", **SUBMIT_FIELDS)],
)
example(
    "external_tool_launches",
    [(1, 3, 2, NOON, "ip 2", 0), (2, 0, None, None, None, None)],
    submissions=[
        work(1, submission_type="External_Tool"),
        work(2, user_id=2, submission_type="basic_lti_launch"),
        work(3),
    ],
    web_logs=[
        log(n, time, remote_ip=f"ip {n}", assignment_id=12, **route("external_tools"))
        for n, time in enumerate([NOON - 99 * DAY, NOON, NOON, NOON + TICK, None])
    ],
)
example(
    "infer_missing_locations",
    [
        ("1.3", "XA", "", "", 1, 2),
        ("1.1.3", None, None, None, 0, 0),
        ("x", None, None, None, 0, 0),
    ],
    web_logs=[
        log(n, remote_ip=ip) for n, ip in enumerate("1.1 1.1 1.2 1.3 1.1.3 x".split())
    ]
    + [log(9)],
    geo_primary=[
        geo_response_row(f"1.{n}", country=code)
        for n, code in enumerate(["XB", "XA", ""], 1)
    ],
)
example(
    "geo_provider_agreement",
    [
        ("XA", "XA", 1, 1, 2),
        ("XB", "(blank)", 1, 0, 1),
        ("(rejected)", "(rejected)", 1, 0, 1),
    ],
    web_logs=[log(n, remote_ip=ip) for n, ip in enumerate(["a", "a", "b", "c", None])]
    * 2,
    geo_fallback=[
        geo_response_row("a", success=True, country_code="XA", city="Aby"),
        geo_response_row("b", success=True),
        geo_response_row("c", success="true", country_code="XC"),
    ],
    **GEO_TABLES,
)
example(
    "geo_lookup_budget",
    [(date(2025, 9, 1), 2, 2, 2, 2 / 50_000), (date(2025, 10, 1), 2, 1, 3, 1 / 50_000)],
    web_logs=[
        log(n, datetime(2025, 10, 1) - TICK, remote_ip=ip) for n, ip in enumerate("aab")
    ]
    + [
        log(5 + n, datetime(2025, 10, 1), remote_ip=ip)
        for n, ip in enumerate(["a", "c", ""])
    ]
    + [log(9, None, remote_ip="d")],
)
example(
    "rapid_country_changes",
    [(2, 1, NOON, "XB", 1, "XA", 0), (4, 1, at(60), "XA", 2, "XB", 60 * MINUTE_US)],
    web_logs=[log(2, remote_ip="b")] * 2
    + [log(1, remote_ip="a"), log(3, at(1)), log(4, at(60), remote_ip="a")]
    + [log(5, at(120) + TICK, remote_ip="b")],
    **GEO_TABLES,
)
example(
    "unusual_submit_origin",
    [(1, 1, "a", "XA", 2, True, False, True), (2, 2, None, None, 0, None, True, None)],
    submissions=[work(1), work(2, user_id=2), work(3, NOON - DAY)],
    web_logs=[
        log(1, remote_ip="a", user_agent="x", **ASSIGNMENT_SUBMIT_FIELDS),
        log(2, NOON - DAY, remote_ip="a"),
        *[log(3, NOON - DAY - TICK, remote_ip="b", user_agent="x")] * 2,
        log(4, NOON - DAY - TICK),
        log(5, None, remote_ip="a"),
        log(6, user_id=2, user_agent="x", **ASSIGNMENT_SUBMIT_FIELDS),
    ],
    **GEO_TABLES,
)
example(
    "resubmission_changes",
    [
        (2, 1, 0, 7.0, None, False, None),
        (3, 2, 100 * MINUTE_US, None, 7.0, True, None),
        (4, 3, 100 * MINUTE_US, None, None, None, None),
    ],
    submissions=[work(2, score=7.0), work(1), work(3, at(100)), work(4, at(200))],
    web_logs=[
        log(1, remote_ip="a", user_agent="", **ASSIGNMENT_SUBMIT_FIELDS),
        log(2, at(120), remote_ip="b", user_agent="x", **ASSIGNMENT_SUBMIT_FIELDS),
        log(3, at(200), remote_ip="a", user_agent="x"),
    ],
)
example(
    "concurrent_sessions",
    [
        (1, "s", "a", NOON, at(10), 2, 2 * MINUTE_US),
        (1, "t", "b", at(10), at(20), 1, 0),
        (1, "u", "b", at(3), at(5), 1, 2 * MINUTE_US),
    ],
    web_logs=[
        log(n, time, session_id=session, remote_ip=ip)
        for n, (session, ip, time) in enumerate(
            [
                ("s", "a", NOON),
                ("s", "b", NOON),
                ("s", "b", at(10)),
                ("s", None, at(30)),
            ]
            + [
                ("t", "b", at(10)),
                ("t", "b", at(20)),
                ("u", "b", at(3)),
                ("u", "b", at(5)),
            ]
            + [("v", "a", at(20) + TICK)]
        )
    ],
)
example(
    "quiz_side_activity",
    [(1, 2, at(-240), 3, 1)],
    submissions=[
        work(n, NOON + (n - 1) * TICK, submission_type="online_quiz") for n in (1, 2)
    ],
    web_logs=[
        log(
            n,
            at(-240),
            session_id=f"s{n}",
            assignment_id=12,
            **route("quizzes", "take"),
        )
        for n in (1, 2)
    ]
    + [
        log(10 + n, at(minutes), session_id=session, **route("pages"))
        for n, (minutes, session) in enumerate(
            [(-240, "s1"), (-9, "s1"), (-9, "s2"), (-9, None), (0, "s1")]
        )
    ],
)
example(
    "unenrolled_course_access",
    [
        (1, 5, "Biology", True, 2, 0, NOON, NOON),
        (3, 5, "Biology", False, 1, 1, NOON, NOON),
    ],
    enrollments=[
        {"user_id": 1, "course_id": 5},
        {"user_id": 2, **STUDENT_ENROLLMENT, "type": "TaEnrollment"},
    ],
    web_logs=[
        log(n, course_id=5, http_status=s)
        for n, s in enumerate([199, 200, 399, 400, None])
    ]
    + [
        log(10 + u, user_id=u, course_id=5, http_status=200, participated=1)
        for u in (2, 3, 3)
    ]
    + [log(20, course_id=6, http_status=200)],
)
example(
    "linked_account_groups",
    [*((user, 1, 5, 4) for user in range(1, 6)), (8, 8, 2, 1), (9, 8, 2, 1)]
    + [(user, 100, 10, 45) for user in range(100, 110)],
    web_logs=CHAINED_SESSION_LOGS
    + [log(user, user_id=user, remote_ip="ten") for user in range(100, 110)]
    + [log(user, user_id=user, remote_ip="eleven") for user in range(200, 211)],
)
example(
    "audit_link_distance",
    [(1, 1, 0, None), (1, 2, 1, 1), (1, 6, 1, 1), (1, 3, 2, 2), (1, 4, 3, 3)],
    web_logs=CHAINED_SESSION_LOGS
    + [
        log(100 + n, user_id=user, remote_ip=ip)
        for n, (user, ip) in enumerate([(1, "x"), (6, "x"), (6, "y"), (3, "y")])
    ],
    **AUDIT_TABLES,
)
example(
    "outage_extensions",
    [
        (1, 12, 5, at(5), at(45), "late", 30 * MINUTE_US, at(45), True, 5, 1),
        (2, 12, 5, at(5), None, "missing", 30 * MINUTE_US, at(45), False, 0, 0),
    ],
    assignment_deadlines=[{"assignment_id": 12, "due_at": at(5)}],
    submissions=[work(1, at(45))],
    web_logs=[
        log(
            n,
            at(minutes),
            http_status=503,
            **(ASSIGNMENT_SUBMIT_FIELDS if minutes in (4, 5) else {}),
        )
        for n, minutes in enumerate(
            [-1440, -1436, -1435, -730, -729, -728, 4, 5, 6, 60, 61, 62]
        )
    ]
    * 2,
)
SIGN_IN_FIELDS = {
    "web_application_controller": "login",
    "web_application_action": "create",
}
example(
    "break_in_attempts",
    [("a", NOON, at(60), 5, 1, 3, 2, NOON)],
    web_logs=[
        log(n, time, user_id=None, remote_ip="a", http_status=401, **SIGN_IN_FIELDS)
        for n, time in enumerate(
            [NOON, NOON, at(20), at(40), at(60), *[at(80) + TICK] * 4]
        )
    ]
    * 2
    + [
        log(20 + n, time, user_id=user, remote_ip="a")
        for n, (user, time) in enumerate(
            [
                (1, NOON - TICK),
                (1, NOON),
                (3, NOON),
                (2, NOON),
                (4, at(1500)),
                (5, at(1500) + TICK),
            ]
        )
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Run the selected examples concurrently, since one small query leaves most cores idle."""

    def run_example(name, data_dir):
        make_sample_tables(spark, data_dir, **EXAMPLES[name][0])
        return collect_multiset(discover_queries()[name](spark, str(data_dir)))

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [item.callspec.params["name"] for item in module_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == Counter(EXAMPLES[name][1])
