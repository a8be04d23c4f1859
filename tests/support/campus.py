"""Synthetic campus data covering the edge cases that the table schemas allow.

Values have low cardinality, so ties and exact window boundaries are common. Timestamps cluster
around midnight and both DST transitions. One account makes a third of the requests and skews its
time buckets with submissions. Every nullable column contains nulls.
"""

import json
import random
from datetime import datetime

from tests.support.rows import HOUR, MICROSECOND, MINUTE

SKEWED_USER_ID = 7
USERS = [-3, 2**60 + 1, *range(10, 32)]
COURSES = [1, 2, 3, 4, 5, 6]
ASSIGNMENTS = [0, 1, 12, 123, -12, 45, 46, 47, 2**62 + 5]
GATEWAY_IP = "192.0.2.1"
IP_ADDRESSES = [
    *(f"198.51.100.{n}" for n in range(12)),
    "2001:db8::1",
    "2001:db8::2",
    " junk ",
]
FOREIGN_IP_COUNTRIES = {"203.0.113.1": "XY", "203.0.113.2": "XZ"}
USER_AGENTS = ["Agent/1", "Agent/2", 'Agent "3", beta', ""]
TITLES = [
    "Lab",
    "lab",
    "",
    " padded ",
    'a, "b"\\c',
    "two\nlines",
    "x\r\ny",
    "Ökologie 🌿",
    "**b**",
]
COURSE_NAMES = ["Ökologie", "ökologie", "Zoology", "algebra"]
ROUTES = [
    ("submissions", "create", "POST"),
    ("submissions", "create", "post"),
    ("quiz_submissions", "finish", "PUT"),
    ("quizzes", "take", "POST"),
    ("external_tools", "launch", "GET"),
    ("pages", "show", "GET"),
    ("files", "show", "GET"),
    ("courses", "show", "GET"),
]
BASE_TIMESTAMPS = [
    datetime(2025, 9, 30, 23, 40),
    datetime(2025, 11, 1, 5, 30),
    datetime(2025, 11, 2, 5, 30),
    datetime(2025, 11, 2, 6, 30),
    datetime(2025, 11, 8, 4, 50),
    datetime(2025, 12, 31, 23, 50),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 6, 50),
]
RANGE_STARTS = [
    "2025-9-1",
    "1999-01-01",
    " 2025-11-02t01:30:00\t",
    "2026-03-08  2:30:0",
    "2025-02-30",
]
RANGE_ENDS = [
    "2026-4-1",
    "2090-12-31",
    "2026-03-08T03:15:00",
    "2025-11-02 01:45:00",
    "2026-04-01 10:00",
]
FOLDERS = [
    "",
    "",
    "",
    "shared",
    "Shared",
    "../up",
    "a/b",
    "a%2Fb",
    "Prüfung: 50%",
    "..",
    "x" * 300,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "web_logs": [_random_log_row(rng, log_id) for log_id in range(-50, 2400)],
        "submissions": [
            _random_submission(rng, submission_id) for submission_id in range(-20, 700)
        ],
        "pseudonyms": [
            _random_login(rng, user_id) for user_id in [SKEWED_USER_ID, *USERS] * 2
        ],
        "enrollments": [
            _random_enrollment(rng, user_id)
            for user_id in ([SKEWED_USER_ID] * 2 + USERS) * 6
        ],
        "courses": [
            {"id": n, "sis_source_id": f"S{n}", "name": COURSE_NAMES[n % 4]}
            for n in COURSES
        ],
        "assignments": [
            _random_assignment(rng, assignment_id) for assignment_id in ASSIGNMENTS[:-2]
        ],
        "quizzes": [{"id": n, "title": rng.choice(TITLES)} for n in range(4)],
        "discussion_topics": [{"id": n, "title": rng.choice(TITLES)} for n in range(4)],
        "lms_conversations": [
            {"id": n, "subject": rng.choice(TITLES)} for n in range(4)
        ],
        "audit_requests": [
            _random_audit_request(rng, request_id) for request_id in range(60)
        ],
        "geo_primary": [
            _random_geo_response(rng, ip) for ip in [GATEWAY_IP, "", *IP_ADDRESSES[1:]]
        ],
        "geo_fallback": [
            _random_geo_response(rng, ip) for ip in [GATEWAY_IP, *IP_ADDRESSES[2:]]
        ],
    }
    for rows in tables.values():
        for row in rows:
            nullable_columns = sorted(
                row.keys() - {"id", "request_id", "ip", "received_at"}
            )
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.03}
            )
    logs = tables["web_logs"]
    logs += [{**row, "id": 2**55 + n} for n, row in enumerate(rng.sample(logs, 60))]
    logs += rng.choices(logs, k=200)
    rng.shuffle(logs)
    tables["assignment_deadlines"] = [
        {
            "assignment_id": assignment_id,
            "due_at": rng.choice([None, *BASE_TIMESTAMPS[:3] * 3]),
        }
        for assignment_id in ASSIGNMENTS
    ]
    _add_foreign_requests(rng, tables)
    _add_sign_ins(rng, logs)
    return tables


def _add_foreign_requests(rng: random.Random, tables: dict[str, list[dict]]) -> None:
    """Add requests from two more countries so that accounts change country within minutes."""
    for index, (ip, country) in enumerate(FOREIGN_IP_COUNTRIES.items()):
        body = json.dumps({"country": country})
        tables["geo_primary"].append({"ip": ip, "status": 200, "body": body})
        log_ids = range(3000 + 100 * index, 3040 + 100 * index)
        tables["web_logs"] += [
            _random_log_row(rng, log_id) | {"remote_ip": ip} for log_id in log_ids
        ]


def _add_sign_ins(rng: random.Random, logs: list[dict]) -> None:
    """Add anonymous sign-in attempts, mostly failed, from the gateway and a few other IPs."""
    route = {"web_application_controller": "login", "web_application_action": "create"}
    for log_id in range(4000, 4400):
        timestamp = _random_timestamp(rng)
        ip = rng.choice([GATEWAY_IP, *IP_ADDRESSES[:2], "203.0.113.9", ""])
        row = {
            "id": log_id,
            "timestamp": timestamp,
            "received_at": timestamp,
            "remote_ip": ip,
            **route,
        }
        row["http_status"] = rng.choice([399, 400, 401, 401, 401, 499, 500])
        logs += [row] * rng.choice([1, 1, 1, 2])


def _random_user_id(rng: random.Random) -> int:
    return SKEWED_USER_ID if rng.random() < 1 / 3 else rng.choice(USERS)


def _random_timestamp(rng: random.Random) -> datetime:
    jitter = rng.choice([0, 0, 0, 0, 1, -1]) * MICROSECOND
    return rng.choice(BASE_TIMESTAMPS) + rng.randint(-9, 9) * 5 * MINUTE + jitter


def _random_log_row(rng: random.Random, log_id: int) -> dict:
    user_id = _random_user_id(rng)
    timestamp = _random_timestamp(rng)
    assignment_id = rng.choice(ASSIGNMENTS)
    controller, action, method = rng.choice(ROUTES)
    user_ip = IP_ADDRESSES[(user_id + (rng.random() < 0.04)) % len(IP_ADDRESSES)]
    urls = [
        f"/assignments/{assignment_id}",
        f"/courses/1/assignments/{assignment_id}/submit?next=/assignments/45",
        f"/assignments/0{assignment_id}",
        f"/assignments/assignments/{assignment_id}99999999999999999999",
        rng.choice(TITLES),
    ]
    return {
        "id": log_id,
        "user_id": user_id,
        "timestamp": timestamp,
        "received_at": timestamp + rng.choice([0, 0, 0, 1, 2, -1, 1500]) * HOUR,
        "remote_ip": rng.choice(
            [GATEWAY_IP, GATEWAY_IP, GATEWAY_IP, user_ip, user_ip, ""]
        ),
        "user_agent": rng.choice(USER_AGENTS),
        "session_id": rng.choice(
            [f"{user_id}-{timestamp:%j}-{n}" for n in range(5)] + [user_ip, ""]
        ),
        "http_method": method,
        "http_status": rng.choice([200, 200, 200, 399, 400, 500, 599, 600]),
        "url": rng.choice(urls),
        "web_application_controller": controller,
        "web_application_action": action,
        "web_application_context_type": rng.choice(["Course", "Course", "Assignment"]),
        "web_application_context_id": rng.choice(ASSIGNMENTS),
        "assignment_id": rng.choice([None, None, assignment_id]),
        "quiz_id": rng.choice([None, None, rng.randrange(6)]),
        "conversation_id": rng.choice([None, None, rng.randrange(6)]),
        "discussion_id": rng.choice([None, None, rng.randrange(6)]),
        "course_id": rng.choice([*COURSES, 99]),
        "participated": rng.choice([0, 0, 0, 1, 1, 2]),
    }


def _random_submission(rng: random.Random, submission_id: int) -> dict:
    submission_types = ["online_upload", "online_quiz"] * 2 + [
        "External_Tool",
        "basic_lti_launch",
        "",
    ]
    return {
        "id": submission_id,
        "user_id": _random_user_id(rng),
        "assignment_id": rng.choice(ASSIGNMENTS),
        "attempt": rng.randint(1, 3),
        "submitted_at": _random_timestamp(rng),
        "workflow_state": rng.choice(
            ["submitted", "graded"] * 5 + ["Graded", "deleted"]
        ),
        "submission_type": rng.choice(submission_types),
        "score": rng.choice([rng.uniform(0, 100)] * 20 + [float("nan"), float("inf")]),
        "graded_at": rng.choice([None, _random_timestamp(rng)]),
    }


def _random_login(rng: random.Random, user_id: int) -> dict:
    username = f"é{user_id % 20}"
    return {
        "user_id": user_id,
        "unique_id": rng.choice([username] * 4 + [username.upper(), f"{username} "]),
    }


def _random_enrollment(rng: random.Random, user_id: int) -> dict:
    return {
        "user_id": user_id,
        "course_id": rng.choice(COURSES),
        "type": rng.choice(["StudentEnrollment"] * 5 + ["TaEnrollment"]),
        "workflow_state": rng.choice(["active"] * 5 + ["Active", "completed"]),
    }


def _random_assignment(rng: random.Random, assignment_id: int) -> dict:
    return {
        "id": assignment_id,
        "title": rng.choice(TITLES),
        "context_type": "Group" if assignment_id == 46 else "Course",
        "context_id": 99 if assignment_id == 45 else rng.choice(COURSES),
    }


def _random_audit_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "username": rng.choice(
            [_random_login(rng, _random_user_id(rng))["unique_id"]] * 9 + ["nobody", ""]
        ),
        "start_text": rng.choice(RANGE_STARTS[:3] * 2 + RANGE_STARTS),
        "end_text": rng.choice(RANGE_ENDS[:2] * 2 + RANGE_ENDS),
        "output_name": rng.choice(FOLDERS),
    }


def _random_geo_response(rng: random.Random, ip: str) -> dict:
    """Generate a response compatible with both providers' parsers, sometimes deliberately malformed."""
    country = rng.choice(["XA", "XA", "XB", "XC", ""])
    body = json.dumps(
        {
            "success": rng.choice([True] * 5 + [False, "true", 1]),
            "country": country,
            "country_code": country,
            "region": rng.choice(["North", "", None]),
            "city": rng.choice(["Åby", "Bree", "", 7]),
            "org": "Example Net",
            "connection": rng.choice(
                [{"isp": "I"}, {"isp": "", "org": "O"}, "x", None]
            ),
        }
    )
    return {
        "ip": ip,
        "status": rng.choice([200] * 4 + [429]),
        "body": rng.choice([body] * 9 + [body[:-5], f"[{body}]", f"{body} x", "{}"]),
    }
