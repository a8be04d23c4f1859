"""Test that the models score the expected rows and are accurate on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from coursetrail.geo.resolve import RESOLVED_SCHEMA
from coursetrail.models import queries
from coursetrail.models.expected_score import estimate_expected_scores
from coursetrail.models.participation import estimate_participation
from coursetrail.models.session_anomalies import score_session_anomalies
from coursetrail.models.session_owner import predict_session_owners
from coursetrail.sources.tables import Tables
from tests.support.expected import sql_rows
from tests.support.rows import (
    HOUR,
    NOON,
    SUBMIT_FIELDS,
    log_row,
    collect_dict,
    make_source_df,
)

CONFIDENCE_ROLES_SQL = """
    WITH weak AS (SELECT submission_id, first(remote_ip ORDER BY place) AS weak_ip
                  FROM ranked_candidates WHERE tier = 3 AND NOT strict_url GROUP BY submission_id)
    SELECT submission_id,
           CASE WHEN match_tier = 3 THEN 'apply' WHEN submission_id % 5 = 0 THEN 'test'
                ELSE 'train' END,
           if(match_tier = 1, remote_ip = weak_ip, NULL)
    FROM best_match JOIN weak USING (submission_id)
    WHERE match_tier <> 2 AND remote_ip <> '' AND weak_ip <> ''"""

SESSION_ROLES_SQL = """
    WITH sessions AS (
        SELECT session_id, min(user_id) AS owner, arg_min(remote_ip, id) AS ip,
               if(owner IS NULL, 'apply', if(min(id) % 5 = 0, 'test', 'train')) AS role
        FROM web_logs WHERE session_id <> '' AND remote_ip <> ''
        GROUP BY session_id HAVING count(DISTINCT user_id) <= 1
    ), by_address AS (
        SELECT ip, owner AS usual FROM sessions WHERE role = 'train' GROUP BY ip, owner
        QUALIFY row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, owner) = 1
    )
    SELECT session_id, role, owner, usual
    FROM sessions LEFT JOIN by_address USING (ip) WHERE role <> 'train'"""


def match_confidence(spark, folder):
    rows = queries.learn_match_confidence(spark, folder).collect()
    expected = sql_rows(
        folder, CONFIDENCE_ROLES_SQL, uses="ranked_candidates, best_match"
    )
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    return rows


def test_match_confidence_finds_weak_candidates_in_edge_case_data(
    spark, awkward_folder
):
    assert match_confidence(spark, awkward_folder)


def test_match_confidence_auc_and_calibration_on_held_out_rows(spark, large_folder):
    held_out = [
        row for row in match_confidence(spark, large_folder) if row.role == "test"
    ]
    labels = np.array([row.label for row in held_out])
    scores = np.array([row.probability for row in held_out])
    auc = np.mean((np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)
    assert auc >= 0.7
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_participation_beats_base_rate_on_held_out_rows(spark, small_folder):
    rows = queries.learn_participation(spark, small_folder).collect()
    expected = sql_rows(
        small_folder,
        """SELECT DISTINCT id, if(participated IS NULL, 'apply', 'test'), participated FROM web_logs
           WHERE participated IS NULL OR (participated IN (0, 1) AND id % 5 = 0)""",
    )
    assert Counter(row[:3] for row in rows) == Counter(expected)
    labels, scores = np.array([row[2:] for row in rows if row.role == "test"]).T
    assert np.mean((labels - scores) ** 2) <= 0.3 * labels.var()


@pytest.mark.parametrize(
    "flags", [[], [0, 0], [0, 1]], ids=["no rows", "one label", "both labels"]
)
def test_participation_handles_minimal_training_data(spark, flags):
    rows = [
        log_row(n + 1, participated=flag, **SUBMIT_FIELDS)
        for n, flag in enumerate(flags)
    ]
    logs = make_source_df(
        spark, "web_logs", [*rows, log_row(8), log_row(10, participated=2)]
    )
    (row,) = estimate_participation(logs).collect()
    assert row[:3] == (8, "apply", None) and 0 < row.probability < 1


def assert_least_squares(actual, rows):
    """Compare ``actual`` to a least-squares fit of ``rows`` (id, log_rows, reading_rows, score)."""
    _, log_rows, reading_rows, scores = np.array(sorted(rows), dtype=float).T
    features = np.column_stack(
        [np.ones(len(rows)), np.log1p(log_rows), np.log1p(reading_rows)]
    )
    fitted = features @ np.linalg.lstsq(features, scores)[0]
    threshold = max(2 * np.sqrt(np.mean((scores - fitted) ** 2)), 0.001)
    actual = sorted(actual.collect())
    assert [row.submission_id for row in actual] == sorted(row[0] for row in rows)
    assert [row.expected_score for row in actual] == pytest.approx(list(fitted))
    assert [row.unusually_high for row in actual] == list(scores - fitted > threshold)


@pytest.mark.parametrize("data_set", ["small_folder", "awkward_folder"])
def test_expected_scores_match_least_squares_fit(spark, request, data_set):
    folder = request.getfixturevalue(data_set)
    rows = sql_rows(
        folder,
        """SELECT id, log_rows, reading_rows, score
           FROM work_before_submission JOIN submissions ON id = submission_id
           WHERE workflow_state = 'graded' AND isfinite(score)""",
        uses="work_before_submission",
    )
    assert_least_squares(queries.learn_expected_score(spark, folder), rows)


@pytest.mark.parametrize("spread", [0, 1], ids=["constant", "collinear"])
def test_expected_scores_handle_degenerate_features(spark, spread):
    rows = [
        (n, 3 + spread * n, 3 + spread * n, 50.0 + n % 3 + 40 * (n == 4))
        for n in range(30)
    ]
    df = spark.createDataFrame(
        rows, ["submission_id", "log_rows", "reading_rows", "score"]
    )
    graded = df.selectExpr("submission_id", "score", "'graded' AS workflow_state")
    assert_least_squares(estimate_expected_scores(df.drop("score"), graded), rows)


@pytest.mark.parametrize("data_set", ["small_folder", "awkward_folder"])
def test_activity_clusters_fit_at_least_as_well_as_peak_period_baseline(
    spark, request, data_set
):
    folder = request.getfixturevalue(data_set)
    users = sql_rows(
        folder,
        "SELECT user_id, list(hour(wall)) FROM user_logs GROUP BY 1 HAVING count(*) >= 20",
        uses="user_logs",
    )
    counts = np.array([np.bincount(hours, minlength=24) for _, hours in sorted(users)])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def squared_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in labels]
        )
        return ((profiles - centroids) ** 2).sum(axis=1)

    actual = sorted(queries.learn_activity_rhythms(spark, folder).collect())
    assert [row[:3] for row in actual] == [
        (user, hourly_counts.sum(), hourly_counts.argmax())
        for (user, _), hourly_counts in zip(sorted(users), counts, strict=True)
    ]
    clusters = np.array([row.cluster for row in actual])
    assert set(clusters) <= {0, 1, 2, 3}
    assert [row.squared_distance for row in actual] == pytest.approx(
        list(squared_distances(clusters))
    )
    peak_periods = counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert (
        squared_distances(clusters).sum()
        <= squared_distances(peak_periods).sum() + 1e-12
    )


def test_session_owner_model_beats_ip_baseline(spark, small_folder):
    rows = queries.learn_session_owner(spark, small_folder).collect()
    expected = sql_rows(small_folder, SESSION_ROLES_SQL)
    assert Counter(row[:3] for row in rows) == Counter(row[:3] for row in expected)
    model_errors, baseline_errors = (
        sum(
            role == "test" and owner != predicted
            for _, role, owner, predicted in predictions
        )
        for predictions in (rows, expected)
    )
    assert model_errors <= 0.5 * baseline_errors


def test_held_out_owner_labels_do_not_leak_into_predictions(spark, awkward_folder):
    logs = Tables.open(spark, awkward_folder).web_logs
    rows = predict_session_owners(logs).collect()
    expected = sql_rows(awkward_folder, SESSION_ROLES_SQL)
    assert Counter(row[:3] for row in rows) == Counter(row[:3] for row in expected)
    is_held_out = col("session_id").isin(
        [row.session_id for row in rows if row.role == "test"]
    )
    masked_logs = logs.withColumn(
        "user_id", when(is_held_out, -99).otherwise(col("user_id"))
    )
    assert collect_dict(
        predict_session_owners(masked_logs), "session_id", "guessed_user_id"
    ) == {row.session_id: row.guessed_user_id for row in rows}


def test_foreign_session_ranks_first_and_users_only_session_scores_zero(spark):
    ip_geo = spark.createDataFrame(
        [(ip, "primary", ip.upper(), None, ip, None) for ip in ("home", "away")],
        RESOLVED_SCHEMA,
    )
    baseline = {"remote_ip": "home", "user_agent": "Agent/1"}
    rows = [
        log_row(n, NOON + 24 * n * HOUR, session_id=f"usual{n}", **baseline)
        for n in range(8)
    ]
    rows += [
        log_row(20, session_id="abroad", **baseline | {"remote_ip": "away"}),
        log_row(21, NOON - 6 * HOUR, session_id="at night", **baseline),
        log_row(22, session_id="only one", user_id=2),
    ]
    ranked = score_session_anomalies(
        make_source_df(spark, "web_logs", rows * 2), ip_geo
    )
    actual = {row.session_id: row for row in ranked.collect()}
    assert len(actual) == len(rows) and {row.log_rows for row in actual.values()} == {1}
    assert (actual["abroad"].anomaly_rank, actual["abroad"].main_reason) == (
        1,
        "country",
    )
    assert (actual["at night"].anomaly_rank, actual["at night"].main_reason) == (
        2,
        "hours",
    )
    assert (actual["only one"].score, actual["only one"].anomaly_rank) == (0, len(rows))


def test_browser_surprise_matches_per_user_session_frequencies(spark, awkward_folder):
    sessions = sql_rows(
        awkward_folder,
        """SELECT user_id, session_id, count(*), list(user_agent) FILTER (user_agent <> '')
           FROM user_logs WHERE session_id <> '' GROUP BY ALL ORDER BY 1, 2""",
        uses="user_logs",
    )
    actual = sorted(queries.learn_session_anomalies(spark, awkward_folder).collect())
    for row, (user, session, log_rows, agents) in zip(actual, sessions, strict=True):
        history = [set(other[3]) for other in sessions if other[0] == user and other[3]]
        frequencies = [
            np.mean([agent in agent_set for agent_set in history])
            for agent in agents or []
        ]
        assert (row.user_id, row.session_id, row.log_rows) == (user, session, log_rows)
        assert row.browser_surprise == pytest.approx(
            -np.mean(np.log(frequencies or [1]))
        )
        assert row.anomaly_rank == 1 + sum(other.score > row.score for other in actual)
