"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from coursetrail.estimates import queries
from coursetrail.estimates.frequent import find_heavy_hitters
from tests.support.expected import sql_rows


@pytest.fixture(params=["large_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(*exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def assert_quantiles(estimates, probabilities, sorted_values, slack):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (probability + slack) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (probability - slack) * len(sorted_values) - 1
        )


def test_approx_distinct_addresses_and_users(spark, folder):
    exact = sql_rows(
        folder,
        """SELECT period, count(*), count(DISTINCT nullif(remote_ip, '')), count(DISTINCT user_id)
           FROM (SELECT *, unnest([timestamp::DATE::TEXT, strftime(timestamp, '%Y-%m'), 'all'])
                               AS period
                 FROM web_logs WHERE timestamp IS NOT NULL)
           GROUP BY period ORDER BY period""",
    )
    actual = sorted(queries.approx_distinct_addresses(spark, folder).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[2:] for row in actual] == [approx_estimate(*row[2:]) for row in exact]


def test_approx_course_reach(spark, folder):
    exact = sql_rows(
        folder,
        """WITH seen AS (SELECT DISTINCT course_id, date_trunc('week', wall)::DATE AS week, user_id
                         FROM user_logs WHERE course_id IS NOT NULL)
           SELECT course_id, week, count(*),
                  (SELECT count(DISTINCT user_id) FROM seen e
                   WHERE e.course_id = s.course_id AND e.week <= s.week)
           FROM seen s GROUP BY course_id, week ORDER BY course_id, week""",
        uses="user_logs",
    )
    actual = sorted(queries.approx_course_reach(spark, folder).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[2:] for row in actual] == [approx_estimate(*row[2:]) for row in exact]


def test_approx_match_distance(spark, folder):
    exact = sql_rows(
        folder,
        """SELECT match_tier, submission_type, list(distance_us ORDER BY distance_us)
           FROM best_match JOIN submissions ON id = submission_id
           WHERE log_id IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
        uses="best_match",
    )
    actual = sorted(queries.approx_match_distance(spark, folder).collect())
    for row, (tier, submission_type, distances) in zip(actual, exact, strict=True):
        assert row[:3] == (tier, submission_type, len(distances))
        assert_quantiles(row[3:], (0.5, 0.9, 0.99), distances, slack=0.005)


def test_approx_log_delay(spark, folder):
    exact = sql_rows(
        folder,
        """SELECT timestamp::DATE, list_sort(list(epoch_us(received_at) - epoch_us(timestamp)))
           FROM web_logs WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    actual = sorted(queries.approx_log_delay(spark, folder).collect())
    for row, (day, delays) in zip(actual, exact, strict=True):
        assert (row.log_date, row.log_rows, row.max_us) == (
            day,
            len(delays),
            delays[-1],
        )
        assert_quantiles(row[2:5], (0.5, 0.95, 0.99), delays, slack=0.002)


def test_approx_heavy_sources(spark, folder):
    exact = sql_rows(
        folder,
        """SELECT kind, value, count(*), sum(count(*)) OVER (PARTITION BY kind)
           FROM (SELECT unnest(['address', 'agent', 'user']) AS kind,
                        unnest([remote_ip, user_agent, user_id::TEXT]) AS value FROM web_logs)
           WHERE value <> '' GROUP BY kind, value""",
    )
    actual = {
        row[:2]: row for row in queries.approx_heavy_sources(spark, folder).collect()
    }
    for kind, value, count, total_rows in exact:
        row = actual.pop((kind, value), None)
        if row is None:
            assert count < 0.001 * total_rows
        else:
            assert row.total_rows == total_rows
            assert count >= 0.0005 * total_rows >= abs(row.log_rows - count)
    assert not actual


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "if(id % 1000 = 0, 'heavy', if(id % 2100 = 1, 'light', hex(id)))"
    logs = spark.range(1_000_000).selectExpr(
        f"{ip_expr} AS remote_ip", "'' AS user_agent", "bigint(NULL) AS user_id"
    )
    (row,) = find_heavy_hitters(logs).collect()
    assert row == ("address", "heavy", pytest.approx(1000, abs=250), 1_000_000)
