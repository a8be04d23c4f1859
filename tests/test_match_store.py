"""Test refreshing stored matches with batches too large to broadcast. All data is synthetic."""

from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.matching.store import MatchStore
from coursetrail.storage.keyed_table import KeyedTable
from tests.support.plans import measure_shuffle_rows
from tests.support.rows import (
    HOUR,
    MINUTE,
    NOON,
    log_row,
    collect_dict,
    make_source_df,
    submission_row,
)


def test_only_log_rows_near_submissions_are_shuffled(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    shuffle_row_counts, merge = [], KeyedTable.merge

    def spy_merge(table, upserts):
        shuffle_row_counts.extend(measure_shuffle_rows(upserts))
        merge(table, upserts)

    def make_hourly_logs(first_id, start):
        rows = [log_row(first_id + n, start + n * HOUR) for n in range(1000)]
        return make_source_df(spark, "web_logs", rows)

    def make_submission_df(*args):
        return filter_eligible_submissions(
            make_source_df(spark, "submissions", [submission_row(*args)])
        )

    monkeypatch.setattr(KeyedTable, "merge", spy_merge)
    store = MatchStore(spark, str(tmp_path))
    initial_logs = make_hourly_logs(0, NOON + 20 * MINUTE)
    late_logs = make_hourly_logs(1000, NOON - MINUTE)
    store.refresh(make_submission_df(1, NOON), initial_logs, initial_logs)
    assert collect_dict(store.table.read(), "submission_id", "log_id") == {1: 0}
    store.refresh(
        make_submission_df(2, NOON + 90 * MINUTE),
        late_logs,
        initial_logs.union(late_logs),
    )
    assert collect_dict(store.table.read(), "submission_id", "log_id") == {
        1: 1000,
        2: 1,
    }
    assert max(shuffle_row_counts) < 100
