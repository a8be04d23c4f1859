"""Test ingesting a large batch with a few late-arriving rows. All test data is synthetic."""

from coursetrail.operators import joins
from coursetrail.sources.landing import get_log_table, with_log_date
from tests.support.plans import count_plan_nodes, capture_write_plans
from tests.support.rows import HOUR, NOON, log_row, make_source_df, collect_multiset


def test_few_late_rows_do_not_trigger_full_key_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    table = get_log_table(spark, str(tmp_path))
    first_batch = [log_row(n) for n in range(500)]
    table.append_new(with_log_date(make_source_df(spark, "web_logs", first_batch)))
    second_batch = [
        first_batch[7],
        log_row(500),
        *(log_row(n, NOON + 24 * HOUR) for n in range(501, 1000)),
    ]
    plans = capture_write_plans(monkeypatch)
    table.append_new(with_log_date(make_source_df(spark, "web_logs", second_batch * 2)))
    assert count_plan_nodes(plans, "Exchange") == 1
    assert collect_multiset(table.read(), "id") == {(n,): 1 for n in range(1000)}
