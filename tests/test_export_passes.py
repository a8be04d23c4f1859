"""Test how many passes an export makes over its input rows. All test data is synthetic."""

from coursetrail.plans import exports
from coursetrail.plans.exports import ACTIVITY, Output
from tests.support.plans import physical_plan, count_plan_nodes, capture_write_plans


def make_two_owners(spark):
    return spark.range(2).selectExpr(
        "id AS request_id", "'f' || id AS folder", "'f' || id AS stem"
    )


def read_part_values(root, folder):
    parts = sorted(root.glob(f"folders/folder={folder}/*/part-*"))
    return [[int(value) for value in part.read_text().split()[1:]] for part in parts]


def test_multipart_extract_is_sorted_once(spark, tmp_path, monkeypatch):
    plans, write_lines = [], exports.write_lines

    def spy_write_lines(df, *args, **kwargs):
        plans.append(physical_plan(df))
        write_lines(df, *args, **kwargs)

    monkeypatch.setattr(exports, "write_lines", spy_write_lines)
    df = spark.range(10).selectExpr(
        "id DIV 7 AS request_id", "-id AS at_us", "id AS value"
    )
    exports.export(Output(ACTIVITY, df, 10, 3), make_two_owners(spark), str(tmp_path))
    assert count_plan_nodes(plans, "Window", "tie") == 1
    assert read_part_values(tmp_path, "f0") == [[6, 5, 4], [3, 2, 1], [0]]
    assert read_part_values(tmp_path, "f1") == [[9, 8, 7]]


def test_overwriting_folders_counts_rows_once(spark, tmp_path, monkeypatch):
    def run_export(offset):
        df = spark.range(6).selectExpr(
            "id % 2 AS request_id", "id AS at_us", f"id + {offset} n"
        )
        exports.export(
            Output(ACTIVITY, df, 6, 3), make_two_owners(spark), str(tmp_path)
        )

    run_export(0)
    plans = capture_write_plans(monkeypatch)
    run_export(10)
    assert sum("Range (0, 6," in plan for plan in plans) == 1
    assert read_part_values(tmp_path, "f0") == [[10, 12, 14]]
    assert read_part_values(tmp_path, "f1") == [[11, 13, 15]]
