"""Rules counted while a batch is written."""

import os

from strata.operators.quality import append_checked

LIMITS = {"code": 3}


def found(report):
    return {r.rule: (r.row_count, r.violations) for r in report.collect()}


def test_counts_come_with_the_write(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "abc"), (2, "abcd"), (None, "жжжж"), (4, None)], "id int, code string")
    folder, report = append_checked(df, table, "r1", LIMITS, ["id", "code"])
    expected = {"code_length": (4, 2), "id_missing": (4, 1), "code_missing": (4, 1)}
    assert found(report) == expected
    assert spark.read.parquet(folder).count() == 4
    # Again with other rows: the stored batch stays and is counted.
    again, report = append_checked(df.limit(1), table, "r1", LIMITS, ["id", "code"])
    assert again == folder and found(report) == expected


def test_no_rows_break_no_rule(spark, tmp_path):
    df = spark.createDataFrame([(1, "abcd")], "id int, code string")
    for name, empty in [("a", df.limit(0)), ("b", df.where("id = 2")), ("c", df.join(df.where("id > 5"), "id", "left_semi"))]:
        _, report = append_checked(empty, str(tmp_path / name), "r1", LIMITS, ["id"])
        assert found(report) == {"code_length": (0, 0), "id_missing": (0, 0)}
