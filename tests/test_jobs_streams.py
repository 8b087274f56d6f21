"""Jobs and streams: reruns, restarts and several micro-batches change nothing."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans import detail, jobs, reports, staging
from strata.plans.snapshots import current_plan_details_table
from strata.sources.sinks import (append_batch, committed_batches, read_current, read_history,
                                  replace_table)
from strata.sources.tables import read_table, table_path
from strata.streaming import changes, statuses, trend
from tests import brute
from tests.compare import assert_same_rows

HISTORIES = ["unit_history", "plan_history", "detail_history", "discipline_history"]


def counts(df, column):
    return {r.table_name: r[column] for r in df.collect()}


def history_rows(spark, base, warehouse, name):
    return [tuple(r) for r in
            read_history(spark, [table_path(base, name)], f"{warehouse}/{name}").collect()]


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_staging_run_is_idempotent_and_restartable(spark, base, tmp_path):
    first = str(tmp_path / "first")
    appended = counts(jobs.run_staging(spark, base, first, "r1"), "appended_rows")
    assert appended["plan_history"] == staging.load_plans(spark, base).count()
    assert appended["unit_history"] == staging.load_units(spark, base).count()
    assert appended["plan_history"] > 0 and appended["detail_history"] > 0

    # The same run again writes nothing twice.
    assert counts(jobs.run_staging(spark, base, first, "r1"), "appended_rows") == appended
    # A run stopped after its first load and started again ends the same.
    second = str(tmp_path / "second")
    append_batch(staging.unit_changes(read_table(spark, base, "unit_files"),
                                      read_table(spark, base, "unit_history")),
                 f"{second}/unit_history", "r1")
    assert counts(jobs.run_staging(spark, base, second, "r1"), "appended_rows") == appended
    for name in HISTORIES:
        assert_same_rows(history_rows(spark, base, second, name),
                         [r for r in history_rows(spark, base, first, name)], name)

    # A later run over the same landed files finds nothing new.
    again = counts(jobs.run_staging(spark, base, first, "r2"), "appended_rows")
    assert set(again.values()) == {0}


def test_detail_rebuild(spark, base, tmp_path):
    warehouse = str(tmp_path / "detail")
    sizes = counts(jobs.run_detail_rebuild(spark, base, warehouse, "r1"), "row_count")
    assert sizes == {
        "editors": detail.build_editors(spark, base).count(),
        "states": detail.build_states(spark, base).count(),
        "plans": detail.build_plans(spark, base).count(),
        "disciplines": detail.build_disciplines(spark, base).count(),
        "discipline_editors": detail.build_discipline_editors(spark, base).count(),
        "discipline_plans": detail.build_discipline_plans_zipped(spark, base).count(),
    }
    assert counts(jobs.run_detail_rebuild(spark, base, warehouse, "r1"), "row_count") == sizes
    # The next night upserts into the current editors and rebuilds the rest.
    assert counts(jobs.run_detail_rebuild(spark, base, warehouse, "r2"), "row_count") == sizes
    editors = read_current(spark, f"{warehouse}/editors")
    assert editors.select("id").distinct().count() == editors.count()


def test_mart_refresh(spark, base, tmp_path):
    warehouse = str(tmp_path / "marts")
    sizes = counts(jobs.run_mart_refresh(spark, base, warehouse, "r1"), "row_count")
    assert sizes["verified_share"] == 1 and sizes["invalid_workload"] == 1
    for mart, query in jobs.MARTS.items():
        assert_same_rows([tuple(r) for r in read_current(spark, f"{warehouse}/{mart}").collect()],
                         [tuple(r) for r in query(spark, base).collect()], mart)
    assert counts(jobs.run_mart_refresh(spark, base, warehouse, "r1"), "row_count") == sizes


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_stream_reads_a_table_however_it_is_stored(spark, tmp_path, layout):
    rows = [(i, i % 3) for i in range(10)]
    frame, path = spark.createDataFrame(rows, "k bigint, part int"), table_path(str(tmp_path), "t")
    if layout == "file":
        pq.write_table(pa.table({"k": [r[0] for r in rows], "part": pa.array([r[1] for r in rows], pa.int32())}), path)
    else:
        frame.repartition(4).write.parquet(path, partitionBy="part" if layout == "partitioned" else None)
    frame.limit(1).write.parquet(table_path(str(tmp_path), "other"))
    (changes.read_stream(spark, str(tmp_path), "t", max_files=2).writeStream.format("parquet")
     .option("checkpointLocation", str(tmp_path / "checkpoint")).option("path", str(tmp_path / "out"))
     .trigger(availableNow=True).start().awaitTermination())
    found = spark.read.parquet(str(tmp_path / "out")).select("k", "part").collect()
    assert_same_rows([tuple(r) for r in found], rows, layout)


@pytest.mark.parametrize("query", [trend.stream_annotation_trend, trend.stream_approved_trend,
                                   changes.stream_detail_changes, statuses.stream_discipline_status_changes,
                                   changes.stream_plan_changes, changes.stream_unit_changes])
def test_streams_give_the_same_for_tables_of_many_files(spark, data_root, tmp_path, query):
    base = os.path.join(data_root, "sf0.001")
    for name in ["plan_history", "unit_history", "detail_history", "plan_pages", "unit_files", "detail_docs", "plan_page_runs"]:
        table, folder = pq.read_table(table_path(base, name)), table_path(str(tmp_path), name)
        os.makedirs(folder)
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
        pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    expected = [tuple(r) for r in query(spark, base).collect()]
    assert_same_rows([tuple(r) for r in query(spark, str(tmp_path)).collect()], expected, query.__name__)


@pytest.mark.parametrize("live, report", [(trend.annotation_trend, reports.annotation_share_trend_day),
                                          (trend.approved_trend, reports.approved_share_trend_day)])
def test_stream_trend_over_several_batches(spark, data_root, tmp_path, live, report):
    base = os.path.join(data_root, "odd")
    landing = str(tmp_path / "landing")
    # Reverse time order: the kept row must not depend on arrival order.
    table = pq.read_table(table_path(base, "plan_history"))
    table = table.take(pa.array(list(range(table.num_rows))[::-1]))
    os.makedirs(landing)
    for i in range(0, table.num_rows, 40):
        pq.write_table(table.slice(i, 40), os.path.join(landing, f"plans-{i:06d}.parquet"))
    stream = changes.read_stream(spark, landing, "plan_history", max_files=1,
                                 pattern="plans-*.parquet").select(
        "id", "wp_in_academic_plan", "update_ts")
    units = read_table(spark, base, "unit_history", ["fak_id", "wp_list", "update_ts"])
    found = trend.run_trend(spark, stream, units, str(tmp_path / "work"), live())
    assert_same_rows([tuple(r) for r in found.collect()],
                     [tuple(r) for r in report(spark, base).collect()], "live trend")


@pytest.mark.parametrize("max_files", [1, 1000])
def test_change_stream_follows_feed_order_whatever_lands_when(spark, data_root, tmp_path, max_files):
    base = os.path.join(data_root, "sf0.01")
    docs = pq.read_table(table_path(base, "detail_docs"))
    # Several versions of each plan, made up for the test, landing out of order in many files.
    rows = docs.to_pylist()
    again = [{**r, "fetch_id": r["fetch_id"] + 100_000 * k, "body": r["body"].replace("verified", state),
              "fetched_at": r["fetched_at"] + dt.timedelta(hours=k)}
             for k, state in enumerate(["in_work", "in_work", "rejected"], 1) for r in rows]
    rows += again
    random.Random(4).shuffle(rows)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    stored = current_plan_details_table(read_table(spark, base, "detail_history"))
    plan_ids = read_table(spark, base, "plan_history", ["id"]).distinct().checkpoint()

    def land(part, name):
        pq.write_table(pa.Table.from_pylist(part, docs.schema), os.path.join(landing, f"docs-{name}.parquet"))

    def run():
        stream = changes.read_stream(spark, landing, "detail_docs", max_files=max_files, pattern="docs-*.parquet")
        return changes.run_to_end(changes.detail_records(stream, plan_ids), stored, changes.DETAILS, work)

    half = len(rows) // 2
    for i in range(0, half, half // 11):  # enough files for a merge
        land(rows[i:min(i + half // 11, half)], f"a{i:06d}")
    run()
    land(rows[half:], "b")
    run()
    out = run()
    expected = brute.stream_details(rows, set(pq.read_table(table_path(base, "plan_history"))["id"].to_pylist()),
                                    pq.read_table(table_path(base, "detail_history")).to_pylist())
    actual = [(r.id, r.ap_isu_id, r.on_check, r.laboriousness,
               brute.canon(r.academic_plan_in_field_of_study), r.update_ts) for r in out.collect()]
    assert_same_rows(actual, expected, "restarted stream")
    held = changes.change_history(spark, work)
    assert held.columns == changes.DETAIL_OUTPUT
    assert_same_rows([tuple(r) for r in held.collect()], [tuple(r) for r in out.collect()], "history of changes")


def test_marts_from_detail_tables_equal_marts_from_staging(spark, base, tmp_path):
    detail_dir, from_staging, from_detail = (str(tmp_path / n) for n in ("d", "s", "m"))
    jobs.run_detail_rebuild(spark, base, detail_dir, "r1")
    jobs.run_mart_refresh(spark, base, from_staging, "r1")
    jobs.run_mart_refresh(spark, base, from_detail, "r1", detail_dir=detail_dir)
    for mart in jobs.MARTS:
        assert_same_rows([tuple(r) for r in read_current(spark, f"{from_detail}/{mart}").collect()],
                         [tuple(r) for r in read_current(spark, f"{from_staging}/{mart}").collect()],
                         mart)


def test_stopped_attempts_are_ignored_and_never_overwritten(spark, tmp_path):
    table = str(tmp_path / "t")
    stopped = os.path.join(table, "batch=b1", "attempt=0-stopped")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-0.parquet"), "w") as fh:
        fh.write("left by a stopped run")  # made up for the test: not a real parquet file
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    first = append_batch(rows, table, "b1")
    assert first != stopped and os.path.exists(os.path.join(stopped, "part-0.parquet"))
    assert append_batch(rows.limit(1), table, "b1") == first
    assert committed_batches(spark, table) == [first]
    assert read_history(spark, [], table).count() == 2
    v1 = replace_table(rows, str(tmp_path / "r"), "0001")
    v2 = replace_table(rows.limit(1), str(tmp_path / "r"), "0002")
    assert replace_table(rows, str(tmp_path / "r"), "0002") == v2
    assert read_current(spark, str(tmp_path / "r")).count() == 1 and os.path.exists(v1)


def test_catalog_lists_every_query_once():
    from strata import catalog
    names = catalog.QUERY_NAMES
    assert len(names) == len(set(names))
    assert all(callable(fn) for fn in catalog.queries().values())


def test_nightly_chain_builds_on_the_appended_batches(spark, base, tmp_path):
    warehouse = str(tmp_path / "wh")
    report = {(r.step, r.table_name): r.rows for r in
              jobs.run_nightly(spark, base, warehouse, "2024-07-01").collect()}
    details = read_history(spark, [table_path(base, "detail_history")],
                           f"{warehouse}/staging/detail_history")
    assert report[("detail", "plans")] == detail.plans_table(details).count()
    assert report[("staging", "detail_history")] > 0
    assert report[("marts", "verified_share")] == 1
    again = {(r.step, r.table_name): r.rows for r in
             jobs.run_nightly(spark, base, warehouse, "2024-07-01").collect()}
    assert again == report


def test_stream_trend_restarts_from_its_checkpoint(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    table = pq.read_table(table_path(base, "plan_history"))
    half = table.num_rows // 2
    units = read_table(spark, base, "unit_history", ["fak_id", "wp_list", "update_ts"])

    def run():
        stream = changes.read_stream(spark, landing, "plan_history", max_files=1,
                                     pattern="plans-*.parquet").select(
            "id", "wp_in_academic_plan", "update_ts")
        return trend.run_trend(spark, stream, units, work, trend.annotation_trend())

    pq.write_table(table.slice(half), os.path.join(landing, "plans-000001.parquet"))
    run()
    pq.write_table(table.slice(0, half), os.path.join(landing, "plans-000002.parquet"))
    run()
    final = run()
    assert_same_rows([tuple(r) for r in final.collect()],
                     [tuple(r) for r in reports.annotation_share_trend_day(spark, base).collect()],
                     "restarted trend")


def test_warehouse_run_reports_metrics_before_and_after(spark, base, tmp_path):
    out = jobs.run_warehouse(spark, base, str(tmp_path / "wh"), "r1").collect()
    by_metric = {r.metric: r for r in out}
    assert sorted(by_metric) == ["approved_disciplines", "filled_annotations", "invalid_workload", "verified_plans"]
    verified, invalid = by_metric["verified_plans"], by_metric["invalid_workload"]
    assert verified.share_before == reports.verified_plan_share(spark, base).first().ratio
    count = reports.invalid_plan_count(spark, base).first()
    assert (invalid.total_before, invalid.share_before) == (count.total_count, count.ratio)
    assert verified.total_after > verified.total_before
    trend_end = max(reports.approved_share_trend_day(spark, base).collect(), key=lambda r: r.total_count_disc)
    approved = by_metric["approved_disciplines"]
    assert (approved.total_before, approved.share_before) == (trend_end.total_count_disc, trend_end.ac_status_share)
    # Started again with the same id, the run reports the same.
    assert_same_rows(jobs.run_warehouse(spark, base, str(tmp_path / "wh"), "r1").collect(), out, "rerun")


def test_status_changes_of_late_pages(spark, data_root, tmp_path):
    pages = pq.read_table(table_path(os.path.join(data_root, "sf0.01"), "plan_page_runs"))
    order = list(range(pages.num_rows))
    random.Random(7).shuffle(order)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)

    def run():
        stream = changes.read_stream(spark, landing, "plan_page_runs", max_files=2, pattern="pages-*.parquet")
        return [tuple(r) for r in statuses.run_status_changes(stream, work).collect()]

    half = len(order) // 2
    for part, rows in enumerate([order[:4], order[4:half], order[half:]]):
        pq.write_table(pages.take(pa.array(rows)), os.path.join(landing, f"pages-{part}.parquet"))
        if part:
            seen = sorted(order[:half] if part == 1 else order)
            assert_same_rows(run(), brute.status_changes(pages.take(pa.array(seen)).to_pylist()), f"after part {part}")
