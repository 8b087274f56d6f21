"""Landed JSON files read back into the feed tables give the same records."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.functions.columns import stamp_load_time
from strata.plans import staging
from strata.sources.feeds import (landed_detail_docs, landed_plan_pages, landed_unit_files,
                                  number_in_order, read_landed_documents)
from tests import brute
from tests.compare import assert_same_rows


def land(folder, bodies):
    os.makedirs(folder)
    for name, body in bodies:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)


def test_plan_pages_from_files(spark, data_root, tmp_path):
    pages = pq.read_table(os.path.join(data_root, "sf0.01", "plan_pages.parquet")).to_pylist()
    folder = str(tmp_path / "plans")
    land(folder, [(f"page-{p['page_id']:05d}.json", p["body"]) for p in pages])
    landed = landed_plan_pages(read_landed_documents(spark, folder))
    got = [(r.page_id, r.position, r.id, brute.canon(r.academic_plan_in_field_of_study),
            brute.canon(r.wp_in_academic_plan), r.disciplines)
           for r in staging.plan_feed_rows(landed).collect()]
    ranks = {pid: i + 1 for i, pid in enumerate(sorted(p["page_id"] for p in pages))}
    expected = [(ranks[r["page_id"]], r["position"], r["id"],
                 brute.canon(r["academic_plan_in_field_of_study"]),
                 brute.canon(r["wp_in_academic_plan"]), r["disciplines"])
                for r in brute.feed_records(pages)]
    assert_same_rows(got, expected, "landed plan pages")


def test_unit_and_detail_files(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    files = pq.read_table(os.path.join(base, "unit_files.parquet")).to_pylist()
    land(str(tmp_path / "units"), [(f"units-{i}.json", f["body"]) for i, f in enumerate(files)])
    units = staging.unit_feed_rows(landed_unit_files(
        read_landed_documents(spark, str(tmp_path / "units"))))
    assert units.count() == len(brute.unit_records(files))

    docs = pq.read_table(os.path.join(base, "detail_docs.parquet")).to_pylist()[:20]
    land(str(tmp_path / "details"), [(f"{d['plan_id']}-{d['fetch_id']:04d}.json", d["body"])
                                     for d in docs])
    landed = landed_detail_docs(read_landed_documents(spark, str(tmp_path / "details")),
                                F.regexp_extract("file_name", r"/(\d+)-\d+\.json$", 1)
                                .cast("bigint"))
    assert sorted(r.plan_id for r in landed.collect()) == sorted(d["plan_id"] for d in docs)


def test_load_time_is_wall_clock_in_the_zone(spark):
    instant = dt.datetime(2024, 7, 1, 1, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "at timestamp")
    got = df.select(stamp_load_time("at", "Asia/Yekaterinburg").alias("t")).first().t
    assert got == dt.datetime(2024, 7, 1, 6, 0)


def _plan_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _plan_nodes(children.apply(i))


def test_file_numbering_is_spread_over_tasks(spark, tmp_path):
    """The one ordered pass carries a row for each range of names, never names or bodies."""
    folder = str(tmp_path / "pages")
    land(folder, [(f"page-{i}.json", '[{"id": %d}]' % i) for i in (3, 1, 2)])
    landed = landed_plan_pages(read_landed_documents(spark, folder))
    assert [r.page_id for r in landed.orderBy("body").collect()] == [1, 2, 3]
    plan = landed._jdf.queryExecution().optimizedPlan()
    windows = [n for n in _plan_nodes(plan) if n.nodeName() == "Window"]
    assert windows
    for window in windows:
        columns = window.output().toString()
        assert not any(name in columns for name in ("file_name", "value", "body"))


def test_numbers_follow_order_over_many_ranges(spark):
    names = spark.range(5000).selectExpr("sha2(string(id), 256) AS name").repartition(7)
    with_numbers = number_in_order(names, "name", "n").collect()
    assert [r.name for r in sorted(with_numbers, key=lambda r: r.n)] == sorted(r.name for r in with_numbers)
    assert sorted(r.n for r in with_numbers) == list(range(1, 5001))
