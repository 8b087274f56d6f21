"""The stored newest disciplines, night after night, against deriving them from all plans."""

import json
import random
from datetime import datetime, timedelta

from strata.plans import jobs, staging
from tests.compare import assert_same_rows

PLANS = "id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, update_ts timestamp_ntz"
DISCIPLINES = "id bigint, discipline_code string, title string, description string, status string, update_ts timestamp_ntz"


def made_plans(rng, day, n):
    """Plan versions made up for the test; some arrive late, without a time or tied."""
    rows = []
    for _ in range(n):
        listed = [{"id": rng.choice([k, str(k)]), "discipline_code": f"c{k}", "title": rng.choice(["a", "b", None]),
                   "description": rng.choice(["", "x", "y"]), "status": rng.choice(["AC", "EX"])}
                  for k in rng.choices(range(1, 30), k=4)]
        at = rng.choice([day, day, day - timedelta(days=rng.randrange(5)), None])
        rows.append((rng.randrange(50), "[]", rng.choice([json.dumps(listed), None, "[]"] + [json.dumps(listed)] * 3), at))
    return rows


def test_each_night_appends_what_all_plans_would_give(spark, tmp_path):
    rng = random.Random(3)
    plans, history, start = [], [], datetime(2024, 1, 1)
    appended = 0
    for night in range(5):
        new = made_plans(rng, start + timedelta(days=night), 40 if night == 0 else 8)
        plans += new
        every = spark.createDataFrame(plans, PLANS)
        stored = spark.createDataFrame(history, DISCIPLINES)
        newest = jobs.newest_discipline_versions(every if night == 0 else every.limit(0), spark.createDataFrame(new, PLANS),
                                                 str(tmp_path / "newest"), f"{night:03d}")
        got = [tuple(r) for r in staging.changes_of_disciplines(newest, stored).collect()]
        assert_same_rows(got, [tuple(r) for r in staging.discipline_changes(every, stored).collect()], f"night {night}")
        history += got
        appended += bool(night and got)
    assert appended >= 3
