"""The dashboard's slices: shares by programme, year, education level and structural unit.

A current plan belongs to each programme, year and qualification of its current
details, and its disciplines are those its latest version lists. Disciplines count
once wherever they are counted, however many plans lead to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import is_filled, ratio
from strata.functions.json import DETAIL_FIELD, PLAN_DISCIPLINE, UNIT_DISCIPLINE, as_bigint, as_int, parse_array
from strata.plans import detail, jobs
from strata.plans.reports import APPROVED, REPORT_YEAR, VERIFIED, kept_from_versions
from strata.plans.snapshots import current_plan_details_table, current_plans_table, current_units_table
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

SLICES = ("programme", "year", "qualification", "unit_id")


def discipline_facts(plans: DataFrame, units: DataFrame) -> DataFrame:
    """(wp_id, unit_id, is_filled, cop_state) of every discipline at its last update.

    ``cop_state`` is its last known status. The plans' JSON is parsed once.
    """
    checkpoint_dir(plans.sparkSession)
    versions = detail.plan_side(plans).checkpoint()
    status = kept_from_versions(versions, units, with_status=True).select("wp_id", "cop_state")
    return (kept_from_versions(versions, units)
            .select("wp_id", "unit_id", F.coalesce(is_filled("wp_description"), F.lit(False)).alias("is_filled"))
            .join(status, "wp_id", "left"))


def plan_places(details: DataFrame) -> DataFrame:
    """Distinct (id, programme, year, qualification) of the plans' current details."""
    field = F.explode(parse_array("academic_plan_in_field_of_study", DETAIL_FIELD)).alias("f")
    return current_plan_details_table(details).select("id", field).select(
        "id", F.get_json_object("f.field_of_study", "$.number").alias("programme"), as_int("f.year").alias("year"),
        F.substring("f.qualification", 1, 20).alias("qualification")).distinct()


def taught_disciplines(plans: DataFrame) -> DataFrame:
    """Distinct (id, wp_id): the disciplines of each current plan."""
    element = F.explode(parse_array("wp_in_academic_plan", PLAN_DISCIPLINE)).alias("e")
    return (current_plans_table(plans).select("id", element).select("id", as_bigint("e.id").alias("wp_id"))
            .where(F.col("wp_id").isNotNull()).distinct())


def placed_disciplines(spark: SparkSession, base_dir: str, by: Sequence[str]) -> DataFrame:
    """One row for each discipline and place in the slices ``by``, with the discipline's facts."""
    plans = read_table(spark, base_dir, "plan_history")
    facts = discipline_facts(plans, read_table(spark, base_dir, "unit_history"))
    of_plans = [c for c in by if c != "unit_id"]
    places = plan_places(read_table(spark, base_dir, "detail_history")).select("id", *of_plans).distinct()
    return places.join(taught_disciplines(plans), "id").select(*of_plans, "wp_id").distinct().join(facts, "wp_id", "left")


def discipline_shares(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Counts and shares of filled and approved disciplines; ``rows`` has one row for
    each discipline and value of ``by``. ``with_status`` counts those that ever had a status."""
    counted = rows.groupBy(*by).agg(
        F.count("*").alias("disciplines"), F.count_if("is_filled").alias("filled"),
        F.count("cop_state").alias("with_status"),
        F.count_if(F.col("cop_state") == F.lit(APPROVED)).alias("approved"))
    return counted.select(*by, "disciplines", "filled", ratio("filled", "disciplines").alias("annotation_share"),
                          "with_status", "approved", ratio("approved", "with_status").alias("approved_share"))


def discipline_shares_by_programme_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved and annotation shares of disciplines per programme and year."""
    by = ["programme", "year"]
    return discipline_shares(placed_disciplines(spark, base_dir, by), by)


def discipline_shares_by_qualification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved and annotation shares of disciplines per education level."""
    return discipline_shares(placed_disciplines(spark, base_dir, ["qualification"]), ["qualification"])


def share_cube(rows: DataFrame) -> DataFrame:
    """Discipline shares for every combination of values of every subset of the slices.

    ``slices`` names the subset; slices outside it are NULL. Each discipline is
    reduced to one row for each combination before anything is counted, so a
    discipline of most plans is shuffled no more often than it has places.
    """
    subsets = [s for n in range(len(SLICES) + 1) for s in combinations(SLICES, n)]
    kinds = dict(rows.select(*SLICES).dtypes)
    masked = F.array(*[F.struct(F.lit(",".join(s)).alias("slices"), *[
        (F.col(c) if c in s else F.lit(None).cast(kinds[c])).alias(c) for c in SLICES]) for s in subsets])
    each = (rows.select("wp_id", "is_filled", "cop_state", F.explode(masked).alias("of"))
                .select("of.*", "wp_id", "is_filled", "cop_state").distinct())
    return discipline_shares(each, ["slices", *SLICES])


def discipline_share_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the dashboard's discipline mart, in which filters can be combined."""
    cube = share_cube(placed_disciplines(spark, base_dir, SLICES))
    return jobs.rebuild_table(cube, f"{jobs.fresh_warehouse(spark)}/discipline_share_cube", "run-000001")


def verified_share_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of verified plan rows of the report year per unit that teaches in the plan.

    A unit teaches in a plan when its current list has a discipline code of the
    plan's latest version. Plans without such a unit count under a NULL unit. Rows
    are counted by plan before they meet the units.
    """
    details = read_table(spark, base_dir, "detail_history")
    field = F.explode(parse_array("academic_plan_in_field_of_study", DETAIL_FIELD)).alias("f")
    rows = (current_plan_details_table(details).select("id", "on_check", field)
            .where(as_int("f.year") == REPORT_YEAR)
            .groupBy("id").agg(F.count("*").alias("rows"), F.count_if(F.col("on_check") == VERIFIED).alias("verified")))

    def codes(df: DataFrame, text: str, element, name: str) -> DataFrame:
        return df.select(name, F.explode(parse_array(text, element)).alias("e")).select(
            name, F.col("e.discipline_code").alias("code")).distinct()

    units = codes(current_units_table(read_table(spark, base_dir, "unit_history")).withColumnRenamed("fak_id", "unit_id"),
                  "wp_list", UNIT_DISCIPLINE, "unit_id")
    plans = codes(current_plans_table(read_table(spark, base_dir, "plan_history")), "wp_in_academic_plan",
                  PLAN_DISCIPLINE, "id")
    teaching = plans.join(units, "code").select("id", "unit_id").distinct()
    return (rows.join(teaching, "id", "left").groupBy("unit_id")
                .agg(F.sum("rows").alias("total_rows"), F.sum("verified").alias("verified_rows"))
                .withColumn("ratio", ratio("verified_rows", "total_rows")))
