"""The discipline table kept up to date night by night, without a rebuild.

Histories only grow, so a night changes few rows of the discipline table: new plan
versions add rows; a unit that newly lists a code adds rows and removes the code's
rows without a unit; a new status can renumber others. Only rows that one of these
can touch are derived again, from the stored table itself. Old plan versions are
never parsed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import detail, jobs, staging
from strata.session import checkpoint_dir
from strata.sources.sinks import append_batch, committed_versions, read_history, replace_table, version_of
from strata.sources.tables import table_path


@dataclass(frozen=True)
class DisciplineState:
    """The discipline table, and the statuses and unit listings that it was built with."""

    disciplines: DataFrame
    states: DataFrame
    listings: DataFrame

    TABLES = ("disciplines", "states", "listings")

    @classmethod
    def built(cls, plans: DataFrame, units: DataFrame) -> DisciplineState:
        """The state after whole histories."""
        states = detail.states_table(plans).checkpoint()
        return cls(detail.disciplines_table(plans, units, states), states, detail.unit_side(units))

    @classmethod
    def before(cls, spark: SparkSession, folder: str, run_id: str) -> DisciplineState | None:
        """The state that the last run before ``run_id`` left, or None."""
        # The discipline table is written last, so its version has the other two.
        done = [version_of(v) for v in committed_versions(spark, f"{folder}/disciplines") if version_of(v) < run_id]
        if not done:
            return None
        paths = {name: [v for v in committed_versions(spark, f"{folder}/{name}") if version_of(v) == done[-1]]
                 for name in cls.TABLES}
        return cls(*[spark.read.parquet(*paths[name]) for name in cls.TABLES])

    def write(self, folder: str, version: str) -> None:
        for name in reversed(self.TABLES):
            replace_table(getattr(self, name), f"{folder}/{name}", version)


# Up to so many rows are sent to every task, so that the stored table needs no shuffle.
BROADCAST_ROWS = 10_000


def _broadcast_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, which are stored or checkpointed, marked for a broadcast once counted."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def _matching(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``keys``, NULL included."""
    keys = _broadcast_if_few(keys.toDF("__key").distinct().checkpoint())
    return rows.join(keys, F.col(column).eqNullSafe(F.col("__key")), "left_semi")


def _same_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows that share discipline and time with one of ``versions``, NULL included.

    New versions are mostly later than stored ones, so few rows are left to join
    once the times before and after theirs are out.
    """
    span = versions.agg(F.min("update_ts").alias("__first"), F.max("update_ts").alias("__last"),
                        F.bool_or(F.col("update_ts").isNull()).alias("__undated"))
    within = F.col("update_ts").between(F.col("__first"), F.col("__last")) | (F.col("update_ts").isNull() & F.col("__undated"))
    keys = versions.select(F.col("wp_id").alias("__wp"), F.col("update_ts").alias("__time")).distinct()
    same = F.col("wp_id").eqNullSafe(F.col("__wp")) & F.col("update_ts").eqNullSafe(F.col("__time"))
    return rows.join(F.broadcast(span), within, "left_semi").join(keys, same, "left_semi")


def _without(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows``, which are distinct, less those in ``removed``."""
    gone = _broadcast_if_few(removed).toDF(*[f"__{c}" for c in rows.columns])
    equal = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in rows.columns]
    return rows.join(gone, equal, "left_anti")


def discipline_changes(old: DisciplineState, new_plans: DataFrame, new_units: DataFrame) -> tuple[DataFrame, DisciplineState]:
    """The rows that new plan and unit versions add and remove, and the state they lead to.

    The changes have a column ``change``, ``added`` or ``removed``, before the table's own.
    """
    checkpoint_dir(new_plans.sparkSession)
    columns = detail.DISCIPLINE_COLUMNS
    new_rows = detail.plan_side(new_plans).distinct().checkpoint()
    codes = old.states.select("cop_state").unionByName(new_rows.select(F.col("status").alias("cop_state"))).distinct()
    states = detail.number_states(codes).checkpoint()
    listings = old.listings.unionByName(detail.unit_side(new_units)).distinct().checkpoint()

    renumbered = (old.states.select("id", "cop_state").exceptAll(states.select("id", "cop_state"))).select("id")
    newly_listed = listings.subtract(old.listings).select("unit_code")
    touched = (_matching(old.disciplines, newly_listed, "discipline_code")
               .unionByName(_matching(old.disciplines, renumbered, "wp_status"))
               .unionByName(_same_versions(old.disciplines, new_rows)).distinct().checkpoint())
    status = old.states.select(F.col("id").alias("wp_status"), F.col("cop_state").alias("status"))
    versions = touched.join(status, "wp_status", "left").select(*new_rows.columns).unionByName(new_rows).distinct()
    now = detail.with_units_and_states(versions, listings, states).select(*columns).checkpoint()

    removed, added = touched.select(*columns).subtract(now), now.subtract(touched.select(*columns))
    changes = (removed.select(F.lit("removed").alias("change"), "*")
               .unionByName(added.select(F.lit("added").alias("change"), "*")).checkpoint())
    of = lambda change: changes.where(F.col("change") == change).drop("change")
    after = _without(old.disciplines.select(*columns), of("removed")).unionByName(of("added"))
    return changes, DisciplineState(after, states, listings)


def run_discipline_changes(spark: SparkSession, source_dir: str, warehouse_dir: str, run_id: str) -> DataFrame:
    """Append tonight's plans and units, bring the discipline table up to date and
    return the rows that changed.

    The first run builds the table from the histories as they were before it. Each
    table takes part once for a run id, so a run that stopped is started again with
    the same id and ends as if it hadn't.
    """
    wh = warehouse_dir.rstrip("/")

    def history(name: str) -> DataFrame:
        return read_history(spark, [table_path(source_dir, name)], f"{wh}/{name}", before=run_id)

    plans, units = history("plan_history"), history("unit_history")
    read = lambda name: spark.read.parquet(table_path(source_dir, name))
    new_units = spark.read.parquet(append_batch(staging.unit_changes(read("unit_files"), units), f"{wh}/unit_history", run_id))
    new_plans = spark.read.parquet(append_batch(staging.plan_changes(read("plan_pages"), plans), f"{wh}/plan_history", run_id))
    old = DisciplineState.before(spark, f"{wh}/detail", run_id)
    if old is None:
        first = f"0-before-{run_id}"
        DisciplineState.built(plans, units).write(f"{wh}/detail", first)
        old = DisciplineState.before(spark, f"{wh}/detail", run_id)
    changes, state = discipline_changes(old, new_plans, new_units)
    written = append_batch(changes, f"{wh}/discipline_changes", run_id)
    state.write(f"{wh}/detail", run_id)
    return spark.read.parquet(written)


def discipline_table_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row that tonight's load adds to or removes from the discipline table."""
    return run_discipline_changes(spark, base_dir, jobs.fresh_warehouse(spark), "run-000001")
