"""Writing warehouse tables so that reruns and restarts are safe.

Plain Parquet has no transactions, so two layouts give the guarantees the
jobs need:

* An **append-only table** is a folder of batches, ``<table>/batch=<id>``.
* A **replaced table** is a folder of versions, ``<table>/version=<id>``;
  readers take the greatest committed version, so a table is never seen
  half-written.

Every write goes to a fresh ``attempt=<uuid>`` folder inside its batch or
version, and counts once Spark's job commit has written its ``_SUCCESS``
marker. Readers use the first committed attempt and ignore the rest, and
writing a batch or version that already has a committed attempt does
nothing. A job stopped half-way and started again with the same ids thus
writes each batch and version exactly once, and nothing is ever
overwritten or deleted: a stopped attempt's files stay unread until an
operator clears them, as do old versions.

Many small batches are merged in tiers: ``FAN_IN`` neighbouring batches become a
``merged=`` folder, as many of those a larger one, and so on. A merged folder
counts once its ``_COVERS`` file names the batches it holds; from then on readers
take it instead of them. So a read opens a few dozen folders after a thousand
batches, each row is rewritten once a tier, and a stop while merging changes
nothing. A batch that is written late, between merged ones, is read by itself.

Ids must sort in run order (for example ``2024-07-01`` or a zero-padded
counter) and hold neither ``~`` nor line breaks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
COVERS = "_COVERS"
FAN_IN = 10


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a completed Spark write."""
    fs, path = _fs(spark, f"{folder.rstrip('/')}/{SUCCESS}")
    return bool(fs.exists(path))


def _children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(path)
                   if status.isDirectory() and status.getPath().getName().startswith(prefix))
    return [f"{folder.rstrip('/')}/{n}" for n in names]


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt of a batch or version folder, if any."""
    for attempt in _children(spark, folder, "attempt="):
        if is_committed(spark, attempt):
            return attempt
    return None


def _write_once(df: DataFrame, folder: str) -> str:
    done = committed_attempt(df.sparkSession, folder)
    if done is not None:
        return done
    target = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def _committed(spark: SparkSession, table_dir: str, prefix: str) -> list[str]:
    found = (committed_attempt(spark, folder) for folder in _children(spark, table_dir, prefix))
    return [attempt for attempt in found if attempt is not None]


def append_batch(df: DataFrame, table_dir: str, batch_id: str) -> str:
    """Append ``df`` as batch ``batch_id`` of an append-only table, at most once.

    Returns the folder holding the batch's rows.
    """
    return _write_once(df, f"{table_dir.rstrip('/')}/batch={batch_id}")


def committed_batches(spark: SparkSession, table_dir: str, before: str | None = None) -> list[str]:
    """Folders of the committed batches of an append-only table, in id order.

    With ``before``, only batches whose id sorts before it.
    """
    batches = _committed(spark, table_dir, "batch=")
    return [b for b in batches if before is None or batch_of(b) < before]


def batch_of(folder: str) -> str:
    """The batch id of a folder returned by the functions above."""
    return folder.rsplit("batch=", 1)[1].split("/", 1)[0]


@dataclass(frozen=True)
class Part:
    """A folder of an append-only table and the batches whose rows it holds."""

    tier: int
    folder: str
    batches: tuple[str, ...]


def _covered(spark: SparkSession, attempt: str) -> tuple[str, ...] | None:
    """The batches that a merged folder holds, or None while it isn't complete."""
    fs, path = _fs(spark, f"{attempt}/{COVERS}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    # The last line marks the end, so a file cut short doesn't count.
    *batches, end = text.split("\n")
    return tuple(batches) if end == "end" else None


def table_parts(spark: SparkSession, table_dir: str, before: str | None = None) -> list[Part]:
    """The folders that together hold every committed batch once, in batch order.

    With ``before``, only batches whose id sorts before it. Merged folders stand
    for their batches, the largest first; only what is read is opened.
    """
    parts, covered = [], set()
    merged = [(int(tier), first, last, folder) for folder in _children(spark, table_dir, "merged=")
              for tier, first, last in [folder.rsplit("merged=", 1)[1].split("~")]]
    for tier, first, last, folder in sorted(merged, key=lambda m: (-m[0], m[1])):
        if first in covered or (before is not None and last >= before):
            continue
        for attempt in _children(spark, folder, "attempt="):
            batches = _covered(spark, attempt)
            if batches is not None:
                parts.append(Part(tier, attempt, batches))
                covered.update(batches)
                break
    for folder in _children(spark, table_dir, "batch="):
        name = batch_of(folder)
        if name in covered or (before is not None and name >= before):
            continue
        attempt = committed_attempt(spark, folder)
        if attempt is not None:
            parts.append(Part(0, attempt, (name,)))
    return sorted(parts, key=lambda p: p.batches[0])


def merge_batches(spark: SparkSession, table_dir: str, fan_in: int = FAN_IN,
                  combine: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Merge neighbouring folders of one tier wherever there are ``fan_in`` of them.

    ``combine`` may reduce the merged rows, if readers get the same from the reduced
    ones, such as the newest row of each key. Returns the number of merges.
    """
    merges = 0
    while True:
        parts = table_parts(spark, table_dir)
        run = next((parts[i:i + fan_in] for i in range(len(parts) - fan_in + 1)
                    if len({p.tier for p in parts[i:i + fan_in]}) == 1), None)
        if run is None:
            return merges
        batches = sorted(b for part in run for b in part.batches)
        folder = f"{table_dir.rstrip('/')}/merged={run[0].tier + 1}~{batches[0]}~{batches[-1]}"
        rows = spark.read.parquet(*[p.folder for p in run])
        attempt = f"{folder}/attempt={uuid.uuid4().hex}"
        (combine(rows) if combine else rows).write.mode("errorifexists").parquet(attempt)
        fs, path = _fs(spark, f"{attempt}/{COVERS}")
        stream = fs.create(path, False)
        stream.write("\n".join([*batches, "end"]).encode())
        stream.close()
        merges += 1


def read_batches(spark: SparkSession, table_dir: str, before: str | None = None) -> DataFrame | None:
    """The rows of an append-only table, or None while it has no batch."""
    parts = table_parts(spark, table_dir, before)
    return spark.read.parquet(*[p.folder for p in parts]) if parts else None


def read_history(spark: SparkSession, seed_paths: Sequence[str], table_dir: str,
                 before: str | None = None) -> DataFrame:
    """An append-only table: its seed files plus every committed batch.

    With ``before``, the table as it was before the batch of that id. All files
    are read by one scan, however many batches there are; Parquet matches their
    columns by name.
    """
    return spark.read.parquet(*seed_paths, *[p.folder for p in table_parts(spark, table_dir, before)])


def replace_table(df: DataFrame, table_dir: str, version: str) -> str:
    """Write ``df`` as version ``version`` of a replaced table, at most once.

    Returns the folder holding the version's rows.
    """
    return _write_once(df, f"{table_dir.rstrip('/')}/version={version}")


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the committed versions of a replaced table, oldest first."""
    return _committed(spark, table_dir, "version=")


def version_of(folder: str) -> str:
    """The version id of a folder returned by the functions above."""
    return folder.rsplit("version=", 1)[1].split("/", 1)[0]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the greatest committed version, or None when there is none."""
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current contents of a replaced table."""
    folder = current_version(spark, table_dir)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(folder)
