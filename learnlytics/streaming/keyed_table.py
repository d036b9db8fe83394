"""A table with one row per key, kept as runs of changed rows.

Micro-batch ``e`` writes only the rows it changed, as run ``e-e``. Whenever
``FANOUT`` runs of equal width are full, they are merged into one that has the
newest row of each key. So a row is written about once per level of merging,
whatever the size of the table, and a reader takes at most ``FANOUT - 1`` runs
of each width.

A run counts once Spark has marked it complete with ``_SUCCESS``. Runs are never
changed: if Spark replays a batch after a failure, complete runs stay and
unfinished ones are written anew beside their remains. A table belongs to one
stream checkpoint, whose batch numbers order its runs. Nothing is deleted;
``superseded_runs`` lists what no reader needs any more.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FANOUT = 8


@dataclass(frozen=True)
class Run:
    """Changes of the batches ``first`` to ``last``."""

    first: int
    last: int
    path: str


def complete_runs(spark: SparkSession, table: str) -> list[Run]:
    """One run for each range of batches, the newest and widest ones first."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    runs = {}
    for status in files.listStatus(root):
        path = status.getPath()
        if path.getName().startswith("run-") and files.exists(hadoop_path(path, "_SUCCESS")):
            first, last = map(int, path.getName().split("-")[1:3])
            runs.setdefault((first, last), Run(first, last, path.toString()))
    return sorted(runs.values(), key=lambda r: (-r.last, r.first))


def _cover(runs: list[Run]) -> list[Run]:
    """The fewest runs that hold all batches."""
    chosen: list[Run] = []
    for run in runs:
        if not chosen or run.last < chosen[-1].first:
            chosen.append(run)
    return chosen


def superseded_runs(spark: SparkSession, table: str) -> list[str]:
    """Paths of runs that were merged into wider ones."""
    runs = complete_runs(spark, table)
    return sorted({r.path for r in runs} - {r.path for r in _cover(runs)})


def _newest(spark: SparkSession, runs: list[Run], key: list[str], schema: T.StructType) -> DataFrame:
    """The newest row of each key in ``runs``; keys may be null."""
    parts = [spark.read.schema(schema).parquet(r.path) for r in runs]
    if len(parts) == 1:
        return parts[0]
    rows = reduce(DataFrame.unionByName, [p.withColumn("_batch", F.lit(r.last)) for p, r in zip(parts, runs)])
    rest = [c for c in schema.names if c not in key]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "_batch").alias("_row"))
            .select(*[c if c in key else F.col("_row")[c].alias(c) for c in schema.names]))


def read_keyed(spark: SparkSession, table: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The current rows of ``table``; none before the first batch."""
    runs = _cover(complete_runs(spark, table))
    return _newest(spark, runs, key, schema) if runs else spark.createDataFrame([], schema)


def upsert(updates: DataFrame, table: str, key: list[str], batch: int, schema: T.StructType) -> None:
    """Add the changed rows of ``batch``, at most one per key, and merge runs that are due."""
    spark = updates.sparkSession

    def write(rows: DataFrame, first: int) -> None:
        rows.write.parquet(f"{table.rstrip('/')}/run-{first}-{batch}-{uuid.uuid4().hex}")

    done = {(r.first, r.last) for r in complete_runs(spark, table)}
    if (batch, batch) not in done:
        write(updates.select(*schema.names), batch)
    width = FANOUT
    while (batch + 1) % width == 0:
        first = batch + 1 - width
        if (first, batch) not in done:
            within = [r for r in complete_runs(spark, table) if first <= r.first and r.last <= batch]
            write(_newest(spark, _cover(within), key, schema), first)
        width *= FANOUT
