"""A stored typical day that new pickups can be folded into.

The store is a set of tables that grow by changes:

* ``pickups`` – every pickup inside the grid that was folded in, with its key, by day;
* ``histogram`` – per cell and remaining wait (whole periods, so few values) the
  number of samples that a change added;
* ``cells`` – the statistics of the cells that a change touched.

A fold writes only the new pickups, their samples and the cells that gain some;
rows of all other cells stay in the files they are in.  The tables of one fold
become current together: the last thing written is a new *version*, the list of
the folders that make up every table.  A fold that breaks off before that leaves
folders that no version names, so running it again gives what it would have
given at first.  Pickups that are in the store already are left out, so folding
a day in twice changes nothing, and the result equals a rebuild over all pickups.

One writer at a time may extend a store; readers may read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridewait.operators.backfill import uncounted_waits, weighted_samples
from ridewait.operators.stats import eta_stats
from ridewait.plans.typical import CELL_KEYS, bucket_pickups
from ridewait.sinks.snapshots import read_latest, write_snapshot

# Changes after which a fold writes the histogram and the cells whole again, so
# that reading a store does not slow down with its age.
MERGE_AFTER = 30

STATS = ["n", "avg_eta", "p90_eta"]
SCHEMAS = {
    "pickups": "pickup_key string, time_bucket int, zone int, wait_s double, day date",
    "histogram": "time_bucket int, zone int, eta_s double, samples bigint",
    "cells": "time_bucket int, zone int, n bigint, avg_eta double, p90_eta double, change int",
}


def cell_histogram(bucketed: DataFrame, period_s: int = 60) -> DataFrame:
    """Per cell, the number of samples of each ETA value."""
    samples = weighted_samples(bucketed.select("time_bucket", "zone", "wait_s"), period_s)
    return samples.groupBy(*CELL_KEYS, "eta_s").agg(F.sum("weight").cast("bigint").alias("samples"))


def stats_from_histogram(hist: DataFrame) -> DataFrame:
    """Cell statistics from ETA histograms (exact weighted percentile)."""
    return eta_stats(hist, CELL_KEYS, weight="samples")


def _read(spark: SparkSession, table: str, *folders: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(*folders)


def _version(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders of every table in the current version, oldest first."""
    folders: dict[str, list[str]] = {}
    for row in sorted(read_latest(spark, f"{root}/versions").collect(), key=lambda row: row.place):
        folders.setdefault(row.table, []).append(row.folder)
    return folders


def _publish(spark: SparkSession, root: str, folders: dict[str, list[str]]) -> None:
    """Make ``folders`` the current version of all tables at once."""
    rows = [F.struct(F.lit(table).alias("table"), F.lit(place).alias("place"), F.lit(folder).alias("folder"))
            for table, paths in folders.items() for place, folder in enumerate(paths)]
    write_snapshot(spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*rows))), f"{root}/versions")


def _newest_cells(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Of each cell the row of its last change."""
    rows = _read(spark, "cells", *folders)
    newest = F.max_by(F.struct(*STATS), "change").alias("stats")
    return rows.groupBy(*CELL_KEYS).agg(newest).select(*CELL_KEYS, "stats.*")


def read_typical_day(spark: SparkSession, root: str) -> DataFrame:
    """The typical day in the current version of the store at ``root``."""
    folders = _version(spark, root)["cells"]
    return _read(spark, "cells", *folders).drop("change") if len(folders) == 1 else _newest_cells(spark, folders)


def read_uncounted_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Stored pickups whose wait names no number of samples, with the ``reason``."""
    return uncounted_waits(_read(spark, "pickups", *_version(spark, root)["pickups"]))


def _keyed(pickups: DataFrame, period_s: int, source: str) -> DataFrame:
    """Pickups inside the grid, once for each key, with their day."""
    keyed = pickups.withColumn("pickup_key", F.concat(F.lit(f"{source}:"), F.col("pickup_key")))
    return (bucket_pickups(keyed, period_s, keep=("pickup_key", "ts")).dropDuplicates(["pickup_key"])
            .withColumn("day", F.to_date("ts")).drop("ts"))


def build_typical_day(spark: SparkSession, pickups: DataFrame, root: str, period_s: int = 60,
                      source: str = "log") -> DataFrame:
    """Replace the store at ``root`` by the typical day of archive-shaped ``pickups``.

    ``pickups`` carry a ``pickup_key`` that names each pickup uniquely within
    ``source``.  They are read once: statistics and rejects come from the
    stored rows.  Returns the typical day.
    """
    stored = write_snapshot(_keyed(pickups, period_s, source), f"{root}/pickups")
    histogram = write_snapshot(cell_histogram(_read(spark, "pickups", stored), period_s), f"{root}/histogram")
    cells = stats_from_histogram(_read(spark, "histogram", histogram)).withColumn("change", F.lit(0))
    _publish(spark, root, {"pickups": [stored], "histogram": [histogram], "cells": [write_snapshot(cells, f"{root}/cells")]})
    return read_typical_day(spark, root)


def fold_into_typical(spark: SparkSession, pickups: DataFrame, root: str, period_s: int = 60,
                      source: str = "feed", merge_after: int = MERGE_AFTER) -> DataFrame:
    """Fold archive-shaped ``pickups`` with a ``pickup_key`` into the store at ``root``; return the typical day."""
    folders = _version(spark, root)
    incoming = _read(spark, "pickups", write_snapshot(_keyed(pickups, period_s, source), f"{root}/incoming"))
    first, last = incoming.agg(F.min("day"), F.max("day")).first()
    # A pickup's key names its time, so only stored pickups of the same days can be the same.
    known = _read(spark, "pickups", *folders["pickups"]).where(F.col("day").between(F.lit(first), F.lit(last)))
    fresh = write_snapshot(incoming.join(known.select("pickup_key"), "pickup_key", "left_anti"), f"{root}/pickups")

    added = write_snapshot(cell_histogram(_read(spark, "pickups", fresh), period_s), f"{root}/histogram")
    histogram = _read(spark, "histogram", *folders["histogram"], added)
    touched = _read(spark, "histogram", added).select(*CELL_KEYS).distinct()
    merged = (histogram.join(touched, CELL_KEYS, "left_semi")
              .groupBy(*CELL_KEYS, "eta_s").agg(F.sum("samples").alias("samples")))
    change = len(folders["cells"])
    cells = write_snapshot(stats_from_histogram(merged).withColumn("change", F.lit(change)), f"{root}/cells")
    new = {"pickups": [*folders["pickups"], fresh], "histogram": [*folders["histogram"], added],
           "cells": [*folders["cells"], cells]}
    if change >= merge_after:
        whole = histogram.groupBy(*CELL_KEYS, "eta_s").agg(F.sum("samples").alias("samples"))
        newest = _newest_cells(spark, new["cells"]).withColumn("change", F.lit(0))
        new |= {"histogram": [write_snapshot(whole, f"{root}/histogram")], "cells": [write_snapshot(newest, f"{root}/cells")]}
    _publish(spark, root, new)
    return read_typical_day(spark, root)
