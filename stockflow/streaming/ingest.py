"""Structured Streaming versions of the ingest jobs.

Movement lines are read as a file stream.  Each micro-batch stores the lines in the file-month
window by landing, typed and with only the fields that sums need, also of landings that the
log does not name yet.  The landings that a batch touches are then summed again from their
stored lines, each ``(landing_id, line_no)`` once, so repeated lines need no memory in the
stream, and a batch writes only its own lines and the sums of its landings.  Results are read
from the newest sums of each landing in use; so a late or re-landed file changes earlier
months as soon as its lines arrive.

The landing log is read as a stream too: a stateful operator keyed by file
keeps that file's landings and re-emits their status whenever a new
landing of the file arrives, so an older landing turns ``superseded``.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stockflow.operators import flows as flow_ops
from stockflow.operators import reconcile as rec
from stockflow.params import DEFAULT, Params
from stockflow.sources.landings import (
    BAD_HEADER, FAILED, SUPERSEDED, USED, classify_landings, landing_line_counts,
    missing_names,
)
from stockflow.sources.movements import type_lines
from stockflow.storage import read_table, small_side, table_path, work_dir
from stockflow.streaming.store import VersionedTable

KEY = rec.KEY
#: Batches in which a stream reads the files of a table, at most, if no batch size is given.
MOST_BATCHES = 16
AGG_KEYS = ["feed", "source_file", "landing_id", "state", *KEY]
AGG_SCHEMA = ("feed string, source_file string, landing_id bigint, state int, period int, "
              "municipality int, education int, race int, sex int, movement string, "
              "net bigint, wage decimal(18,2)")


def stream_source(spark: SparkSession, sf_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one input table (a Parquet file or folder of files).

    A batch takes ``max_files`` files.  Without it, all files fit in ``MOST_BATCHES`` batches,
    since each batch has a fixed cost however little it brings.
    """
    table = read_table(spark, sf_dir, name)
    schema = table.schema
    max_files = max_files or max(1, -(-len(table.inputFiles()) // MOST_BATCHES))
    path = table_path(sf_dir, name)
    # A glob lets the same call stream a single file or a folder of files.
    glob = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(glob)


def run_aggregate_stream(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                         out_dir: str | None = None, max_files: int | None = None) -> VersionedTable:
    """Stream movement lines into per-landing, per-KEY sums; returns their store."""
    out_dir = out_dir or work_dir(spark, "feed_stream")
    lines, sums = VersionedTable(spark, f"{out_dir}/lines"), VersionedTable(spark, f"{out_dir}/aggregates")
    raw = stream_source(spark, sf_dir, "movements", max_files)
    raw = raw.where(F.col("file_month").between(params.first_month, params.last_month))

    folders = defaultdict(set)  # where the lines of each landing are stored
    for landing, folder in lines.partitions():
        folders[landing].add(folder)

    def store(batch: DataFrame, batch_id: int) -> None:
        typed = type_lines(batch).select("line_no", *AGG_KEYS, "net", "wage")
        lines.write(typed, batch_id, ("landing_id",))
        touched = lines.partitions(batch_id)  # none if no line of the batch is in the window
        for landing, folder in touched:
            folders[landing].add(folder)
        if touched:
            stored = spark.read.schema(typed.schema).option("basePath", lines.root).parquet(
                *(folder for landing, _ in touched for folder in sorted(folders[landing]))).select(typed.columns)
            sums.write(stored.distinct().groupBy(*AGG_KEYS).agg(
                F.coalesce(F.sum("net"), F.lit(0)).cast("bigint").alias("net"),
                F.coalesce(F.sum("wage"), F.lit(0)).cast("decimal(18,2)").alias("wage")), batch_id)

    query = (raw.writeStream.foreachBatch(store)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sums


def current_aggregates(spark: SparkSession, sf_dir: str, store: VersionedTable,
                       params: Params = DEFAULT) -> DataFrame:
    """The newest stored sums of each landing in use."""
    aggs = store.rows(versions=True)
    if aggs is None:
        return spark.createDataFrame([], AGG_SCHEMA)
    used = classify_landings(read_table(spark, sf_dir, "landed_files")).where(
        F.col("status") == USED).select("landing_id")
    newest = aggs.groupBy("landing_id").agg(F.max("_version").alias("_version")).join(used, "landing_id")
    return aggs.join(small_side(newest), ["landing_id", "_version"], "left_semi").drop("_version")


def stream_monthly_flows(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                         out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Monthly flows per cell kept current from a stream of movement lines."""
    store = run_aggregate_stream(spark, sf_dir, params, out_dir, max_files)
    aggs = current_aggregates(spark, sf_dir, store, params).where(
        F.col("state") == params.state)
    totals = rec.FeedTotals(aggs.select("feed", "source_file", *KEY, "net", "wage"))
    return flow_ops.flows_from_cells(totals.cell_flows("merge", where=flow_ops.kept_education()))


def stream_late_corrections(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                            out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The reconciled KEY table kept current as late and cancelled lines stream in."""
    store = run_aggregate_stream(spark, sf_dir, params, out_dir, max_files)
    aggs = current_aggregates(spark, sf_dir, store, params).where(
        F.col("state") == params.state)
    return rec.reconcile_merged(rec.FeedTotals(aggs.select("feed", "source_file", *KEY,
                                                           "net", "wage")))


# ------------------------------------------------------------ landing log

STATUS_SCHEMA = ("landing_id long, source_file string, feed string, file_month int, "
                 "status string, reason string")


def _file_status(key, frames, state):
    """Status of every landing of one file, given all its landings so far."""
    seen = json.loads(state.get[0]) if state.exists else []
    for pdf in frames:
        for r in pdf.itertuples(index=False):
            seen.append({"landing_id": int(r.landing_id), "feed": r.feed,
                         "file_month": int(r.file_month), "landed_at": int(r.landed_us),
                         "error": r.error, "missing": r.missing})
    state.update((json.dumps(seen),))
    usable = [s for s in seen if s["error"] is None and not s["missing"]]
    latest = max(usable, key=lambda s: (s["landed_at"], s["landing_id"]))["landing_id"] \
        if usable else None
    rows = []
    for s in seen:
        if s["error"] is not None:
            status, reason = FAILED, s["error"]
        elif s["missing"]:
            status, reason = BAD_HEADER, s["missing"]
        elif s["landing_id"] != latest:
            status, reason = SUPERSEDED, None
        else:
            status, reason = USED, None
        rows.append((s["landing_id"], key[0], s["feed"], s["file_month"], status, reason))
    yield pd.DataFrame(rows, columns=["landing_id", "source_file", "feed", "file_month",
                                      "status", "reason"])


def stream_ingest_status(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Landing status kept current from a stream of the landing log."""
    out_dir = out_dir or work_dir(spark, "status_stream")
    store = VersionedTable(spark, f"{out_dir}/status")
    log = stream_source(spark, sf_dir, "landed_files", max_files).select(
        "landing_id", "source_file", "feed", "file_month",
        F.unix_micros("landed_at").alias("landed_us"), "error",
        F.array_join(missing_names(F.col("header")), ",").alias("missing"))
    statuses = log.groupBy("source_file").applyInPandasWithState(
        _file_status, STATUS_SCHEMA, "landings string", "update", GroupStateTimeout.NoTimeout)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id)

    query = (statuses.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    counts = landing_line_counts(read_table(spark, sf_dir, "movements"))
    return (store.newest(["landing_id"]).join(counts, "landing_id", "left")
            .select("landing_id", "source_file", "feed", "file_month", "status", "reason",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
