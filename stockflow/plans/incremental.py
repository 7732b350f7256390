"""Incremental maintenance: landing-ordered upserts and a month-by-month panel.

Landings are applied in landing order (``landed_at``, then ``landing_id``)
in batches, by default of a size that grows with the log, since each batch looks for its
lines in the whole table.  Each batch reads only its own landings' lines (an ``IN`` filter
on ``landing_id`` that reaches the Parquet scan), aggregates them per file
and KEY, and adds them to a stored table.  Of each file, readers take the rows of
the last usable landing that was applied, so a landing replaces earlier ones without
a stored row being written again; a failed or bad-header landing changes nothing.
Every batch writes its own sums and the ids of its landings, and then records its number.  A job stopped anywhere and restarted, with any batch
size, applies exactly the landings that are not recorded yet, so new landings are
never missed and each KEY is counted once.

The landing log itself is small (one row per file attempt), so the batch
plan is made on the driver from it; no movement data goes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import flows as flow_ops
from stockflow.operators import reconcile as rec
from stockflow.operators import stock as stock_ops
from stockflow.params import DEFAULT, Params
from stockflow.plans import employment as E
from stockflow.sources.landings import BAD_HEADER, FAILED, missing_names
from stockflow.sources.movements import typed_lines
from stockflow.storage import persist, read_table, work_dir
from stockflow.streaming.store import VersionedTable

KEY = rec.KEY
#: Landings of a batch, at least, and batches of a run, at most, if no batch size is given.
LEAST_LANDINGS, MOST_BATCHES = 16, 16
STORED_COLUMNS = ["feed", "source_file", "landing_id", *KEY, "net", "wage"]


class StoppedEarly(Exception):
    """Raised when a run is told to stop after a number of batches."""


def landing_plan(landed_files: DataFrame, params: Params) -> list[dict]:
    """Landings of the window in landing order, with whether each is usable."""
    lf = landed_files.where(F.col("file_month").between(params.first_month, params.last_month))
    missing = F.array_join(missing_names(F.col("header")), ",")
    rows = (lf.select("landing_id", "source_file", "landed_at", "error", missing.alias("missing"))
            .orderBy("landed_at", "landing_id").collect())
    return [{"landing_id": r["landing_id"], "source_file": r["source_file"],
             "usable": r["error"] is None and not r["missing"],
             "status": FAILED if r["error"] is not None else (BAD_HEADER if r["missing"] else
                                                              "merged"),
             "reason": r["error"] if r["error"] is not None else (r["missing"] or None)}
            for r in rows]


class LandingIngest:
    """Stored per-file aggregates maintained landing batch by landing batch."""

    def __init__(self, spark: SparkSession, sf_dir: str, store_dir: str,
                 params: Params = DEFAULT, batch_size: int | None = None):
        self.spark, self.sf_dir, self.params = spark, sf_dir, params
        self.batch_size = batch_size
        self.table = VersionedTable(spark, f"{store_dir}/aggregates")
        self.status = VersionedTable(spark, f"{store_dir}/status")
        self.progress = VersionedTable(spark, f"{store_dir}/progress")

    def last_batch(self) -> int:
        done = self.progress.versions()
        return done[-1] if done else -1

    def _aggregate(self, landing_ids: list[int]) -> DataFrame:
        lines = typed_lines(
            read_table(self.spark, self.sf_dir, "movements")
            .where(F.col("landing_id").isin(landing_ids)),
            read_table(self.spark, self.sf_dir, "landed_files")
            .where(F.col("landing_id").isin(landing_ids)),
            self.params.first_month, self.params.last_month,
            where=F.col("state") == self.params.state, few=True,
            columns=["feed", "source_file", *KEY, "net", "wage"],
            deal_by=["landing_id", *(k for k in KEY if k != "movement")])
        return (lines.groupBy("feed", "source_file", "landing_id", *KEY)
                .agg(F.coalesce(F.sum("net"), F.lit(0)).cast("bigint").alias("net"),
                     F.coalesce(F.sum("wage"), F.lit(0)).cast("decimal(18,2)").alias("wage")))

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Apply the remaining batches; ``stop_after`` stops after that many."""
        plan = landing_plan(read_table(self.spark, self.sf_dir, "landed_files"), self.params)
        done = self.applied()
        left = [landing for landing in plan if landing["landing_id"] not in done]
        first = self.last_batch() + 1
        size = self.batch_size or max(LEAST_LANDINGS, -(-len(left) // MOST_BATCHES))
        for applied, start in enumerate(range(0, len(left), size)):
            if stop_after is not None and applied >= stop_after:
                raise StoppedEarly(first + applied)
            batch = left[start:start + size]
            done |= {landing["landing_id"] for landing in batch}
            self._apply(first + applied, batch, self._in_use(plan, done))
        return self.current(plan, done)

    @staticmethod
    def _in_use(plan: list[dict], done: set[int]) -> set[int]:
        """The last usable landing of each file among those in ``done``.

        The plan is in landing order, also where an earlier landing arrives in the log later.
        """
        return set({landing["source_file"]: landing["landing_id"] for landing in plan
                    if landing["usable"] and landing["landing_id"] in done}.values())

    def applied(self) -> set[int]:
        """Ids of the landings that finished batches have applied."""
        status = self.status.rows(before=self.last_batch() + 1)
        return set() if status is None else {r["landing_id"] for r in status.select("landing_id").collect()}

    def _apply(self, index: int, batch: list[dict], in_use: set[int]) -> None:
        new = sorted({landing["landing_id"] for landing in batch} & in_use)
        if new:
            self.table.write(self._aggregate(new).select(*STORED_COLUMNS), index)
        self.status.write(self.spark.createDataFrame(
            [(b["landing_id"], b["source_file"], b["status"], b["reason"], index) for b in batch],
            "landing_id bigint, source_file string, status string, reason string, batch int"), index)
        self.progress.write(self.spark.createDataFrame([(index,)], "batch int"), index)

    def _schema(self) -> str:
        return ("feed string, source_file string, landing_id bigint, period int, "
                "municipality int, education int, race int, sex int, movement string, "
                "net bigint, wage decimal(18,2)")

    def current(self, plan: list[dict], done: set[int]) -> DataFrame:
        """The stored sums of the landings in use."""
        table = self.table.rows(before=self.last_batch() + 1)
        if table is None:
            return self.spark.createDataFrame([], self._schema())
        used = self.spark.createDataFrame([(i,) for i in self._in_use(plan, done)], "landing_id bigint")
        return table.join(F.broadcast(used), "landing_id", "left_semi")  # one row per landed file


def feed_aggregate_upsert(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                          store_dir: str | None = None, batch_size: int | None = None) -> DataFrame:
    """Per-file aggregates kept by merging each landing in landing order."""
    store_dir = store_dir or work_dir(spark, "feed_upsert")
    return LandingIngest(spark, sf_dir, store_dir, params, batch_size).run().select(
        "feed", "source_file", "landing_id", *KEY, "net", "wage")


def ingest_restart(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                   store_dir: str | None = None, batch_size: int | None = None,
                   stop_after: int | None = None) -> DataFrame:
    """Restartable landing-ordered ingest; rerun with the same folder to resume."""
    store_dir = store_dir or work_dir(spark, "ingest_restart")
    job = LandingIngest(spark, sf_dir, store_dir, params, batch_size)
    return job.run(stop_after).select("feed", "source_file", *KEY, "net", "wage")


# ------------------------------------------------------------ panel by month

def panel_from_aggregates(aggs: DataFrame, baseline: DataFrame, params: Params) -> DataFrame:
    """The job-stock panel from sums of any sets of files (``feed``, KEY, ``net``, ``wage``)."""
    totals = rec.FeedTotals(aggs.select("feed", *KEY, "net", "wage"))
    flows = flow_ops.flows_from_cells(totals.cell_flows("merge", where=flow_ops.kept_education()))
    rows = stock_ops.panel(flows, baseline, params.census_year)
    return rows.where(F.col("year").isNull() | (F.col("year") >= params.first_report_year))


def merge_panel(old: DataFrame, new: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merge ``new`` into ``old`` by key (NULL equal to NULL) in one full outer join.

    Returns the merged rows (updated, inserted, and unchanged rows kept;
    rows absent from ``new`` deleted) and one row of change counts.
    """
    o = old.withColumn("_in_old", F.lit(True)).alias("_o")
    n = new.withColumn("_in_new", F.lit(True)).alias("_n")
    cond = None
    for k in keys:
        e = F.col(f"_o.{k}").eqNullSafe(F.col(f"_n.{k}"))
        cond = e if cond is None else cond & e
    j = o.join(n, cond, "full")
    in_old = F.coalesce(F.col("_o._in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_n._in_new"), F.lit(False))
    values = [c for c in new.columns if c not in keys]
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))
    j = j.withColumn("_op", F.when(in_old & in_new & same, F.lit("kept"))
                     .when(in_old & in_new, F.lit("updated"))
                     .when(in_new, F.lit("inserted")).otherwise(F.lit("deleted")))
    merged = j.where(in_new).select(*[F.col(f"_n.{c}") for c in new.columns])
    counts = j.groupBy().pivot("_op", ["kept", "updated", "inserted", "deleted"]).agg(
        F.count(F.lit(1)))
    return merged, counts


def panel_month_upsert(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                       store_dir: str | None = None, months: list[int] | None = None) -> DataFrame:
    """Stored panel merged after each file month's landings are applied.

    After month m the stored panel equals the panel of all landings of file
    months up to m: rows whose values changed are updated, new rows
    inserted and rows gone deleted (one full outer join per month); the
    counts of each kind are logged per month under ``changes``.  The sums of a month's files
    are added up once, before the first month, and every later month reads the few rows left.
    """
    root = store_dir or work_dir(spark, "panel_upsert")
    store = VersionedTable(spark, f"{root}/panel")
    log = VersionedTable(spark, f"{root}/changes")
    aggs = E.file_aggregates(spark, sf_dir, params).where(F.col("state") == params.state)
    aggs = persist(spark, aggs.groupBy("file_month", "feed", *KEY).agg(
        F.sum("net").alias("net"), F.sum("wage").alias("wage")), "month_aggregates")
    baseline = persist(spark, E.census_baseline(spark, sf_dir, params), "opening_stock")
    keys = ["year", "month", *stock_ops.CELL]
    month_list = months or [m for m in _months(params.first_month, params.last_month)]
    for step, month in enumerate(month_list):
        new = panel_from_aggregates(aggs.where(F.col("file_month") <= month), baseline, params)
        old = store.latest(before=step)
        if old is None:
            store.write(new, step)
            continue
        merged, counts = merge_panel(old, new, keys)
        store.write(merged, step)
        log.write(counts.withColumn("file_month", F.lit(month)), step)
    return store.latest()


def _months(first: int, last: int) -> list[int]:
    out, y, m = [], first // 100, first % 100
    while y * 100 + m <= last:
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
