"""The employment pipeline: landed files and census to the job-stock panel.

Steps, each a function of ``(spark, sf_dir)`` plus parameters:

1. ``ingest_status``: one status row per landing attempt.
2. ``feed_ingest``: per-file sums of state-33 movements by period, cell and
   movement label (persisted once per session and reused).
3. ``reconcile_feeds``: on-time + late - cancelled on the dense on-time grid;
   ``reconcile_feeds_fanout`` keeps the unmerged per-file (fan-out) arithmetic.
4. ``monthly_flows``: admitted, separated and net per month and cell.
5. ``census_baseline``: opening stock per cell from the census year-end.
6. ``stock_panel``: running stock and 12-row lag (exported by ``pipeline``).

``sf_dir`` is a folder holding one Parquet dataset per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import flows as flow_ops
from stockflow.operators import reconcile as rec
from stockflow.operators import stock as stock_ops
from stockflow.params import DEFAULT, Params
from stockflow.sources import census, dimensions, landings
from stockflow.sources.movements import typed_lines
from stockflow.storage import persist, read_table, table_version

KEY = rec.KEY
CELL = rec.CELL
FILE_AGG_COLUMNS = ["feed", "source_file", *KEY, "net", "wage"]


# --------------------------------------------------------------------- ingest

def ingest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per landing attempt: used, superseded, failed or bad header."""
    return landings.ingest_status(read_table(spark, sf_dir, "landed_files"),
                                  read_table(spark, sf_dir, "movements"))


def file_aggregates(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per-file sums of every state, persisted once per session.

    Columns: feed, source_file, landing_id, file_month, state, KEY, net, wage.  Lines of
    used landings in the window are dealt by landing and KEY once; copies of a line have the
    same KEY, so each task can drop them and add up its lines without another shuffle.
    """
    def build() -> DataFrame:
        lines = typed_lines(read_table(spark, sf_dir, "movements"),
                            read_table(spark, sf_dir, "landed_files"),
                            params.first_month, params.last_month,
                            columns=["feed", "source_file", "file_month", "state", *KEY,
                                     "net", "wage"],
                            deal_by=["landing_id", *(k for k in KEY if k != "movement")])
        return (lines.groupBy("feed", "source_file", "landing_id", "file_month", "state", *KEY)
                .agg(F.coalesce(F.sum("net"), F.lit(0)).cast("bigint").alias("net"),
                     F.coalesce(F.sum("wage"), F.lit(0)).cast("decimal(18,2)").alias("wage")))

    key = (table_version(spark, sf_dir, "movements", "landed_files"),
           params.first_month, params.last_month)
    return persist(spark, build(), "file_aggregates", key=key)


def feed_ingest(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per-file sums of the state's movements by feed, file and KEY."""
    aggs = file_aggregates(spark, sf_dir, params)
    return aggs.where(F.col("state") == params.state).select(*FILE_AGG_COLUMNS)


# ------------------------------------------------------------------ reconcile

def feed_totals(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> rec.FeedTotals:
    """Observed per-KEY feed totals, their grid flag and the dense grid."""
    return rec.FeedTotals(feed_ingest(spark, sf_dir, params))


def reconcile_feeds(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Net on-time, late and cancelled sums per grid KEY (merge mode)."""
    return rec.reconcile_merged(feed_totals(spark, sf_dir, params))


def reconcile_feeds_fanout(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """One row per pairing of unmerged per-file rows (the fan-out netting)."""
    return rec.reconcile_fanout_rows(feed_totals(spark, sf_dir, params))


def dropped_corrections(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Late and cancelled sums dropped because their KEY is off the grid."""
    return rec.dropped_corrections(feed_totals(spark, sf_dir, params))


def grid_coverage(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per period: grid rows, rows seen on time and rows filled with zeros."""
    return rec.grid_coverage(feed_totals(spark, sf_dir, params))


# ---------------------------------------------------------------------- flows

def reconciled(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
               mode: str = "merge") -> DataFrame:
    """Reconciled KEY table in one of three modes.

    ``merge`` sums each feed over its files first; ``fanout`` keeps the
    unmerged per-file (fan-out) arithmetic; ``ontime`` ignores the late
    and cancelled feeds.
    """
    totals = feed_totals(spark, sf_dir, params)
    if mode == "merge":
        return rec.reconcile_merged(totals)
    if mode == "fanout":
        return rec.reconcile_fanout_totals(totals)
    if mode == "ontime":
        return rec.reconcile_merged(totals, use_corrections=False)
    raise ValueError(f"unknown reconciliation mode {mode!r}")


def monthly_flows(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                  mode: str = "merge") -> DataFrame:
    """Admitted, separated and net per month and cell of the state.

    Same rows as pivoting the reconciled KEY table by movement label, built
    directly on the (period, cell) grid (see ``FeedTotals.cell_flows``).
    """
    cells = feed_totals(spark, sf_dir, params).cell_flows(mode, where=flow_ops.kept_education())
    return flow_ops.flows_from_cells(cells)


def reconciled_wage_mass(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Reconciled wage of hires and of separations per month and cell."""
    return flow_ops.monthly_wage_mass(reconciled(spark, sf_dir, params, "merge"))


# --------------------------------------------------------------------- census

def census_baseline(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Opening stock per cell from the census year-end, in the feeds' codes."""
    return census.census_baseline(read_table(spark, sf_dir, "job_links"),
                                  params.census_year, params.census_state)


def census_total_count(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Each kept census row with the count of all kept rows attached.

    The count is a scalar subquery evaluated once, which keeps the rows
    distributed (an unpartitioned window would pull them into one task).
    """
    rows = census.active_links(read_table(spark, sf_dir, "job_links"),
                               params.census_year, params.census_state)
    total = rows.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return rows.withColumn("total", total.scalar())


def dictionary_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code dictionary rows of the sex, race and education census columns."""
    return dimensions.dictionary_codes(read_table(spark, sf_dir, "code_dictionary"))


def activity_sections_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct industry sections with the broken 'Água' repaired."""
    return dimensions.activity_sections_clean(read_table(spark, sf_dir, "activity_sections"))


# ---------------------------------------------------------------------- panel

def stock_panel(spark: SparkSession, sf_dir: str, params: Params = DEFAULT,
                mode: str = "merge", calendar_lag: bool = False,
                keep_order_column: bool = False) -> DataFrame:
    """Monthly job-stock panel of the state with its 12-row lag."""
    flows = monthly_flows(spark, sf_dir, params, mode)
    baseline = census_baseline(spark, sf_dir, params)
    rows = stock_ops.accumulate(flows, baseline, params.census_year, calendar_lag=calendar_lag)
    rows = rows.where(F.col("year").isNull() | (F.col("year") >= params.first_report_year))
    return rows if keep_order_column else rows.drop("_baseline")


def stock_panel_merged(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The panel (merge mode), computed without exporting it.

    :func:`stockflow.plans.pipeline.stock_panel_end_to_end` runs the same
    panel with its status table and exported reports.
    """
    return stock_panel(spark, sf_dir, params, "merge")


def stock_panel_fanout(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The panel with the unmerged per-file (fan-out) arithmetic for corrections."""
    return stock_panel(spark, sf_dir, params, "fanout")


def stock_panel_ontime_only(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The panel from on-time movements and the census alone."""
    return stock_panel(spark, sf_dir, params, "ontime")


def stock_panel_calendar_lag(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The panel whose lag is the stock exactly twelve calendar months earlier."""
    return stock_panel(spark, sf_dir, params, "merge", calendar_lag=True)


def lookup_cell(spark: SparkSession, sf_dir: str, params: Params = DEFAULT, year: int = 2025,
                month: int = 8, municipality: int = 330450, education: int = 1, race: int = 1,
                sex: int = 1) -> DataFrame:
    """The panel row of one month and cell, selected after the windows."""
    p = stock_panel(spark, sf_dir, params)
    return p.where((F.col("year") == year) & (F.col("month") == month)
                   & (F.col("municipality") == municipality) & (F.col("education") == education)
                   & (F.col("race") == race) & (F.col("sex") == sex))


def stock_panel_all_states(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The panel of every state of ``uf_codes``, each on its own grid and baseline."""
    uf = read_table(spark, sf_dir, "uf_codes")
    states = F.broadcast(uf.select(F.col("id_uf").cast("int").alias("state")))
    aggs = file_aggregates(spark, sf_dir, params).join(states, "state", "left_semi")
    totals = rec.FeedTotals(aggs.select("state", *FILE_AGG_COLUMNS), group_cols=["state"])
    cells = totals.cell_flows("merge", where=flow_ops.kept_education())
    flows = flow_ops.flows_from_cells(cells, group_cols=["state"])
    baseline = census.census_baseline_by_state(read_table(spark, sf_dir, "job_links"), uf,
                                               params.census_year)
    rows = stock_ops.panel(flows, baseline, params.census_year, group_cols=["state"])
    return rows.where(F.col("year").isNull() | (F.col("year") >= params.first_report_year))
