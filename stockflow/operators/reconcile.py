"""Netting of the three feeds on the dense grid of on-time keys.

Reconciliation is ``on-time + late - cancelled`` per KEY on the grid of the
on-time keys; corrections whose KEY is off the grid are dropped, and NULL is
an ordinary key value.

Plan: the per-file feed sums are first reduced to one row per KEY holding,
per feed, the number of per-file rows and the sums of ``net`` and ``wage``
(a shuffle of aggregates only).  A KEY is on the grid exactly when each of
its values is in the on-time domain of that column, which is tested against
the small domain arrays.  The grid itself is generated from the domains,
already hash-partitioned by municipality and education, and the observed
totals are joined onto it (broadcast when their row count is within bound).
The fan-out arithmetic (per-file sums never merged, joins
multiplying repeated keys) follows from the per-feed counts and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.grid import explode_grid, key_domains, on_grid, with_group
from stockflow.storage import small_side

KEY = ["period", "municipality", "education", "race", "sex", "movement"]
CELL = ["municipality", "education", "race", "sex"]
FEEDS = ("mov", "fora", "exc")
SPREAD_BY = ["municipality", "education"]


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``cols`` with NULL equal to NULL; keeps the left key columns."""
    lk = left.alias("_l")
    rk = right.alias("_r")
    cond = None
    for c in cols:
        e = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = e if cond is None else cond & e
    right_rest = [c for c in right.columns if c not in cols]
    return lk.join(rk, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns],
                                         *[F.col(f"_r.{c}") for c in right_rest])


def measure_columns(feeds=FEEDS) -> list[str]:
    return [f"{f}_{m}" for f in feeds for m in ("rows", "net", "wage")]


def observed_totals(file_aggs: DataFrame, keys: list[str], group_cols: list[str],
                    feeds=FEEDS) -> DataFrame:
    """Per KEY and feed: per-file row count, net sum and wage sum."""
    aggs = []
    for f in feeds:
        hit = F.col("feed") == f
        aggs += [
            F.count(F.when(hit, F.lit(1))).alias(f"{f}_rows"),
            F.coalesce(F.sum(F.when(hit, F.col("net"))), F.lit(0)).cast("bigint").alias(f"{f}_net"),
            F.coalesce(F.sum(F.when(hit, F.col("wage"))), F.lit(0))
            .cast("decimal(28,2)").alias(f"{f}_wage"),
        ]
    return file_aggs.groupBy(*group_cols, *keys).agg(*aggs)


class FeedTotals:
    """Observed per-KEY feed totals with their on-grid flag, and the grid.

    ``file_aggs`` has ``feed``, the group and key columns, ``net`` and
    ``wage`` (one row per file and KEY).
    """

    def __init__(self, file_aggs: DataFrame, keys: list[str] = KEY, group_cols: list[str] = (),
                 feeds=FEEDS, spread_by: list[str] = SPREAD_BY):
        self.keys = list(keys)
        self.public_groups = list(group_cols)
        self.feeds = feeds
        fa, self.groups = with_group(file_aggs, self.public_groups)
        self.file_aggs = fa
        on_time = fa.where(F.col("feed") == feeds[0]).select(*self.groups, *self.keys)
        # One row per group (per state at most): safe to broadcast.
        self.domains = F.broadcast(key_domains(on_time, self.keys, self.groups))
        self.spread_by = [k for k in spread_by if k in self.keys] or self.keys[:1]

    def observed(self) -> DataFrame:
        """Observed KEYs with per-feed totals and ``on_grid``."""
        obs = observed_totals(self.file_aggs, self.keys, self.groups, self.feeds)
        flagged = obs.join(self.domains, self.groups, "left").withColumn(
            "on_grid", F.coalesce(on_grid(self.keys), F.lit(False)))
        return flagged.drop(*[c for c in flagged.columns if c.startswith("_dom_")])

    def grid(self, keys: list[str] | None = None) -> DataFrame:
        """The dense grid over ``keys`` (default all), hash-partitioned by the
        public groups and ``spread_by``."""
        grid = explode_grid(self.domains, keys or self.keys, self.groups, self.spread_by,
                            partition_groups=self.public_groups)
        return grid

    def cell_flows(self, mode: str = "merge", period: str = "period",
                   movement: str = "movement", where: Column | None = None) -> DataFrame:
        """Reconciled net per grid (period, cell), pivoted by movement label.

        Equivalent to reconciling on the full grid and then summing per
        period and cell by label, but the grid is generated without the
        label column and the observed totals are pivoted before they are
        joined on, so no aggregation runs over grid-sized data.  ``where``
        filters grid rows before the join.  Returns the group columns,
        ``period``, the other keys, ``admitted`` and ``separated``.
        """
        from stockflow.functions.codes import ADMITTED, SEPARATED

        value = _mode_net(mode)
        cell_keys = [k for k in self.keys if k != movement]
        obs = self.observed().where("on_grid")
        if where is not None:
            obs = obs.where(where)
        piv = obs.groupBy(*self.groups, *cell_keys).agg(
            F.sum(F.when(F.col(movement) == ADMITTED, value)).alias("admitted"),
            F.sum(F.when(F.col(movement) == SEPARATED, value)).alias("separated"))
        grid = self.grid(cell_keys)
        if where is not None:
            grid = grid.where(where)
        joined = join_null_safe(grid, small_side(piv), self.groups + cell_keys, "left")
        out = joined.withColumns({
            "admitted": F.coalesce(F.col("admitted"), F.lit(0)).cast("bigint"),
            "separated": F.coalesce(F.col("separated"), F.lit(0)).cast("bigint"),
        })
        return self.finish(out)

    def on_grid_totals(self) -> DataFrame:
        """One row per grid KEY with per-feed counts and sums (0 where absent)."""
        obs = self.observed().where("on_grid").drop("on_grid")
        joined = join_null_safe(self.grid(), small_side(obs), self.groups + self.keys, "left")
        fills = {}
        for c in measure_columns(self.feeds):
            fills[c] = F.coalesce(F.col(c), F.lit(0).cast(obs.schema[c].dataType))
        return joined.withColumns(fills)

    def finish(self, df: DataFrame) -> DataFrame:
        return df if self.public_groups else df.drop(*self.groups)


def _mode_net(mode: str) -> Column:
    """Per-KEY reconciled net of a mode, from per-feed counts and sums."""
    if mode == "merge":
        return F.col("mov_net") + F.col("fora_net") - F.col("exc_net")
    if mode == "ontime":
        return F.col("mov_net")
    if mode == "fanout":
        m = F.greatest(F.col("mov_rows"), F.lit(1))
        f = F.greatest(F.col("fora_rows"), F.lit(1))
        e = F.greatest(F.col("exc_rows"), F.lit(1))
        return f * e * F.col("mov_net") + m * e * F.col("fora_net") - m * f * F.col("exc_net")
    raise ValueError(f"unknown reconciliation mode {mode!r}")


def reconcile_merged(totals: FeedTotals, use_corrections: bool = True) -> DataFrame:
    """One row per grid KEY: ``net`` and ``wage`` = on-time + late - cancelled,
    each feed first summed over its files."""
    net: Column = F.col("mov_net")
    wage: Column = F.col("mov_wage")
    if use_corrections:
        net = net + F.col("fora_net") - F.col("exc_net")
        wage = wage + F.col("fora_wage") - F.col("exc_wage")
    out = totals.on_grid_totals().select(
        *totals.groups, *totals.keys,
        net.cast("bigint").alias("net"),
        wage.cast("decimal(18,2)").alias("wage"))
    return totals.finish(out)


def reconcile_fanout_totals(totals: FeedTotals) -> DataFrame:
    """Per grid KEY, the sum over all pairings of the unmerged per-file rows.

    With m, f, e per-file rows per KEY (a missing side counts as one zero
    row) totalling M, F, E, the pairings sum to ``f·e·M + m·e·F − m·f·E``.
    This is computed from counts and sums, without building the pairs.
    """
    m = F.greatest(F.col("mov_rows"), F.lit(1))
    f = F.greatest(F.col("fora_rows"), F.lit(1))
    e = F.greatest(F.col("exc_rows"), F.lit(1))

    def combine(kind: str) -> Column:
        return (f * e * F.col(f"mov_{kind}") + m * e * F.col(f"fora_{kind}")
                - m * f * F.col(f"exc_{kind}"))

    out = totals.on_grid_totals().select(
        *totals.groups, *totals.keys,
        combine("net").cast("bigint").alias("net"),
        combine("wage").cast("decimal(28,2)").alias("wage"))
    return totals.finish(out)


def reconcile_fanout_rows(totals: FeedTotals) -> DataFrame:
    """One row per pairing of on-time, late and cancelled per-file rows.

    The on-time rows are densified to the grid (a grid KEY with no on-time
    row gets one zero row); late and cancelled rows join on KEY with NULL
    equal to NULL, and a missing side is a zero row.  The rows per KEY are
    the product of the per-file row counts, bounded by the number of files
    restating that KEY, never by the number of lines.  The per-file rows grow with the number of
    files, so they are joined by a shuffle, one for all three joins, and no machine holds them all.
    """
    keys = totals.groups + totals.keys
    fa = totals.file_aggs

    def side(feed: str) -> DataFrame:
        return fa.where(F.col("feed") == feed).select(
            *keys, F.col("net").alias(f"{feed}_net"), F.col("wage").alias(f"{feed}_wage")).hint("merge")

    on_time = join_null_safe(totals.grid(), side("mov"), keys, "left")
    out = on_time
    for feed in ("fora", "exc"):
        out = join_null_safe(out, side(feed), keys, "left")
    zero_wage = F.lit(0).cast("decimal(18,2)")

    def val(c: str, zero) -> Column:
        return F.coalesce(F.col(c), zero)

    net = val("mov_net", F.lit(0)) + val("fora_net", F.lit(0)) - val("exc_net", F.lit(0))
    wage = (val("mov_wage", zero_wage) + val("fora_wage", zero_wage)
            - val("exc_wage", zero_wage))
    return totals.finish(out.select(*keys, net.cast("bigint").alias("net"),
                                    wage.cast("decimal(18,2)").alias("wage")))


def dropped_corrections(totals: FeedTotals) -> DataFrame:
    """Late and cancelled sums whose KEY is off the on-time grid."""
    off = totals.observed().where(~F.col("on_grid"))
    parts = []
    for feed in ("fora", "exc"):
        parts.append(off.where(F.col(f"{feed}_rows") > 0).select(
            F.lit(feed).alias("feed"), *totals.groups, *totals.keys,
            F.col(f"{feed}_net").cast("bigint").alias("net"),
            F.col(f"{feed}_wage").cast("decimal(28,2)").alias("wage")))
    return totals.finish(parts[0].unionByName(parts[1]))


def grid_coverage(totals: FeedTotals, period: str = "period") -> DataFrame:
    """Per period: grid rows, rows observed on time and rows filled with zeros.

    Grid rows per period are the product of the other domains' sizes, so the
    grid is never generated here.
    """
    others = [k for k in totals.keys if k != period]
    size = F.lit(1).cast("bigint")
    for k in others:
        size = size * F.size(F.col(f"_dom_{k}"))
    periods = totals.domains.select(
        *totals.groups, F.explode(F.col(f"_dom_{period}")).alias("_p"), size.alias("grid_rows"))
    periods = periods.select(*totals.groups, F.col("_p").getField("v").alias(period), "grid_rows")
    seen = (totals.observed().where(F.col("mov_rows") > 0)
            .groupBy(*totals.groups, period).agg(F.count(F.lit(1)).alias("observed")))
    out = join_null_safe(periods, seen, totals.groups + [period], "left")
    out = out.withColumn("observed", F.coalesce(F.col("observed"), F.lit(0)).cast("bigint"))
    out = out.withColumn("filled", (F.col("grid_rows") - F.col("observed")).cast("bigint"))
    return totals.finish(out.select(*totals.groups, period, "grid_rows", "observed", "filled"))
