"""Alarms for feed months whose files have not all arrived when they are due.

Every expected feed month starts with a timer for its due time.  The landing log is streamed
in the order of arrival, and its own times are the clock: when they pass the due time the
timer fires, whether or not that feed month ever appears in the log.  Later landings then
complete the alarm, or add files that nobody knew of.  State and timers are checkpointed, so
a stopped stream goes on where it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stockflow.functions.dates import FEEDS
from stockflow.params import DEFAULT, Params, add_months
from stockflow.sources.landings import missing_names
from stockflow.storage import read_table, work_dir
from stockflow.streaming.store import VersionedTable

KEY = ["feed", "file_month"]
ALARM = "feed string, file_month int, due_at timestamp, late_files bigint, completed_at timestamp, files bigint"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def expected_feed_months(spark: SparkSession, params: Params = DEFAULT) -> DataFrame:
    """Each feed and month of the window, due on the first day of the second month after it."""
    rows, day = [], dt.date(params.first_month // 100, params.first_month % 100, 1)
    while day.year * 100 + day.month <= params.last_month:
        due = dt.datetime.combine(add_months(day, 2), dt.time(), dt.timezone.utc)
        rows += [(feed, day.year * 100 + day.month, int(due.timestamp()) * 1_000_000) for feed in FEEDS]
        day = add_months(day, 1)
    return spark.createDataFrame(rows, "feed string, file_month int, due bigint")


class FeedMonth(StatefulProcessor):
    """The files of one feed month, each with its first usable landing, in microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.due = handle.getValueState("due", "due bigint, passed boolean")
        self.files = handle.getMapState("files", "source_file string", "usable bigint")

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.due.update((initialState.due, False))
        self.handle.registerTimer(initialState.due // 1000)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if not self.due.exists():  # a feed month that nobody expects
            return
        for row in rows:
            file = (row.source_file,)
            known = self.files.getValue(file)[0] if self.files.containsKey(file) else None
            usable = [t for t in (known, row.usable) if t is not None]
            self.files.updateValue(file, (min(usable, default=None),))
        due, passed = self.due.get()
        if passed:
            yield from self.alarm(key, due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        due, _ = self.due.get()
        self.due.update((due, True))
        yield from self.alarm(key, due)

    def alarm(self, key, due: int) -> Iterator[Row]:
        usable = [value[0] for value in self.files.values()]
        late = sum(t is None or t > due for t in usable)
        if late or not usable:
            complete = max(usable) if usable and None not in usable else None
            yield Row(feed=key[0], file_month=key[1], due_at=_time(due), late_files=late, completed_at=_time(complete),
                      files=len(usable))

    def close(self) -> None:
        pass


def _time(micros: int | None) -> dt.datetime | None:
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def write_in_order(log: DataFrame, folder: str, pieces: int) -> None:
    """Add landings to a folder in up to ``pieces`` files, so that a stream reads them by ``landed_at``.

    A stream takes files by their time of change, which is set here in the order of their rows.
    Equal times of landing share a file.
    """
    spark = log.sparkSession
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def files() -> dict:
        found = fs.listStatus(fs_path(folder)) if fs.exists(fs_path(folder)) else []
        return {f.getPath().getName(): f for f in found if f.getPath().getName().startswith("part-")}

    before = files()
    (log.repartitionByRange(pieces, "landed_at").sortWithinPartitions("landed_at", "landing_id")
     .write.mode("append").parquet(folder))
    start = max([f.getModificationTime() for f in before.values()], default=0)
    new = sorted((f for f in files().items() if f[0] not in before), key=lambda f: f[0])
    start = max(start, max((f.getModificationTime() for _, f in new), default=0) - 1000 * len(new))
    for place, (_, file) in enumerate(new, 1):
        fs.setTimes(file.getPath(), start + 1000 * place, -1)


def watch_landings(spark: SparkSession, log_dir: str, out_dir: str, params: Params = DEFAULT,
                   max_files: int = 1) -> VersionedTable:
    """Stream the landings of a folder that are new since the last call; returns the stored alarms."""
    session = spark.newSession()  # timers and maps need this state store, other streams keep theirs
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    store = VersionedTable(spark, f"{out_dir}/alarms")
    log = session.readStream.schema(spark.read.parquet(log_dir).schema).option(
        "maxFilesPerTrigger", max_files).parquet(log_dir)
    usable = F.col("error").isNull() & (F.size(missing_names(F.col("header"))) == 0)
    landings = log.withWatermark("landed_at", "0 seconds").select(
        "feed", F.col("file_month").cast("int").alias("file_month"), "source_file", "landed_at",
        F.when(usable, F.unix_micros("landed_at")).alias("usable"))
    alarms = landings.groupBy(*KEY).transformWithState(
        FeedMonth(), ALARM, "update", "eventTime", expected_feed_months(session, params).groupBy(*KEY))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id)

    (alarms.writeStream.outputMode("update").foreachBatch(upsert)
     .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return store


def late_feed_alarm(spark: SparkSession, sf_dir: str, params: Params = DEFAULT, out_dir: str | None = None,
                    pieces: int = 3) -> DataFrame:
    """One row per feed month that was not complete when it was due.

    ``late_files`` counts its files without a usable landing by then (0 if it has no file at
    all), and ``completed_at`` says when the last of them had one.
    """
    out_dir = out_dir or work_dir(spark, "feed_alarms")
    write_in_order(read_table(spark, sf_dir, "landed_files"), f"{out_dir}/log", pieces)
    alarms = watch_landings(spark, f"{out_dir}/log", out_dir, params).newest(KEY)
    return alarms.drop("files") if alarms is not None else spark.createDataFrame([], ALARM).drop("files")
