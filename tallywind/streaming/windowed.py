"""Streaming fixed-window jobs that close windows on an arrival-order watermark.

The jobs read a topic in arrival order and treat a message as late, and drop it,
when its window end is at or before ``M - D``: ``M`` is the greatest event time of
every row that arrived before it, ``D`` the allowed delay. Spark's built-in
watermark advances only between micro-batches, so rows of one batch cannot see
each other; here the watermark is exact per message, and windows are emitted once,
after they close.

Each micro-batch (``foreachBatch``) runs these steps:

1. its first arrivals get their window and late flag, from the batch's own prefix maximum
   seeded by the maximum carried from earlier batches
   (:func:`tallywind.operators.arrival.first_arrivals_with_lateness`);
2. the windows whose end passed the watermark are handed to the job's ``emit`` function: their
   rows of this batch and those kept from earlier ones. ``emit`` writes them under the batch's
   tag, so that a repeated batch replaces its own output;
3. one commit (:mod:`tallywind.sinks.versions`) adds the rows of windows that are still open,
   drops what lies behind the watermark, and records the batch and the new maximum.

What a batch reads is therefore bounded by the open windows, however long the job has run. A batch
that was committed before a failure is recognised by its number and not applied again.
``drain()`` closes every window that is still open, as when the input has ended. Which messages
came late is logged for :meth:`ClosingWindows.late_count`; no batch reads that log.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from tallywind.operators.arrival import first_arrivals_with_lateness
from tallywind.functions import timefmt
from tallywind.sinks.files import local_folder, write_partition_files
from tallywind.sinks.versions import PART, VersionedTables
from tallywind.sources.topics import VOTE_TOPIC_SCHEMA

#: Writes the rows of closed windows; may return rows to keep in the job's own tables (see ``kept``).
EmitFn = Callable[[DataFrame, str], "Mapping[str, DataFrame] | None"]

HOUR = 3600


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _instant(micros: int) -> Column:
    """A timestamp literal, which the Parquet reader can filter by."""
    return F.timestamp_micros(F.lit(int(micros)))


class ClosingWindows:
    """Per-batch processing of a windowed job; pass :meth:`process` to ``foreachBatch``.

    ``columns`` are the topic columns that ``emit`` needs. ``kept`` declares tables (DDL by name) whose
    rows ``emit`` returns and can read back through ``state``; each has a timestamp ``until``, and its
    rows go once the watermark has reached it.
    """

    def __init__(self, spark: SparkSession, state_path: str, size_seconds: int,
                 delay_seconds: float, columns: Sequence[str], emit: EmitFn,
                 kept: Mapping[str, str] | None = None):
        if int(size_seconds) < 1:
            raise ValueError("window size must be at least one second")
        self.spark = spark
        self.path = state_path.rstrip("/")
        self.size = int(size_seconds)
        self.delay_us = int(round(float(delay_seconds) * timefmt.MICROS_PER_SECOND))
        self.delay = float(delay_seconds)
        self.columns = list(columns)
        self.emit = emit
        self.query: StreamingQuery | None = None   # set when the job is started
        types = {f.name: f.dataType.simpleString() for f in VOTE_TOPIC_SCHEMA.fields}
        names = ["message_id", "event_time", "received_at", *self.columns]
        waiting = ", ".join(f"{n} {types[n]}" for n in names) + ", window_start TIMESTAMP, window_end TIMESTAMP"
        self.state = VersionedTables(spark, f"{self.path}/state", {"open": waiting, **(kept or {})})
        self._span_us = max(self.size, HOUR) * timefmt.MICROS_PER_SECOND
        self._check_settings()

    # ------------------------------------------------------------------ state
    def _check_settings(self) -> None:
        """Record the window size and delay with the state; refuse to resume a state
        written with different ones, whose open windows and watermark would not apply."""
        settings = {"size_seconds": self.size, "delay_us": self.delay_us}
        stored = {k: self.state.facts.get(k) for k in settings}
        if self.state.number == 0:
            self.state.commit(facts=settings)
        elif stored != settings:
            raise ValueError(f"state at {self.path} was written with {stored}, not {settings}")

    def _closed_us(self, max_us: int | None) -> int | None:
        """Up to which window end windows are closed, given the greatest event time seen."""
        ends = [self.state.facts.get("drained_us"), None if max_us is None else max_us - self.delay_us]
        return max((e for e in ends if e is not None), default=None)

    def _parted(self, rows: DataFrame, until: str) -> DataFrame:
        """Rows are kept in parts of an hour or a window, which are dropped whole."""
        return rows.withColumn(PART, F.floor((F.unix_micros(until) - 1) / F.lit(self._span_us)))

    def _commit(self, waiting: DataFrame | None, kept: Mapping[str, DataFrame] | None,
                closed_us: int | None, facts: Mapping[str, int]) -> None:
        added = {name: self._parted(rows, "until") for name, rows in (kept or {}).items()}
        if waiting is not None:
            added["open"] = self._parted(waiting, "window_end")
        passed = {} if closed_us is None else {
            name: [p for p in self.state.parts(name) if (int(p) + 1) * self._span_us <= closed_us]
            for name in self.state.schemas}
        self.state.commit(added, passed, facts)

    # ------------------------------------------------------------------ batches
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Handle one micro-batch. The batch and its first arrivals are read several times, so they
        are persisted meanwhile; a lost executor recomputes its part from the replayable source."""
        if self.state.facts.get("epoch", -1) >= epoch_id:
            return
        batch.persist()
        carry = self.state.facts.get("max_us")
        marked = first_arrivals_with_lateness(batch, self.size, self.delay, self.columns, initial_us=carry)
        drained = self.state.facts.get("drained_us")
        if drained is not None:   # a window that a drain has closed stays closed
            marked = marked.withColumn("late", F.col("late") | (F.col("window_end") <= _instant(drained)))
        marked = marked.persist()
        try:
            self._process(batch, marked, int(epoch_id), carry)
        finally:
            marked.unpersist()
            batch.unpersist()

    def _process(self, batch: DataFrame, marked: DataFrame, epoch: int, carry: int | None) -> None:
        marked.select("message_id", "late").write.mode("overwrite").parquet(f"{self.path}/arrivals/epoch={epoch}")
        batch_max = batch.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]
        new_max = max((m for m in (carry, batch_max) if m is not None), default=None)
        before, now = self._closed_us(carry), self._closed_us(new_max)
        on_time = marked.where(~F.col("late")).select(*self.state.read("open").columns)
        kept = None
        if now is not None and (before is None or now > before):
            closing = self.state.read("open").unionByName(on_time).where(F.col("window_end") <= _instant(now))
            if before is not None:
                closing = closing.where(F.col("window_end") > _instant(before))
            kept = self.emit(closing, str(epoch))
        waiting = on_time if now is None else on_time.where(F.col("window_end") > _instant(now))
        self._commit(waiting, kept, now, {"epoch": epoch} | ({} if new_max is None else {"max_us": int(new_max)}))

    def drain(self) -> None:
        """Close every window still open, as at the end of the input.

        How far windows are closed is recorded once they are written. If the job resumes,
        later arrivals for them are late; a drain that failed half-way writes them again in
        the same place.
        """
        waiting = self.state.read("open")
        closed = self._closed_us(self.state.facts.get("max_us"))
        if closed is not None:
            waiting = waiting.where(F.col("window_end") > _instant(closed))
        last = waiting.agg(F.max(F.unix_micros("window_end")).alias("m")).first()["m"]
        if last is None:
            return
        kept = self.emit(waiting, f"drain-{last}")
        self._commit(None, kept, int(last), {"drained_us": int(last)})

    def late_count(self) -> int:
        """Distinct messages dropped as late so far; a message that also arrived on time is none."""
        arrivals = read_or_none(self.spark, f"{self.path}/arrivals")
        if arrivals is None:
            return 0
        return arrivals.groupBy("message_id").agg(F.bool_and("late").alias("late")).where("late").count()


def first_per_message(closing: DataFrame) -> DataFrame:
    """A message may be staged twice (redelivered in a later epoch while its window was
    open); keep one row per message id, the earliest arrival."""
    cols = [c for c in closing.columns if c != "message_id"]
    return closing.groupBy("message_id").agg(
        F.min_by(F.struct(*cols), F.col("received_at")).alias("_r")).select("message_id", "_r.*")


def run_windowed(stream: DataFrame, job: ClosingWindows, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the windowed job on a stream; with ``available_now`` it processes what
    has landed and stops."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    job.query = writer.start()
    return job.query


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         fmt: str = "parquet", one_file_per_partition: bool = True,
                         options: dict | None = None) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains.

    A retried epoch rewrites the same partitions with the same rows, so emission is
    idempotent; with ``one_file_per_partition`` each partition is written by one task.
    Single JSON files on a local or mounted disk are written by
    :func:`tallywind.sinks.files.write_partition_files`.
    """
    cols = list(partition_cols)
    # An explicit partition count keeps adaptive execution from folding a small emission
    # of many windows into one task that would then create every file in turn.
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = local_folder(df.sparkSession, path) if fmt == "json" and one_file_per_partition else None
    if folder:
        write_partition_files(df, folder, cols, writers, options)
        return
    out = df.repartition(writers, *cols) if one_file_per_partition else df
    writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*cols).format(fmt))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
