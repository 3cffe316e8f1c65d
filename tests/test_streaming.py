"""Streaming jobs: windows close once, late messages drop, restarts do not repeat."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from tallywind.plans import votes
from tallywind.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _land(spark, topic, rows, start_id):
    """Land one file of title messages, made up for the test; each row is
    (seconds after T0, text)."""
    data = [(start_id + i, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(hours=1, seconds=start_id + i),
             text.encode()) for i, (s, text) in enumerate(rows)]
    spark.createDataFrame(data, "message_id long, event_time timestamp, received_at timestamp, value binary") \
        .coalesce(1).write.mode("append").parquet(topic)


def _counts(spark, table):
    return {(r.word, int(r.window_start.replace(tzinfo=UTC).timestamp() - T0.timestamp()), r["count"])
            for r in spark.table(table).collect()}


def test_windows_emit_once_after_close_and_late_rows_drop(spark, scratch_dir):
    topic, ck, table = f"{scratch_dir}/topic", f"{scratch_dir}/ck", "stream_words_case"
    loc = f"{scratch_dir}/table"

    def run(drain=False):
        return jobs.windowed_wordcount_to_table(spark, topic, table, ck, location=loc, drain=drain)

    _land(spark, topic, [(10, "a"), (119.999999, "a")], 0)
    run()
    assert _counts(spark, table) == set()                      # window 00:00 still open
    _land(spark, topic, [(120, "a"), (250, "b")], 10)
    run()
    assert _counts(spark, table) == {("a", 0, 2), ("a", 120, 1)}  # b is withheld
    _land(spark, topic, [(20, "late")], 20)
    job = run()
    assert _counts(spark, table) == {("a", 0, 2), ("a", 120, 1)}
    assert job.late_count() == 1
    run(drain=True)
    assert _counts(spark, table) == {("a", 0, 2), ("a", 120, 1), ("b", 240, 1)}
    run(drain=True)                                             # a rerun adds nothing
    assert spark.table(table).count() == 3


def test_vote_load_restart_adds_no_rows(spark, data_root, scratch_dir):
    topic = f"{data_root}/sf0.001/vote_messages.parquet"
    ck, loc = f"{scratch_dir}/ck", f"{scratch_dir}/table"
    jobs.records_to_table(spark, topic, "votes_restart_case", ck, location=loc,
                          quarantine_path=f"{scratch_dir}/q")
    first = spark.table("votes_restart_case").count()
    jobs.records_to_table(spark, topic, "votes_restart_case", ck, location=loc,
                          quarantine_path=f"{scratch_dir}/q")
    assert spark.table("votes_restart_case").count() == first
    accepted = votes.accepted_votes(votes.votes_from_tables(spark, f"{data_root}/sf0.001")).count()
    assert first == accepted
    assert spark.read.parquet(f"{scratch_dir}/q").where(F.col("reason").isNull()).count() == 0


def test_vote_tally_totals_equal_batch_counts(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    q = jobs.vote_tally(spark, f"{tables}/vote_messages.parquet", f"{scratch_dir}/totals", f"{scratch_dir}/ck")
    q.awaitTermination()
    got = {r.Vote: r.votes for r in jobs.read_totals(spark, f"{scratch_dir}/totals").collect()}
    acc = votes.accepted_votes(votes.votes_from_tables(spark, tables)).groupBy("Vote").count().collect()
    assert got == {r.Vote: r["count"] for r in acc}


def test_archive_writes_one_file_per_window(spark, data_root, scratch_dir):
    import glob
    out = f"{scratch_dir}/archive"
    jobs.records_to_window_files(spark, f"{data_root}/sf0.001/vote_messages.parquet", out, drain=True)
    folders = glob.glob(f"{out}/window_key=*")
    assert folders
    for f in folders:
        assert len(glob.glob(f"{f}/*.json")) == 1
    got = jobs.read_record_archive(spark, out).count()
    want = votes.archived_votes(votes.votes_from_tables(spark, f"{data_root}/sf0.001")).count()
    assert got <= want


def test_bucketed_topic_deduplicates_without_exchange(spark, data_root, scratch_dir):
    from tallywind.sinks.tables import save_bucketed
    msgs = votes.votes_from_tables(spark, f"{data_root}/sf0.001")
    save_bucketed(msgs, "votes_bucketed_case", "message_id", 8, location=f"{scratch_dir}/b",
                  sort_by=["received_at"])
    stored = spark.table("votes_bucketed_case")
    firsts = votes.first_votes(stored)
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(message_id" not in plan
    assert firsts.count() == votes.first_votes(msgs).count()


def test_windowed_state_refuses_other_settings(spark, data_root, scratch_dir):
    import pytest
    topic = f"{data_root}/sf0.001/title_messages.parquet"
    jobs.emit_on_window_close(spark, topic, f"{scratch_dir}/o", f"{scratch_dir}/ck")
    with pytest.raises(ValueError):
        jobs.emit_on_window_close(spark, topic, f"{scratch_dir}/o", f"{scratch_dir}/ck", delay_seconds=30)


def _on_time_votes(spark, tables, seconds=30):
    from tallywind.operators.arrival import on_time_first_arrivals
    msgs = votes.votes_from_tables(spark, tables)
    kept = on_time_first_arrivals(msgs, seconds, 0.0, ["producer", "value"])
    return votes.parse_votes(kept)


def test_vote_windows_and_archives_equal_batch(spark, data_root, scratch_dir):
    from tallywind.functions import payload, timefmt
    tables = f"{data_root}/sf0.001"
    topic = f"{tables}/vote_messages.parquet"
    parsed = _on_time_votes(spark, tables)

    jobs.vote_tally_per_window(spark, topic, f"{scratch_dir}/tally", f"{scratch_dir}/ck-t", drain=True)
    got = collections.Counter((r.window_start, r.Vote, r.votes) for r in
                              spark.read.parquet(f"{scratch_dir}/tally").collect())
    want_rows = parsed.where(F.col("reason").isNull()).groupBy("window_start", "Vote").count().collect()
    assert got == collections.Counter((r.window_start, r.Vote, r["count"]) for r in want_rows)

    arch = parsed.where(payload.archivable("reason")).select(
        timefmt.window_key("window_start").alias("window_key"),
        F.element_at(payload.record_fields("value", "obj"), F.lit("Number")).alias("Number"),
        F.element_at(payload.record_fields("value", "obj"), F.lit("Vote")).alias("Vote"))
    want = collections.Counter(tuple(r) for r in arch.collect())
    jobs.records_to_sharded_files(spark, topic, f"{scratch_dir}/shards", drain=True)
    got = jobs.read_record_archive(spark, f"{scratch_dir}/shards", sharded=True)
    assert collections.Counter(tuple(r) for r in got.select("window_key", "Number", "Vote").collect()) == want


def test_running_query_closes_windows_as_files_land(spark, scratch_dir):
    topic, ck, table = f"{scratch_dir}/topic", f"{scratch_dir}/ck", "stream_words_running"
    _land(spark, topic, [(10, "a")], 0)
    job = jobs.windowed_wordcount_to_table(spark, topic, table, ck, location=f"{scratch_dir}/t",
                                           available_now=False)
    try:
        job.query.processAllAvailable()
        assert _counts(spark, table) == set()
        _land(spark, topic, [(130, "b")], 10)
        job.query.processAllAvailable()
        assert _counts(spark, table) == {("a", 0, 1)}
    finally:
        job.query.stop()


def test_landing_over_arrival_slices_keeps_first_arrival_and_counts(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    msgs = votes.votes_from_tables(spark, folder).withColumn("_us", F.unix_micros("received_at"))
    bounds = msgs.approxQuantile("_us", [0.33, 0.66], 0.0)
    edges = [None] + bounds + [None]
    topic, raw, ck = f"{scratch_dir}/topic", f"{scratch_dir}/raw", f"{scratch_dir}/ck"
    for lo, hi in zip(edges, edges[1:]):
        part = msgs
        if lo is not None:
            part = part.where(F.col("_us") > lo)
        if hi is not None:
            part = part.where(F.col("_us") <= hi)
        part.drop("_us").coalesce(1).write.mode("append").parquet(topic)
        jobs.message_stream_scan(spark, topic, raw, ck).awaitTermination()
    got = {r.message_id: (r.received_at, r.deliveries) for r in jobs.read_landed(spark, raw).collect()}
    want = {r.message_id: (r.received_at, r.n) for r in msgs.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_vote_totals_accumulate_over_batches(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    msgs = votes.votes_from_tables(spark, folder).withColumn("_us", F.unix_micros("received_at"))
    bounds = msgs.approxQuantile("_us", [0.5], 0.0)
    topic, totals, ck = f"{scratch_dir}/topic", f"{scratch_dir}/totals", f"{scratch_dir}/ck"
    for cond in (F.col("_us") <= bounds[0], F.col("_us") > bounds[0]):
        msgs.where(cond).drop("_us").coalesce(1).write.mode("append").parquet(topic)
        jobs.vote_tally(spark, topic, totals, ck).awaitTermination()
    got = {r.Vote: (r.votes, r.first_event_time, r.last_event_time)
           for r in jobs.read_totals(spark, totals).collect()}
    acc = votes.accepted_votes(votes.votes_from_tables(spark, folder))
    want = {r.Vote: (r.n, r.lo, r.hi) for r in acc.groupBy("Vote").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).collect()}
    assert got == want


def test_window_archive_over_batches_equals_batch(spark, data_root, scratch_dir):
    import glob
    from tallywind.functions import payload, timefmt
    tables = f"{data_root}/sf0.001"
    msgs = votes.votes_from_tables(spark, tables).withColumn("_us", F.unix_micros("received_at"))
    bounds = msgs.approxQuantile("_us", [0.33, 0.66], 0.0)
    edges = [None] + bounds + [None]
    topic, out = f"{scratch_dir}/topic", f"{scratch_dir}/archive"
    for lo, hi in zip(edges, edges[1:]):
        part = msgs
        if lo is not None:
            part = part.where(F.col("_us") > lo)
        if hi is not None:
            part = part.where(F.col("_us") <= hi)
        part.drop("_us").coalesce(1).write.mode("append").parquet(topic)
        jobs.records_to_window_files(spark, topic, out)
    jobs.records_to_window_files(spark, topic, out, drain=True)
    for folder in glob.glob(f"{out}/window_key=*"):
        assert len(glob.glob(f"{folder}/*.json")) == 1
    parsed = _on_time_votes(spark, tables)
    fields = payload.record_fields("value", "obj")
    want = parsed.where(payload.archivable("reason")).select(
        timefmt.window_key("window_start").alias("window_key"),
        F.element_at(fields, F.lit("Number")).alias("Number"),
        F.element_at(fields, F.lit("Vote")).alias("Vote"))
    got = jobs.read_record_archive(spark, out).select("window_key", "Number", "Vote")
    assert collections.Counter(tuple(r) for r in got.collect()) == \
        collections.Counter(tuple(r) for r in want.collect())


def _vote(i, days, received, vote="Quorin", number="1"):
    """A made-up vote message of ``days`` after T0, received ``received`` days after it."""
    body = f'{{"Date":"2024-01-01 09:00:00","Number":"{number}","Vote":"{vote}"}}'
    return i, T0 + dt.timedelta(days=days), T0 + dt.timedelta(days=received), "kiosk", body.encode()


def _land_votes(spark, topic, *rows):
    spark.createDataFrame(list(rows), jobs.VOTE_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def test_repeat_after_a_year_is_still_dropped(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    batches = [[_vote(1, 0, 0), _vote(1, 0, 0.1), _vote(2, 0, 0, "Vel")], [_vote(3, 200, 200)],
               [_vote(1, 0, 365), _vote(4, 365, 365), _vote(5, 365, 365, number="x")]]
    for rows in batches:
        _land_votes(spark, topic, *rows)
        jobs.records_to_table(spark, topic, "votes_year_case", f"{scratch_dir}/ck", location=f"{scratch_dir}/t",
                              quarantine_path=f"{scratch_dir}/q")
        jobs.vote_tally(spark, topic, f"{scratch_dir}/totals", f"{scratch_dir}/ck-tally").awaitTermination()
        jobs.message_stream_scan(spark, topic, f"{scratch_dir}/raw", f"{scratch_dir}/ck-raw").awaitTermination()
    assert spark.table("votes_year_case").count() == 4
    assert [r.message_id for r in spark.read.parquet(f"{scratch_dir}/q").collect()] == [5]
    assert {r.Vote: r.votes for r in jobs.read_totals(spark, f"{scratch_dir}/totals").collect()} == {"Quorin": 3, "Vel": 1}
    landed = {r.message_id: r.deliveries for r in jobs.read_landed(spark, f"{scratch_dir}/raw").collect()}
    assert landed == {1: 3, 2: 1, 3: 1, 4: 1, 5: 1}


def test_loaded_table_can_be_backfilled(spark, scratch_dir):
    topic, loc, table = f"{scratch_dir}/topic", f"{scratch_dir}/t", "votes_backfilled_case"

    def load():
        jobs.records_to_table(spark, topic, table, f"{scratch_dir}/ck", location=loc)

    def rows():
        return sorted((r.DataflowTimestamp.day, r.Vote, r.Number) for r in spark.table(table).collect())

    def backfill(first, last):
        votes.records_table_backfill(spark, spark.read.parquet(topic), table, T0 + dt.timedelta(days=first),
                                     T0 + dt.timedelta(days=last), location=loc)

    _land_votes(spark, topic, _vote(1, 0, 0), _vote(2, 1, 1), _vote(3, 1.5, 2), _vote(4, 2, 2))
    load()
    before = rows()
    backfill(1, 2)
    assert rows() == before == [(1, "Quorin", 1), (2, "Quorin", 1), (2, "Quorin", 1), (3, "Quorin", 1)]
    # the landed messages are corrected: one of the second day is gone, another has a new vote
    corrected = f"{scratch_dir}/corrected"
    _land_votes(spark, corrected, _vote(1, 0, 0, "other"), _vote(3, 1.5, 2, "Vel"), _vote(5, 1.6, 3))
    kept = topic
    topic = corrected
    backfill(1, 2)
    fixed = rows()
    assert fixed == [(1, "Quorin", 1), (2, "Quorin", 1), (2, "Vel", 1), (3, "Quorin", 1)]
    backfill(1, 2)
    assert rows() == fixed
    backfill(2, 3)  # nothing landed for the third day: its row goes
    assert rows() == fixed[:3]
    topic = kept
    _land_votes(spark, topic, _vote(5, 1.6, 3), _vote(6, 3, 3))  # 5 came with the backfill already
    load()
    assert rows() == [*fixed[:3], (4, "Quorin", 1)]


def test_a_batch_rewrites_only_the_buckets_of_its_candidates(spark, scratch_dir):
    from tallywind.sinks.versions import VersionedTables
    topic, totals = f"{scratch_dir}/topic", f"{scratch_dir}/totals"
    pieces = []
    for rows in ([_vote(i, 0, 0, f"candidate {i}") for i in range(40)], [_vote(50, 0, 1, "candidate 7")]):
        _land_votes(spark, topic, *rows)
        jobs.vote_tally(spark, topic, totals, f"{scratch_dir}/ck").awaitTermination()
        pieces.append({p for p in VersionedTables(spark, totals, jobs.TALLY).pieces if p.table == "totals"})
    assert len(pieces[0]) > 20 and len(pieces[1] - pieces[0]) == 1 and len(pieces[1]) == len(pieces[0])


def test_files_read_by_a_windowed_job_do_not_grow_with_its_age(spark, scratch_dir):
    topic, sizes = f"{scratch_dir}/topic", []
    for i in range(12):
        _land(spark, topic, [(3600 * i + s, "a") for s in (0, 130, 3599)], 10 * i)
        job = jobs.emit_on_window_close(spark, topic, f"{scratch_dir}/out", f"{scratch_dir}/ck")
        sizes.append(len(job.state.pieces))
    assert max(sizes) <= 2
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 12 * 3 - 1


def test_jobs_accept_a_live_stream(spark, scratch_dir):
    live = spark.readStream.format("rate").option("rowsPerSecond", 1000).load().select(
        F.col("value").alias("message_id"), F.col("timestamp").alias("event_time"),
        F.col("timestamp").alias("received_at"), F.lit("live").cast("binary").alias("value"), F.lit(1).alias("other"))
    query = jobs.message_stream_scan(spark, live, f"{scratch_dir}/raw", f"{scratch_dir}/ck",
                                     schema=jobs.TITLE_TOPIC_SCHEMA, available_now=False)
    try:
        while jobs.read_landed(spark, f"{scratch_dir}/raw").isEmpty():
            assert query.isActive, query.exception()
    finally:
        query.stop()
