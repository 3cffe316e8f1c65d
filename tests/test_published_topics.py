"""Published topics as input of the stream jobs, and windows that close once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallywind.plans import votes
from tallywind.streaming import jobs


def test_every_published_vote_is_loaded(spark, data_root, scratch_dir):
    events = spark.read.parquet(f"{data_root}/sf0.001/events.parquet").select("event_id", "ts").limit(300)
    twice = events.union(events.limit(20))   # repeated events are messages of their own
    topic = f"{scratch_dir}/votes"
    published = votes.publish_votes(spark, twice, topic).count()
    jobs.records_to_table(spark, topic, "published_votes", f"{scratch_dir}/c", location=f"{scratch_dir}/t")
    assert spark.table("published_votes").count() == published == twice.where("ts is not null").count()
