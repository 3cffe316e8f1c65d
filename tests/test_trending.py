"""Trending title words against a plain computation, in one batch, over several, and after restarts."""

from __future__ import annotations

import collections
import datetime as dt
import random
import re

from tallywind.streaming.trending import title_words_trending

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
SIZE, N, FACTOR, LEAST = 60, 4, 2, 3


def plain(messages):
    """(window number, word, count, trailing mean) from (id, second, text) in arrival order."""
    counts, seen, latest = collections.defaultdict(collections.Counter), set(), None
    for i, second, value in messages:
        late = latest is not None and (second // SIZE + 1) * SIZE <= latest
        latest = second if latest is None else max(latest, second)
        if i not in seen and not late:
            try:
                counts[second // SIZE].update(re.findall("[A-Za-z']+", value.decode()))
            except UnicodeDecodeError:
                pass
        seen.add(i)
    first = min(w for w, c in counts.items() if c)
    out = set()
    for window, words in counts.items():
        for word, count in words.items():
            before = sum(counts[w][word] for w in range(window - N, window) if w in counts)
            if window >= first + N and count >= LEAST and count * N > FACTOR * before:
                out.add((window, word, count, before / N))
    return out


def arrivals(rng):
    """Made-up title messages: usual words, bursts, quiet spells, repeats, late ones and broken bytes."""
    out, at = [(0, 5, b"\xff"), (1, 70, b"123")], 130
    for i in range(2, 420):
        at += rng.choice([0, 3, 9, 20]) + (400 if i % 150 == 0 else 0)
        burst = ["Flood"] * 3 if i % 40 < 3 else []
        text = " ".join(rng.choices(["Old", "old", "town's", "River"], k=2) + burst).encode()
        out.append((i, at - (500 if i % 29 == 0 else 0), text))
        if i % 17 == 0:
            out.append(out[-3])
    return out


def test_alerts_equal_plain_computation(spark, scratch_dir):
    messages = arrivals(random.Random(4))
    wanted = plain(messages)
    assert len(wanted) > 5
    rows = [(i, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(days=1, seconds=k), v)
            for k, (i, s, v) in enumerate(messages)]
    schema = "message_id long, event_time timestamp, received_at timestamp, value binary"
    for name, cuts in (("one", [0, len(rows)]), ("four", [0, 30, 200, 201, len(rows)])):
        topic, table = f"{scratch_dir}/{name}", f"trending_{name}_case"

        def run(drain=False):
            title_words_trending(spark, topic, table, f"{scratch_dir}/ck-{name}", SIZE, N, FACTOR, LEAST,
                                 location=f"{scratch_dir}/out-{name}", drain=drain)

        for low, high in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[low:high], schema).coalesce(1).write.mode("append").parquet(topic)
            run()
        run(drain=True)
        run(drain=True)  # nothing new: no row is repeated
        got = [((r.window_start.replace(tzinfo=UTC) - T0).total_seconds() // SIZE, r.word, r["count"], r.trailing_mean)
               for r in spark.table(table).collect()]
        assert len(got) == len(set(got)) and set(got) == wanted
