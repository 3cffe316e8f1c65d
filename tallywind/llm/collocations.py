"""Phrase collocations: each language's phrases whose words keep to each other, best first.

A phrase scores by its count against those of the two parts it can be cut into. The counts of a
pair of words bound the scores of all longer phrases that begin or end with it, as no longer phrase
occurs more often than the pair. Longer phrases are therefore grown from the pairs with the
highest bounds first, in passes over the corpus, until every language has enough phrases that
score more than any phrase still to be grown could.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywind.llm.common import bind, stored, table
from tallywind.llm.passages import KNOWN, joined

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LONGEST = 4
#: Pairs that a pass grows at most, over all languages; a task receives a hash of eight bytes for each.
PAIRS_AT_ONCE = 1_000_000
#: Bytes of text whose phrases are counted together before they leave a task.
BLOCK_BYTES = 4 << 20
#: Bytes that end a piece of text, and those that separate words besides.
ENDS, SPACES = b".,;:!?\n\x0b\f\r", b" \t"
TO_PIECES = bytes(10 if b in ENDS else 32 if b in SPACES else b + 32 if 65 <= b <= 90 else b for b in range(256))


def language_and_text(docs: DataFrame, lang: str, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))


def short_phrases(texts: DataFrame) -> DataFrame:
    """``(lang, phrase, a)``: how often each word and each pair of words occurs; the empty phrase counts all words."""
    pieces = F.split(F.translate("text", CAPITALS, CAPITALS.lower()), "[.,;:!?\\x0A-\\x0D]+")

    def phrases(words: Column) -> Column:
        pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                            lambda w, i: F.concat(F.get(words, i), F.lit(" "), w))
        return F.concat(words, pairs)

    found = texts.select("lang", F.explode(F.flatten(F.transform(
        pieces, lambda p: bind(F.array_remove(F.split(p, "[ \\t]+"), ""), phrases)))).alias("phrase"))
    return found.groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("a"))


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(2,000,000 * a / (left + right)), in decimals, since the product may pass 64 bits."""
    parts = [c.cast("decimal(19,0)") for c in (a, left, right)]
    work = F.struct((parts[0] * F.lit(2_000_000).cast("decimal(7,0)")).alias("over"), (parts[1] + parts[2]).alias("under"))
    return bind(work, lambda w: F.floor((w["over"] - w["over"] % w["under"]) / w["under"]).cast("long"))


def bounded_pairs(short: DataFrame) -> DataFrame:
    """``(lang, phrase, a, bound)``: what no longer phrase that begins or ends with the pair can exceed."""
    words = short.where(F.instr("phrase", " ") == 0).select("lang", F.col("phrase").alias("word"), F.col("a").alias("n"))
    pairs = short.where(F.instr("phrase", " ") > 0)
    for side, at in (("left", 0), ("right", 1)):
        pairs = pairs.withColumn("word", F.split("phrase", " ")[at]).join(words, ["lang", "word"]).withColumnRenamed(
            "n", side).drop("word")
    return pairs.select("lang", "phrase", "a", score(F.col("a"), F.least("left", "right"), F.col("a")).alias("bound"))


def grown(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(lang, phrase, a)``: counts of all phrases of three and four words with one of ``pairs`` in them.

    The pairs are looked up by hash. A pair that shares a hash adds phrases with their right counts.
    """
    def hashes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield pa.record_batch({"hash": pa.array([int(joined(joined(*(np.array([KNOWN[w]], np.uint64) for w in (
                p.encode().split(b" ")))), np.array([KNOWN[lang.encode()]], np.uint64)).view(np.int64)[0])
                for lang, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], pa.int64())})

    chosen = np.array([r[0] for r in pairs.select("lang", "phrase").mapInArrow(hashes, "hash long").collect()], np.int64)
    wanted = texts.sparkSession.sparkContext.broadcast(np.unique(chosen.view(np.uint64)))

    def counted(lang: str, bodies: list[bytes]) -> pa.RecordBatch:
        words = b"\n".join(bodies).translate(TO_PIECES).replace(b"\n", b" \n ").split(b" ")
        words = [w for w in words if w]
        hashed = np.fromiter(map(KNOWN.__getitem__, words), np.uint64, len(words))
        inside = hashed != np.uint64(KNOWN[b"\n"])
        found, counts = [], []
        if len(words) >= 3:
            pair = joined(hashed[:-1], hashed[1:])
            own = np.full(len(pair), KNOWN[lang.encode()], np.uint64)
            hit = np.isin(joined(pair, own), wanted.value) & inside[:-1] & inside[1:]
            phrase, some, whole = pair, hit, inside[:-1] & inside[1:]
            for length in range(3, LONGEST + 1):
                places = len(words) - length + 1
                if places < 1:
                    break
                phrase = joined(phrase[:places], hashed[length - 1:])
                some = some[:places] | hit[length - 2:]
                whole = whole[:places] & inside[length - 1:]
                at = np.flatnonzero(some & whole)
                _, first, count = np.unique(phrase[at], return_index=True, return_counts=True)
                found += [b" ".join(words[i:i + length]).decode() for i in at[first].tolist()]
                counts.append(count)
        return pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "phrase": pa.array(found, pa.string()),
                                "a": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, []).append(text.as_buffer().to_pybytes())
                sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
                if sizes[lang] >= BLOCK_BYTES:
                    sizes.pop(lang)
                    yield counted(lang, held.pop(lang))
        for lang, bodies in held.items():
            yield counted(lang, bodies)

    return texts.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def part(phrase: Column, start: Column | int, end: Column | int) -> Column:
    words = F.split(phrase, " ")
    return F.array_join(F.slice(words, F.lit(start) + 1, F.lit(end) - F.lit(start)), " ")


def scored(known: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` by the lowest-scoring cut, of several the first.

    ``known`` has the counts of words and phrases. Phrases with a part that was not counted have no row.
    """
    size = F.size(F.split("phrase", " "))
    counts = known.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n"))
    cuts = known.where(size > 1).select("lang", "phrase", "a", size.alias("size"),
                                        F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for side, start, end in (("l", F.lit(0), F.col("k")), ("r", F.col("k"), F.col("size"))):
        cuts = cuts.withColumn("part", part(F.col("phrase"), start, end)).join(counts, ["lang", "part"]).drop(
            "part").withColumnRenamed("n", side)
    best = cuts.groupBy("lang", "phrase", "a", "size").agg(
        F.count(F.lit(1)).alias("cuts"), F.min(F.struct(score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    return best.where(F.col("cuts") == F.col("size") - 1).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, longer: DataFrame, share: int) -> DataFrame:
    """``phrases`` but those that lie in a longer one with at least ``share`` % of their count."""
    size = F.size(F.split("phrase", " "))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(0), size - n), lambda start: part(F.col("phrase"), start, start + n))))
    inner = longer.select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("most")).groupBy(
        "lang", "phrase").agg(F.max("most").alias("most"))
    return phrases.join(inner, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < share * F.col("a"))).drop("most")


def leading(rows: DataFrame, count: int, *order: Column, into: str) -> DataFrame:
    """The first ``count`` rows of each language, numbered ``into`` from 1.

    Each language is ranked in shares first, so that no task ranks all phrases of a frequent one.
    """
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for keys in (["lang", F.pmod(F.hash("phrase"), F.lit(shares))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order, "phrase"))
        rows = rows.withColumn(into, place).where(F.col(into) <= count)
    return rows


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", most: int = 2000, least: int = 30,
                 share: int = 80) -> DataFrame:
    """The first ``most`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased in A-Z, cut into pieces at ``.,;:!?`` and line ends, and into words at spaces and
    tabs. Candidates are phrases of two to four words of one piece that occur ``a`` >= ``least`` times, overlaps
    included. The cut into two parts, which occur ``l`` and ``r`` times, with the lowest floor(2,000,000 a / (l + r))
    decides the score. Candidates inside a longer one that has ``share`` % of their count are dropped. Order:
    score and ``a`` from the largest, then the phrase by its bytes. ``n`` counts the language's words. Null
    languages are ``und``; null texts are empty; repeated rows count each time; other columns are not read.
    """
    texts = language_and_text(docs, lang, text)
    short = short_phrases(texts)
    words_in = F.when(F.instr("phrase", " ") == 0, F.col("a")).otherwise(0)
    counts = stored(short.withColumn("words", words_in).where((F.col("a") >= least) | (F.col("words") > 0)).select(
        "lang", F.when(F.col("a") >= least, F.col("phrase")).alias("phrase"), "a", "words").groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.sum("words").alias("words")), "phrase-counts")
    totals = counts.groupBy("lang").agg(F.sum("words").alias("n"))
    short = counts.where("phrase is not null").select("lang", "phrase", "a")
    pairs = stored(bounded_pairs(short), "phrase-pairs")

    longer = None
    top, width = None, 4 * most
    open_pairs = pairs
    while True:
        ranked = leading(open_pairs, width, F.desc("bound"), into="place")
        chosen = stored(ranked.orderBy("place", "lang").limit(PAIRS_AT_ONCE).select("lang", "phrase"), "phrase-frontier")
        if chosen.isEmpty():
            break
        found = grown(texts, chosen).where(F.col("a") >= least)
        longer = stored(found if longer is None else longer.union(found).distinct(), "phrases")
        open_pairs = stored(open_pairs.join(chosen, ["lang", "phrase"], "left_anti"), "phrase-rest")
        ceiling = open_pairs.groupBy("lang").agg(F.max("bound").alias("ceiling"))
        settled = scored(short.union(longer)).join(ceiling, "lang", "left").where(
            F.col("ceiling").isNull() | (F.col("score") > F.col("ceiling")))
        top = stored(leading(without_fragments(settled, longer, share), most, F.desc("score"), F.desc("a"), into="rank"),
                     "phrase-ranks")
        done = top.where(F.col("rank") == most).select("lang")
        open_pairs = open_pairs.join(done, "lang", "left_anti")
        width *= 4
    if top is None:
        top = scored(short).withColumn("rank", F.lit(0))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of every language of the documents."""
    return collocations(table(spark, folder, "documents"))
