"""Spelling variants: frequent words that differ by one letter, and the form that each belongs to.

A word with one letter skipped is a pair of trie nodes: that of the letters before it in a trie of
all words, and that of the letters after it in a trie of all words read backwards. Words that
differ by a replaced letter have such a pair in common. A word without one of another's letters has
it as the pair of its own two halves. One grouping of integer pairs therefore finds all words
that are near each other. A pair has at most one word for every letter of the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes of a node's spelling that its number can hold.
SHALLOW = 7


def letter_runs(text: Column) -> Column:
    """All runs of letters of ``text``, A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()),
                                F.lit(LETTERS), F.lit(0))


def node_numbers(words: DataFrame, spelled: Column) -> DataFrame:
    """``(word, nodes)``: the numbers of the trie nodes on the way to the end of ``spelled``, root first.

    A node of up to ``SHALLOW`` bytes has its spelling as number, so that the many words below it need
    no join; deeper ones are numbered in a table.
    """
    way = F.transform(F.sequence(F.lit(0), F.length(spelled)), lambda i: F.substring(spelled, F.lit(1), i))
    ways = words.select("word", way.alias("way"))
    shallow = F.transform(F.filter("way", lambda p: F.octet_length(p) <= SHALLOW),
                          lambda p: F.conv(F.concat(F.lit("1"), F.hex(p)), 16, 10).cast("long"))
    steps = ways.select("word", F.explode(F.filter("way", lambda p: F.octet_length(p) > SHALLOW)).alias("node"))
    numbers = stored(steps.select("node").distinct().withColumn("number", -1 - F.monotonically_increasing_id()),
                     "trie-nodes")
    deep = steps.join(numbers, "node").groupBy("word").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.length("node"), "number"))), lambda s: s["number"]).alias("deep"))
    return ways.join(deep, "word", "left").select(
        "word", F.concat(shallow, F.coalesce("deep", F.array().cast("array<long>"))).alias("nodes"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` of the distinct ``word`` rows that have near words.

    ``best`` is the near word of largest ``n``, the smallest of several, as (-n, word).
    """
    forward = node_numbers(words, F.col("word")).withColumnRenamed("nodes", "before")
    backward = node_numbers(words, F.reverse("word")).withColumnRenamed("nodes", "after")
    own = words.join(forward, "word").join(backward, "word").withColumn("length", F.length("word"))

    def letter(i: Column) -> Column:
        return F.substring(F.col("word"), i + 1, F.lit(1))

    def pair(i: Column, skipped: int, usual: Column) -> Column:
        return F.struct(F.get("before", i).alias("before"), F.get("after", F.col("length") - i - skipped).alias("after"),
                        F.lit(bool(skipped)).alias("skipped"), usual.alias("usual"))

    # Skipping any letter of a double one gives the same word: only the last counts as its usual place.
    skips = F.transform(F.sequence(F.lit(0), F.col("length") - 1), lambda i: pair(i, 1, letter(i) != letter(i + 1)))
    halves = F.transform(F.sequence(F.lit(0), F.col("length")), lambda i: pair(i, 0, F.lit(True)))
    pairs = own.select("word", "n", F.explode(F.concat(skips, halves)).alias("p")).select("word", "n", "p.*")
    member = F.struct((-F.col("n")).alias("rank"), "word", "skipped", "usual")
    groups = pairs.groupBy("before", "after").agg(F.array_sort(F.collect_list(member)).alias("members")).where(
        (F.size("members") > 1) & F.exists("members", lambda m: m["skipped"])).select("members")

    def near(one: Column, other: Column) -> Column:
        replaced = one["skipped"] & other["skipped"] & (one["word"] != other["word"])
        return replaced | ((one["skipped"] != other["skipped"]) & one["usual"] & other["usual"])

    each = groups.select("members", F.explode("members").alias("one"))
    others = F.filter("members", lambda other: near(F.col("one"), other))
    found = each.select("one.word", others.alias("others")).where(F.size("others") > 0)
    return found.groupBy("word").agg(
        F.sum(F.size("others")).cast("long").alias("n_near"),
        F.min(F.struct(F.col("others")[0]["rank"].alias("rank"), F.col("others")[0]["word"].alias("word"))).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``form`` from each ``word`` ends. Each pass doubles the reach."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots")
    return links.select("word", "root")


def spelling_variants(occurrences: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every distinct usual word.

    ``occurrences`` has a row for each occurrence of a ``word``; null words do not count, other columns
    are not read. Words of fewer than ``least_length`` code points or ``least_count`` occurrences are left
    out. Two words are near if they differ by one inserted, deleted or replaced code point. A word's
    ``form`` is its near word of largest ``n`` if that is at least twice the word's own, else null;
    ``root`` is the last form on the way from one form to the next, or the word itself.
    """
    words = stored(occurrences.where(F.length("word") >= least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "spelling-words")
    related = -F.col("best.rank") >= 2 * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(related, F.col("best.word")).alias("form"), F.when(related, -F.col("best.rank")).alias("form_n")),
        "spelling-near")
    return judged.join(roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
