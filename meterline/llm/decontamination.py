"""Benchmark passages in training documents, found through a positional inverted index.

The index lists where each benchmark word stands in the corpus: one posting for
each occurrence, with the document and the word's number in it. A phrase occurs
where the lists of its words, each shifted by the word's offset in the phrase,
meet. Lists are intersected from the rarest word on: its postings alone give
the places worth looking at, the second rarest leaves hardly any but true ones,
and the other words confirm them. Frequent words thus cost no more than their
postings. With ``slack``, words may stand a few places off, which finds
passages with words put in or left out.

Words are runs of letters and digits with A-Z in lower case; all characters
beyond ASCII count as letters. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import prepare
from meterline.session import materialize

WINDOW_WORDS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Ends every document's words in the index; its place tells their number.
_END = ""


def _parts(text: Column) -> Column:
    """Words as written, with an empty one at the end, and one at the start if the text starts between words."""
    return F.split(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), _BETWEEN)


def _bit(number: str) -> Column:
    """A bit field in which only the bit of this number is set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(number))


def phrases(items: DataFrame, words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """All runs of ``words`` words of ``items`` (item_id, text); shorter texts are one phrase.

    Returns the distinct phrases (phrase, words) and the items they come from
    (phrase, item: the id as text), both stored.
    """
    if not 1 <= words <= 62:
        raise ValueError("words must be from 1 to 62")
    said = F.filter(_parts(F.translate("text", _UPPER, _LOWER)), lambda w: w != "")
    cut = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), said.alias("all")).where(F.size("all") > 0)
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - words + 1)))
    runs = materialize(
        cut.select("item", "all", at.alias("at")).select("item", F.slice("all", F.col("at"), F.lit(words)).alias("words")).distinct(),
        "benchmark_runs",
    )
    numbered = materialize(runs.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), "benchmark_phrases")
    return numbered, materialize(runs.join(numbered, "words").select("phrase", "item"), "benchmark_items")


def index(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Postings of ``words`` (word, term) in ``docs`` (doc_id, text): ``row``, ``pos``, ``term``, stored.

    ``row`` numbers the documents, so rows that share an id, or have none, stay
    apart. A document's last posting is that of its end and carries its
    ``doc_id``; null texts have no other.
    """
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _parts(F.col("text")).alias("parts"))
    each = numbered.select("doc_id", "row", F.posexplode("parts").alias("pos", "written"))
    # Few words hold capitals, so only those are rewritten.
    word = F.when(F.lower("written") == F.col("written"), F.col("written")).otherwise(F.translate("written", _UPPER, _LOWER))
    found = each.select("doc_id", "row", "pos", word.alias("word")).join(words, "word")
    return materialize(found.select("row", "pos", "term", F.when(F.col("word") == _END, F.col("doc_id")).alias("doc_id")), "postings")


def _confirmed(found: DataFrame, parts: DataFrame, postings: DataFrame, slack: int) -> DataFrame:
    """Places in ``found`` with what the words in ``parts`` add to them; those where none of them stands are left out.

    ``seen`` and ``placed`` are bit fields of the phrase's words that stand near
    their place and exactly there.
    """
    due = F.col("start") + F.col("offset")
    sought = found.join(parts, "phrase").select(
        *found.columns, "offset", "term", F.explode(F.sequence(due - slack, due + slack)).alias("pos")
    )
    bit = _bit("offset")
    exact = F.when(F.col("pos") == due, bit).otherwise(F.lit(0).cast("long"))
    met = sought.join(postings.select("row", "pos", "term"), ["row", "pos", "term"]).groupBy(*found.columns).agg(
        F.bit_or(bit).alias("_seen"), F.bit_or(exact).alias("_placed")
    )
    return met.withColumns({c: F.col(c).bitwiseOR(F.col(f"_{c}")) for c in ("seen", "placed")}).drop("_seen", "_placed")


def find(postings: DataFrame, phrases: DataFrame, words: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases occur: ``row``, ``start``, ``phrase``, ``size`` (words) and ``exact``, stored.

    ``start`` is the place of the phrase's first word as its rarest word has it.
    With ``slack``, each other word may stand up to so many places from where
    it belongs; ``exact`` tells whether all stand right.
    """
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    parts = phrases.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word")).join(words, "word")
    rarest = Window.partitionBy("phrase").orderBy(F.col("n").asc_nulls_first(), "offset")
    parts = materialize(
        parts.join(counts, "term", "left").withColumn("rank", F.row_number().over(rarest)).drop("word"), "benchmark_parts"
    )
    bit = _bit("offset")
    places = postings.select("row", "pos", "term").join(parts.where("rank = 1"), "term").select(
        "row", (F.col("pos") - F.col("offset")).alias("start"), "phrase", "size", bit.alias("seen"), bit.alias("placed")
    )
    single = places.where("size = 1")
    second = parts.where("rank = 2").select("phrase", "offset", "term")
    near = postings.join(second.select("term").distinct(), "term", "left_semi")
    pairs = materialize(_confirmed(places.where("size > 1"), second, near, slack), "benchmark_places")
    rest = parts.where("rank > 2").select("phrase", "offset", "term")
    # Stored first, so that its size is known and a short list is sent to the postings, not they to it.
    rows = materialize(pairs.select("row").distinct(), "benchmark_rows")
    near = postings.join(rows, "row", "left_semi")
    whole = _confirmed(pairs.where("size > 2"), rest, near, slack)
    full = _bit("size") - 1
    found = reduce(DataFrame.unionByName, [single, pairs.where("size = 2"), whole]).where(F.col("seen") == full)
    return materialize(found.select("row", "start", "phrase", "size", (F.col("placed") == full).alias("exact")), "benchmark_matches")


def report(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """What each of ``docs`` (doc_id, text) holds of the benchmark ``items`` (item_id, text).

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an occurrence of a run of ``words`` benchmark words), ``items`` (ids, as
    text in ascending order, of the items with such runs) and ``contaminated``.
    Null and empty texts have no words and hold nothing. Items without words
    never occur; items that share an id count as one, as do those without an id,
    which is written as an empty text. Other columns are left out.
    """
    prepare(docs.sparkSession)
    runs, owners = phrases(items, words)
    vocabulary = runs.select(F.explode("words").alias("word")).union(docs.sparkSession.range(1).select(F.lit(_END)))
    vocabulary = materialize(vocabulary.distinct().withColumn("term", F.monotonically_increasing_id()), "benchmark_words")
    postings = index(docs, vocabulary)
    ends = postings.join(vocabulary.where(F.col("word") == _END).select("term"), "term", "left_semi")
    # A text that starts between words has an empty word there too.
    rows = ends.groupBy("row").agg((F.max("pos") + 1 - F.count(F.lit(1))).alias("n_words"), F.max("doc_id").alias("doc_id"))

    found = find(postings, runs, vocabulary, slack)
    spans = found.select("row", "start", (F.col("start") + F.col("size")).alias("end")).groupBy("row", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.least("end", F.coalesce(F.max("end").over(earlier), F.col("start"))))
    hits = spans.select("row", new.alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    held = found.select("row", "phrase").join(owners, "phrase").select("row", "item").distinct()
    held = held.groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, "row", "left").join(held, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"),
    )
