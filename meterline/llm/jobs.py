"""Jobs over the stored text tables: each takes ``(spark, tables_dir)`` and runs one operator on its whole table."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import ann, chat_tree, decontamination, langid, mixing, order_minhash, pieces, quality, secret_scan, simhash, token_blocks
from meterline.llm.batches import prepare
from meterline.session import materialize
from meterline.sources.tables import table_path


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One of the text tables, with batches to Python bounded."""
    return prepare(spark).read.parquet(table_path(tables_dir, name))


def fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id in decimal digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again.

    Returns per document the number of ids and digests of the ids and of the
    decoded text, to compare encoders and to spot texts that do not come back.
    """
    decoded = pieces.round_trip(read_texts(spark, tables_dir))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as packed token files and read every document back from them.

    Returns where each document starts in the id sequence, its length with the
    end id, and the CRC-32 of its ids as 32-bit little-endian integers.
    """
    files = token_blocks.write(read_texts(spark, tables_dir))
    return token_blocks.read(files, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose four-word SimHash fingerprints differ in four bits or fewer.

    One row per document with its fingerprint in hexadecimal and the smallest
    document id of its group.
    """
    found = simhash.near_duplicates(read_texts(spark, tables_dir), words=4, max_bits=4)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document.

    One row per document with the number of assignments, access keys and
    hexadecimal strings, a digest of these spans, and all spans, including
    random strings, as ``kind:start:end`` by position.
    """
    found = secret_scan.find(read_texts(spark, tables_dir))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def edit_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited form, whose last third comes from the next document.

    Shows per document how near the fingerprint stays to the edited text's and
    to the next document's, which tells edits from unrelated texts.
    """
    found = order_minhash.edit_report(read_texts(spark, tables_dir))
    digits = {name: F.lower(F.hex(name)).alias(name) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return found.select(*[digits.get(name, F.col(name)) for name in found.columns])


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with profiles learned on three of four folds.

    ``held_out`` marks the fold that no profile has seen, for measuring accuracy.
    """
    docs = read_texts(spark, tables_dir)
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    profiles = langid.learn(docs.where(~held_out))
    return langid.predict(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).drop("text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a classifier fitted on four of five folds of the labels.

    ``held_out`` marks the fold whose labels were not used. ``predicted`` is 1
    from a score of 0.3, which leaves doubtful documents in.
    """
    rows = materialize(quality.described(read_texts(spark, tables_dir)), "quality_statistics")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    labels = read_texts(spark, tables_dir, "labels").where(F.col("quality").isin(0, 1))
    examples = rows.where(~held_out).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return quality.score(rows, quality.fit(examples)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that small sources weigh more, repeating none over half again as often as another.

    One row per use of a document: its source, the pass over the source, and
    its place in the mixture from 0 to 1.
    """
    return mixing.mix(read_texts(spark, tables_dir), max_passes=1.5).select("doc_id", "source", "mix_pass", "mix_place")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format all conversations as token trees and report what reads back from the tokens."""
    return read_back_report(read_texts(spark, tables_dir, "conversations"))


def read_back_report(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` as token trees and read each one back from the tokens.

    One row per conversation with digests of its turns and of the text under
    the loss mask, to compare with the turns that went in.
    """
    stored = conversations.select("conv_id", "turn", "role", "text")
    back = chat_tree.read_back(*chat_tree.format_trees(stored))
    turn = F.struct("n", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("whole"), "learned", F.length("formatted").alias("size"))
    whole = back.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    learned = F.array_join("turns.learned", "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns.whole", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("turns.size", F.lit(0).cast("long"), lambda total, n: total + n).alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings by cosine of every fiftieth one, searched among all."""
    vectors = read_texts(spark, tables_dir, "embeddings")
    return ann.search(ann.index(vectors, k=5), vectors.where(F.col("vec_id") % 50 == 0), k=5)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of ten benchmark words in every document.

    One row per document: how many of its words such runs cover, how many
    benchmark items they come from, and a digest of those items' ids.
    """
    found = decontamination.report(read_texts(spark, tables_dir), read_texts(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
