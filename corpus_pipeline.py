"""From raw documents to mixed and encoded training data.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before kept. Its result is written as Parquet and read again, so a lost
executor costs at most one stage. Stages keep the columns of ``docs``, whatever
they are; only the last returns its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import langid, mixing, pieces, secret_scan, simhash
from meterline.llm.batches import prepare
from meterline.session import materialize
from meterline.sources.tables import table_path


def _row(docs: DataFrame) -> Column:
    """All columns as one, so that no column of ours can clash with them."""
    return F.struct(*[F.col(c) for c in docs.columns]).alias("row")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language, such as null texts and texts without a letter.

    Profiles are learned from the documents that name their language; the
    others get the predicted one. If none does, nothing is predicted and only
    texts without a letter go.
    """
    profiles = langid.learn(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(_row(docs), langid.language(spark, profiles)(F.col("text"))["lang_pred"].alias("found"))
    found = found.where(F.col("found") != langid.UNKNOWN)
    return found.select(*[F.coalesce("row.lang", "found").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so repeated ids and null ids do no
    harm; of rows that are equal in both one stays. The list of those to keep is
    all that is joined to the texts.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), words=4, max_bits=4)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").count()
    kept = materialize(kept.select(F.col("doc_id.doc_id").alias("id"), "doc_id.text", "count"), "corpus_kept")
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("kept.text"))
    rows = docs.select(_row(docs), F.xxhash64("text").alias("hash")).join(kept.alias("kept"), same)
    repeated = rows.where("count > 1").select("row", "id", "hash").dropDuplicates(["id", "hash"])
    return rows.where("count = 1").select("row.*").unionByName(repeated.select("row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to half of them, and put all in the mixture's order.

    Every document is used at least once.
    """
    mixed = mixing.mix(docs.select(_row(docs), "doc_id", "text", "source"), max_passes=1.5).select("row", "mix_place")
    return mixed.repartitionByRange("mix_place").sortWithinPartitions("mix_place").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and its text as they decode: ``doc_id``, ``ids``, ``text``."""
    return pieces.round_trip(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = prepare(spark).read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
