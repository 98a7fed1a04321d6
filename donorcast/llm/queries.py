"""The corpus operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorcast.llm import (
    contentsort, infilling, language, minhash, mixing, packing, pii, sharding, sketches, toxicity, vectors, warc, whitening,
)
from donorcast.sources.storage import workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """A fixed quarter of the documents, kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), language.predicted_language(spark, model, F.col("text")).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learnt from labelled documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document as pieces of at most 4096 tokens, packed into as few sequences as possible."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        pieces = packing.token_pieces(_table(spark, folder, "documents"), f.read())
    return packing.packed_sequences(pieces)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as a stream with tempered source weights; no source is read more than twice as often as another."""
    docs = _table(spark, folder, "documents")
    return mixing.mixture(docs, mixing.word_count(F.col("text")), max_repeats=2.0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives, normalised to one gzip member per record and read back by the index."""
    base = f"{workspace(spark, 'warc', folder)}/{uuid.uuid4().hex}"
    warc.write_archives(warc.page_records(_table(spark, folder, "pages")), f"{base}/streams")
    warc.normalise(spark, f"{base}/streams", f"{base}/normalised")
    return warc.read_records(spark, f"{base}/normalised").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 8 shards of equal row counts, ordered along language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.hilbert_shards(docs, ["lang", "source", "size"], ["doc_id", "text_crc32", "size"], 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, with their likeness."""
    return sketches.fingerprints_with_edits(_table(spark, folder, "documents"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 % or more."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of personal data in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_spans(docs, pii.train(docs))
    base = list(pii.PATTERNS)
    written = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    sure = F.concat(*map(written, base))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(F.array_join(sure, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(sure, written("secret")), ",").alias("spans"),
        sum((F.size(kind) for kind in [*base, "secret"]), F.lit(0)).cast("long").alias("n_spans"),
    )


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut in three for learning to fill gaps, with digests of the result and of the text rebuilt from it."""
    made = infilling.infilling_examples(_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    rebuilt = infilling.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(rebuilt).alias("restored_sha256"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts but for the case of A to Z; the latest of each group stays."""
    return contentsort.exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, rounded down to 64ths, with its distance from the mean."""
    raw = whitening.finite_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    rows, model, error = whitening.whitened_vectors(raw.select("vec_id", steps.alias("x")), vector="x")
    n, sums, explained = (model.rows, model.sums, model.explained.tolist()) if model else (0, [], [])
    far = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<bigint>"), lambda x, s: (x * n - s) * (x * n - s))
    return rows.select("vec_id", F.aggregate(far, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", F.col("col").alias("whitened"),
        F.array(*map(F.lit, explained)).cast("array<double>")[F.col("pos")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
