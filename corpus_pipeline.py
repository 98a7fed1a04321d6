"""From raw documents to packed training sequences.

Five stages, each a function of ``(spark, docs, sf_dir)``: documents in no known
language go, one document of each group of near duplicates stays, personal data
is masked, sources are mixed to tempered weights, and the rest is tokenised and
packed.  Every stage but the last returns the columns of ``documents``.  ``run``
writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorcast.llm import language, minhash, mixing, packing, pii
from donorcast.sources.storage import workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_KNOWN = 0.2  # share of a text's n-grams that its language must explain


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents hold.

    Texts without letters, null texts and texts that no language explains go.
    Without any labelled document, nothing can be judged and all texts with letters stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.select(COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    return docs.select(COLUMNS).where(language.predicted_language(spark, model, F.col("text"))["score"] >= LEAST_KNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose sets of five-word shingles are 80 % alike.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    first = minhash.near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id")
    kept = docs.select(COLUMNS).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.select(COLUMNS).where("doc_id IS NULL"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters anew."""
    found = pii.find_spans(docs.select(COLUMNS), pii.train(docs))
    masked = found.withColumn("text", pii.redact(F.col("text"), [*pii.PATTERNS, "secret"]))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that their weights follow the tempered shares.

    Every document is used at least once, and no source more than twice as
    often as another.  Rows without a doc_id are used once.
    """
    uses = mixing.mixture(docs, mixing.word_count(F.col("text")), max_repeats=2.0).groupBy("doc_id").agg(F.count(F.lit(1)).alias("_uses"))
    dealt = docs.select(COLUMNS).join(uses.where("doc_id IS NOT NULL"), "doc_id", "left")
    return dealt.withColumn("_use", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_uses").cast("int"), F.lit(1))))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 4096 tokens; each row holds the ids of one piece and its place."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.packed_sequences(packing.token_pieces(docs, f.read(), with_ids=True))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    base = f"{workspace(spark, 'corpus', sf_dir)}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
