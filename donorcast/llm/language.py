"""Language identification with n-gram filters that answer for all languages at once.

The filter is a Bloom filter whose slots hold a bit mask of languages instead
of single bits.  Looking up an n-gram reads a few slots and combines them with
AND, which yields every language that (probably) contains the n-gram.  A text
is scored by counting, per language, how many of its n-grams the language
contains; the counts are corrected for the filter's false positives.

The filter is fitted on a bounded number of labelled documents per language;
prediction covers every byte of every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM = 4  # bytes, so an n-gram is one 32-bit number
_SLICE = 1 << 20  # bytes of a text handled at once
_ASCII_LETTER = re.compile("[A-Za-z]")
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

# ASCII letters in lower case; other ASCII bytes become spaces; the rest stays.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


@dataclass
class LanguageFilter:
    """Slots of language masks, with each language's false-positive rate.

    A mask holds 64 languages; each further 64 have a row of slots of their own.
    """

    languages: list[str]
    slots: np.ndarray  # uint64, a row for each 64 languages, a power of two wide
    false_positives: np.ndarray

    def contained_in(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the masks of the languages that contain it, one row for each 64 languages."""
        shift = np.uint32(33 - self.slots.shape[1].bit_length())
        masks = self.slots[:, (grams * _MULTIPLIERS[0]) >> shift]
        for m in _MULTIPLIERS[1:]:
            masks &= self.slots[:, (grams * m) >> shift]
        return masks

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and the share of n-grams that it explains."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for grams in text_grams(text):
            masks = self.contained_in(grams)
            total += len(grams)
            for k in range(len(hits)):
                hits[k] += np.count_nonzero(masks[k // 64] & np.uint64(1 << k % 64))
        shares = (hits / max(total, 1) - self.false_positives) / (1 - self.false_positives)
        best = int(np.argmax(shares))
        return self.languages[best], float(min(max(shares[best], 0.0), 1.0))


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def text_grams(text: str):
    """The n-grams of a text between spaces, in slices of bounded size."""
    data = b" " + text.encode("utf-8", "replace") + b" " * GRAM
    for at in range(0, len(data) - GRAM + 1, _SLICE):
        folded = _FOLD[np.frombuffer(data[at : at + _SLICE + GRAM - 1], np.uint8)]
        yield np.ndarray(len(folded) - GRAM + 1, "<u4", folded, strides=(1,)).copy()


def fit_filter(samples: dict[str, list[str]], grams_per_language: int = 8000, slot_bits: int = 18) -> LanguageFilter:
    """Insert each language's ``grams_per_language`` most frequent n-grams."""
    languages = sorted(samples)
    slots = np.zeros((-(-len(languages) // 64), 1 << slot_bits), np.uint64)
    shift = np.uint32(32 - slot_bits)
    for k, language in enumerate(languages):
        grams = np.concatenate([np.zeros(0, np.uint32)] + [g for text in samples[language] for g in text_grams(text)])
        values, counts = np.unique(grams, return_counts=True)
        values = values[np.lexsort((values, -counts))][:grams_per_language]
        for m in _MULTIPLIERS:
            slots[k // 64, (values * m) >> shift] |= np.uint64(1 << k % 64)
    filled = np.array([np.count_nonzero(slots[k // 64] & np.uint64(1 << k % 64)) for k in range(len(languages))]) / (1 << slot_bits)
    return LanguageFilter(languages, slots, filled ** len(_MULTIPLIERS))


def train(labelled: DataFrame, text: str = "text", language: str = "lang", documents_per_language: int = 1000) -> LanguageFilter:
    """Fit on up to ``documents_per_language`` different texts of each language.

    The sample is chosen by a hash of the text, so it is the same in every
    run.  Rows without text or language are ignored; without any labelled
    row the filter is empty and every prediction is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = {r.lang: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return fit_filter({})
    # Twice the wanted share by hash, then the exact number: few texts move.
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 2.0 * documents_per_language / n)))
    place = F.pmod("hash", F.lit(1_000_003)) / 1_000_003
    order = Window.partitionBy("lang").orderBy("hash")
    rows = rows.where(place < shares[F.col("lang")]).dropDuplicates(["lang", "hash"])
    rows = rows.withColumn("at", F.row_number().over(order)).where(F.col("at") <= documents_per_language)
    samples: dict[str, list[str]] = {}
    for row in rows.select("lang", "text").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text)
    return fit_filter(samples)


def predicted_language(spark: SparkSession, model: LanguageFilter, text: Column) -> Column:
    """A struct column ``(lang, score)``; text without letters, or null, is ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
