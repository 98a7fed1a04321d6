"""Toxicity scores from compression lengths.

Two Zstandard dictionaries of equal size are made from labelled documents.  The
ordinary one holds text of ordinary documents.  In the toxic one, part of that
text gives way to passages of toxic documents, chosen for the fragments in them
that recur in toxic text beyond chance.  Overlapping windows of several words
are compressed with both; a window that the toxic dictionary shortens more
resembles toxic text.  Thresholds on the bytes saved are calibrated on labelled
documents that neither dictionary has seen, and turn the counts of windows
above them into a probability.

Words are compared in lower case and without ASCII punctuation.  Dictionaries
and calibration are fitted on a bounded sample; scoring covers every word of
every text.
"""

from __future__ import annotations

import heapq
import math
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, STEP = 16, 8  # words in a window, and from one window to the next
THRESHOLDS = np.array([1, 2, 3, 4, 5, 6, 8, 12])  # bytes saved, from which windows are counted
FRAGMENTS = (5, 8)  # bytes of the fragments that tell toxic text from ordinary text
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BATCH = 4096


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=18, search_log=5, min_match=4,
        target_length=64, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0,
    )
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=shared, write_content_size=False)


def _fragments(text: bytes) -> list[np.ndarray]:
    """For each width, a hash of every run of that many bytes, word borders included."""
    data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint64)
    found = []
    for width in FRAGMENTS:
        rows = max(0, len(data) - width + 1)
        mixed = np.full(rows, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ data[k : k + rows]) * _MIX
            mixed ^= mixed >> np.uint64(29)
        found.append(mixed)
    return found


def _document_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
    """Each fragment, the number of texts that hold it, and the sum of these numbers."""
    parts = [np.unique(np.concatenate(_fragments(t))) for t in texts] or [np.zeros(0, np.uint64)]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    return values, counts, sum(map(len, parts))


def telling_fragments(toxic: list[bytes], ordinary: list[bytes]) -> dict[int, float]:
    """The evidence of fragments at least twice as frequent in toxic texts, beyond what chance gives among all of them."""
    here, seen, total = _document_counts(toxic)
    there, known, others = _document_counts(ordinary)
    if not total or not others:
        return {}
    at = np.minimum(np.searchsorted(there, here), len(there) - 1)
    expected = (np.where(there[at] == here, known[at], 0) + 0.5) * total / others
    evidence = seen * np.log(seen / expected) - (seen - expected)  # a log likelihood ratio
    kept = (seen > 2 * expected) & (evidence > math.log(len(here)) + 2)
    return dict(zip(here[kept].tolist(), evidence[kept].tolist()))


def toxic_passages(toxic: list[bytes], evidence: dict[int, float], size: int) -> bytes:
    """Words of toxic texts with the most evidence per byte, the strongest last (nearest to what is compressed).

    Evidence already in the dictionary counts half each time, so that a telling
    fragment appears in several of its surroundings.
    """
    words = sorted({word for text in toxic for word in text.split()})
    ends = np.cumsum([len(word) + 1 for word in words])  # of each word in the text of all of them, with the border before it
    inside: dict[bytes, list[int]] = {}
    for width, found in zip(FRAGMENTS, _fragments(b" ".join(words))):
        for at in np.flatnonzero(np.isin(found, np.array(list(evidence), np.uint64))):
            word = int(np.searchsorted(ends, at, side="right"))
            if at + width <= ends[word] + 1:
                inside.setdefault(words[word], []).append(int(found[at]))
    left = dict(evidence)
    worth = lambda word: sum(left[x] for x in inside[word]) / (len(word) + 1)
    queue = [(-worth(word), word) for word in inside]
    heapq.heapify(queue)
    chosen, used = [], 0
    while queue and used < size:
        before, word = heapq.heappop(queue)
        now = -worth(word)
        if queue and now > queue[0][0]:
            if now < 0:
                heapq.heappush(queue, (now, word))
            continue
        if now >= 0:
            break
        chosen.append(word)
        used += len(word) + 1
        for x in inside[word]:
            left[x] = left[x] / 2 if left[x] > 1 else 0.0
    return b" " + b" ".join(reversed(chosen)) + b" " if chosen else b""


def different_texts(texts: list[bytes]) -> list[bytes]:
    """Leave out texts of which half the runs of four words came before, so that copies are no evidence."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = text.split()
        runs = {hash(tuple(words[k : k + 4])) for k in range(max(1, len(words) - 3))}
        if 2 * len(runs & seen) <= len(runs):
            kept.append(text)
        seen |= runs
    return kept


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 * len(THRESHOLDS) + 2))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def savings(self, text: str | None) -> np.ndarray:
        """For each window, the bytes by which the toxic dictionary compresses it better."""
        if not hasattr(self, "_compressors"):
            self._compressors = _compressor(self.ordinary), _compressor(self.toxic)
        words = words_of(text)
        saved = []
        starts = range(0, max(1, len(words) - WINDOW + STEP), STEP)
        for at in range(0, len(starts), _BATCH):
            windows = [b" " + b" ".join(words[k : k + WINDOW]) + b" " for k in starts[at : at + _BATCH]]
            plain, toxic = ([len(x) for x in c.multi_compress_to_buffer(windows)] for c in self._compressors)
            saved.append(np.subtract(plain, toxic))
        return np.concatenate(saved)

    def features(self, text: str | None) -> np.ndarray:
        saved = self.savings(text)
        counts = len(saved) - np.searchsorted(np.sort(saved), THRESHOLDS)
        return np.concatenate([[1.0], np.log1p(counts), counts / math.sqrt(len(saved) + 1), [math.log1p(len(saved))]])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, passes: int = 40) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(texts: list[str], labels: list[int], dictionary_bytes: int = 131072, passage_bytes: int = 8192) -> ToxicityModel:
    """Dictionaries from three quarters of the texts, calibration on the rest."""
    held = [k % 4 == 3 for k in range(len(texts))]
    clean = [b" ".join(words_of(t)) for t in texts]
    toxic = different_texts([t for t, y, h in zip(clean, labels, held) if y == 1 and not h])
    plain = different_texts([t for t, y, h in zip(clean, labels, held) if y == 0 and not h])
    share = max(200, dictionary_bytes // max(1, len(plain)))  # of each ordinary text, so that all have a part
    ordinary = b" ".join(t[:share] for t in plain)[:dictionary_bytes].ljust(64)
    passages = toxic_passages(toxic, telling_fragments(toxic, plain), passage_bytes)
    model = ToxicityModel(ordinary, ordinary[len(passages) :] + passages)
    rows = [(model.features(t), y) for t, y, h in zip(texts, labels, held) if h]
    if {y for _, y in rows} == {0, 1}:
        model.weights = fit_logistic(np.array([x for x, _ in rows]), np.array([y for _, y in rows]))
    else:  # nothing to calibrate on: the share of toxic labels
        share_toxic = (sum(labels) + 0.5) / (len(labels) + 1)
        model.weights[0] = math.log(share_toxic / (1 - share_toxic))
    return model


def train(docs: DataFrame, labels: DataFrame, documents_per_label: int = 3000, longest: int = 65536) -> ToxicityModel:
    """Fit on the texts of up to ``documents_per_label`` labels ``(doc_id, toxic)`` of each value.

    The labels are chosen by a hash before they meet the documents, so that few
    texts move; texts of more than ``longest`` bytes are not learnt from, so
    that the sample's size is bounded.  The probabilities hold for the shares of
    all these labels, not of the chosen ones.  Null texts count as empty; labels
    other than 0 and 1 and those without a document are ignored, and a repeated
    label counts as often as it occurs.
    """
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    counts = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    stands_for = [max(1.0, counts.get(value, 0) / documents_per_label) for value in (0, 1)]  # labels for each chosen one
    some = [
        usable.select("doc_id", "toxic").where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_per_label)
        for value in (0, 1)
    ]
    chosen = F.broadcast(some[0].unionByName(some[1]))  # two numbers for each of at most twice that many rows
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= longest).join(chosen, "doc_id")
    pairs = sorted((zlib.crc32(r.text.encode("utf-8", "replace")), r.text, int(r.toxic)) for r in rows.collect())
    model = fit([t for _, t, _ in pairs], [y for _, _, y in pairs])
    model.weights[0] += math.log(stands_for[1] / stands_for[0])
    return model


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A column with the probability that a text is toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)
