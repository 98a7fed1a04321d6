"""Packing token sequences by minimum bin slack.

For each sequence the longest piece left is placed first.  A subset-sum search
over the lengths still available, held as a bit set of reachable totals, then
finds the combination that leaves the least slack, and those pieces are
removed.  The pieces are dealt into groups of bounded size that are packed in
parallel; each group can waste at most about one sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorcast.llm.tokens import WordTokenizer
from donorcast.sources.storage import checkpoint_root

_TOKENIZERS: dict[int, WordTokenizer] = {}  # one per Python worker


def fullest(lengths: list[int], counts: list[int], room: int) -> list[int]:
    """Lengths whose sum comes closest to ``room`` without passing it.

    ``lengths`` are distinct and descending; ``counts`` says how many there are.
    """
    everything, goal = (2 << room) - 1, 1 << room
    reachable, steps = 1, []
    for length, count in zip(lengths, counts):
        for _ in range(min(count, room // length)):
            more = (reachable | reachable << length) & everything
            if more == reachable:
                break
            steps.append((length, reachable))
            reachable = more
        if reachable & goal:
            break
    left, chosen = reachable.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece; no piece may exceed the capacity."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: dict[int, list[int]] = {}
    for k in np.argsort(-lengths, kind="stable"):
        waiting.setdefault(int(lengths[k]), []).append(int(k))
    number = 0
    while waiting:
        longest = next(iter(waiting))
        bin_lengths = [longest]
        room = capacity - longest
        if room:
            left = {n: len(rows) - (n == longest) for n, rows in waiting.items() if n <= room}
            bin_lengths += fullest(list(left), list(left.values()), room)
        at = 0
        for n in bin_lengths:
            k = waiting[n].pop()
            if not waiting[n]:
                del waiting[n]
            sequence[k], offset[k] = number, at
            at += n
        number += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Tokenise ``(doc_id, text)``, end each document with ``end_id`` and cut the ones over ``capacity``.

    Returns per piece: doc_id, piece, start, length, ids_crc32 and, if asked
    for, the ids.  A null or empty text is one piece that holds ``end_id`` only.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType())]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    )
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key, end, step = zlib.crc32(tokenizer_json.encode()), np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _TOKENIZERS:
            _TOKENIZERS[key] = WordTokenizer(shared.value)
        tokenizer = _TOKENIZERS[key]
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                for n, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append(row)
                    pieces.append((n, at // 4, len(part) // 4, zlib.crc32(part), *([np.frombuffer(part, "<i4")] * with_ids)))
            columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns += [pa.array([p[k] for p in pieces], kinds[k]) for k in range(4 + with_ids)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packed_sequences(pieces: DataFrame, capacity: int = 4096, pieces_per_group: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces are stored once, because they are counted before they are dealt
    into groups.  Token ids stay out of the groups, which are packed in memory,
    and are joined to the result.  An empty table gives an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    if "ids" in pieces.columns:
        stored = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        placed = packed_sequences(stored.drop("ids"), capacity, pieces_per_group)
        return placed.join(stored.select("_row", "ids"), "_row").select(*pieces.columns, "sequence_id", "offset")
    pieces = pieces.checkpoint()
    groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInPandas(fill, schema)
