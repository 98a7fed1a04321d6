"""Fill-in-the-middle examples: a text cut in three and put in another order.

A model learns to fill gaps from texts whose middle part comes last, behind
marks for prefix, suffix and middle.  Where to cut and which order to take
follow from a hash of the document's key, so results never depend on the order
or partitioning of the input.

The texts of a batch are rearranged with Arrow's compute functions: split into
lists of characters, flattened together with the number of their text, given
their place, sorted by role, gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SLICE = 4 << 20  # bytes of text rearranged at a time; a longer text is taken alone


def _characters(texts: pa.Array) -> pa.ListArray:
    """Each text as the list of its characters, on the same bytes."""
    data = pc.cast(texts, pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    content = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    begins = np.flatnonzero((content & 0xC0) != 0x80)  # all bytes but those that continue a character
    ends = np.append(begins, len(content))
    flat = pa.StringArray.from_buffers(len(begins), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets - offsets[0]), pa.int32()), flat)


def _pieces(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """The parts of each text before ``first``, from there to ``second``, and after it, in characters."""
    lists = _characters(texts)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    place = np.arange(len(flat)) - lists.offsets.to_numpy()[parent]
    role = (place >= first[parent]).astype(np.int8) + (place >= second[parent])
    pieces = []
    for part in range(3):
        mine = role == part
        bounds = np.concatenate([[0], np.cumsum(np.bincount(parent[mine], minlength=len(texts)))])
        rebuilt = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat.filter(pa.array(mine)))
        pieces.append(pc.binary_join(rebuilt, ""))
    return pieces


def _rearranged(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch ``(..., text, form, first, second)`` in the order that their form names."""
    text, form, first, second = (batch.column(k) for k in range(batch.num_columns - 4, batch.num_columns))
    prefix, middle, suffix = _pieces(text, first.to_numpy(), second.to_numpy())
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    return pc.if_else(pc.equal(form, "psm"), psm, pc.if_else(pc.equal(form, "spm"), spm, text))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``_SLICE`` bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 4)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + _SLICE, side="right")))
        yield batch.slice(at, end - at)
        at = end


def infilling_examples(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange documents ``(doc_id, text)`` for learning to fill gaps.

    Both cuts fall anywhere in the text with equal chance.  ``plain_percent`` %
    of the texts, empty ones, and those that hold one of the marks stay as they
    are (form ``plain``); of the rest, ``spm_percent`` % have the suffix first
    (``spm``), the others the prefix (``psm``).

    Returns doc_id, n (characters), form, prefix_chars, middle_chars (null if
    plain) and output.  A null text counts as empty.  Rows that repeat a doc_id
    are cut by the same draw; a null doc_id is drawn like the text ``null``.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    number = lambda k: F.conv(F.substring("_draws", 8 * k + 1, 8), 16, 10).cast("long")
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    a, b = (number(k) % (F.col("n") + 1) for k in (0, 1))
    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draws.alias("_draws")).withColumn("n", F.length("text").cast("long"))
    form = F.when((F.col("n") == 0) | marked | (number(2) % 100 >= 100 - plain_percent), "plain").when(number(3) % 100 < spm_percent, "spm").otherwise("psm")
    cut = cut.select("doc_id", "n", "text", form.alias("form"), F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                names = ["doc_id", "n", "form", "first", "second"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), _rearranged(part)], names=[*names, "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    done = cut.mapInArrow(rearrange, f"doc_id {kind}, n bigint, form string, first bigint, second bigint, output string")
    cut_only = lambda value: F.when(F.col("form") != "plain", value)
    return done.select(
        "doc_id", "n", "form", cut_only(F.col("first")).alias("prefix_chars"), cut_only(F.col("second") - F.col("first")).alias("middle_chars"), "output"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``infilling_examples`` made an output from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # nothing before the first mark, then three parts
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
