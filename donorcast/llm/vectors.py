"""Near-duplicate embeddings through a pivot-permutation index.

Some vectors serve as pivots.  Every vector is described by its nearest pivots
in order, and each pivot keeps an inverted list of the vectors near it.  Vectors
that share enough pivots are candidates, and their cosine is then computed in
double precision.  Lists are compared in blocks, and every pair only in the
list of the first pivot that both share.  Equal vectors are one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from donorcast.llm.groups import block_pairs, connected_components, joining_links
from donorcast.sources.storage import checkpoint_root


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector at length 1, or None if it is null, zero or has a null or non-finite component."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(vector).all() or largest == 0:
        return None
    vector /= largest  # so that no square over- or underflows
    return vector / np.linalg.norm(vector)


def pivot_groups(pivots: np.ndarray) -> list[np.ndarray]:
    """Numbers of the pivots nearest to each of the first few, about as many groups as pivots in a group."""
    home = np.argmax(pivots @ pivots[: math.isqrt(len(pivots))].T, axis=1)
    return [np.flatnonzero(home == k) for k in range(home.max() + 1)]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, groups: list[np.ndarray], keep: int, visits: int = 32) -> np.ndarray:
    """For each vector, its nearest pivots in order, sought in the ``visits`` groups nearest to it."""
    keep = min(keep, len(pivots))
    visited = np.argsort(-(vectors @ pivots[: len(groups)].T), axis=1, kind="stable")[:, :visits]
    best = np.full((len(vectors), keep), -np.inf)
    names = np.zeros((len(vectors), keep), np.int64)
    for k, group in enumerate(groups):
        rows = np.flatnonzero((visited == k).any(axis=1))
        cosines = np.hstack([best[rows], vectors[rows] @ pivots[group].T])
        known = np.hstack([names[rows], np.broadcast_to(group, (len(rows), len(group)))])
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :keep]
        best[rows], names[rows] = np.take_along_axis(cosines, order, 1), np.take_along_axis(known, order, 1)
    return names


def spaced_pivots(sample: np.ndarray, cosine: float, block: int = 1024) -> np.ndarray:
    """The vectors of a sample without those that reach ``cosine`` with an earlier one kept.

    Otherwise a crowded region would hold so many pivots that its members rarely share any.
    """
    kept = sample[:0]
    for start in range(0, len(sample), block):
        part = sample[start : start + block]
        part = part[~(part @ kept.T >= cosine).any(axis=1)]
        near = part @ part.T >= cosine
        fresh: list[int] = []
        for k in range(len(part)):
            if not near[k, fresh].any():
                fresh.append(k)
        kept = np.concatenate([kept, part[fresh]])
    return kept


def near_vectors(rows: DataFrame, cosine: float = 0.9, prefix: int = 8, shared: int = 2, block_rows: int = 1024) -> DataFrame:
    """Link the vectors ``(vec_id, embedding)`` with a cosine of at least ``cosine``.

    Returns per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable) and kept (whether that is its
    own).  Null, zero and non-finite vectors, and vectors of different lengths,
    link with nothing.  ``prefix`` nearest pivots describe a vector and
    candidates share ``shared`` of them.  The pivots are a sample of about four
    times the square root of the number of vectors, without those closer to
    another than 1.4 times the distance of a link.  So lists grow as slowly as
    the pivots do, which every task holds (40,000 for 100 million vectors); the
    index holds every vector.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    normal = "vec_id " + rows.schema["vec_id"].dataType.simpleString() + ", same string, width int, vector binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [unit_vector(v) for v in batch.column(1).to_pylist()]
            data = [None if u is None else u.tobytes() for u in units]
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0), "same": pa.array([d and xxh3_128_hexdigest(d) for d in data], pa.string()),
                "width": pa.array([None if u is None else len(u) for u in units], pa.int32()), "vector": pa.array(data, pa.binary()),
            })

    units = rows.select("vec_id", "embedding").mapInArrow(read, normal).checkpoint()
    entries = units.where("same IS NOT NULL AND vec_id IS NOT NULL").groupBy("same").agg(
        F.min("vec_id").alias("entry"), F.count(F.lit(1)).alias("copies"), F.first("width").alias("width"), F.first("vector").alias("vector")
    ).checkpoint()
    n = entries.count()
    share = (4 * math.isqrt(n) + 1) / max(n, 1)
    drawn_below = f"{int(share * 16**8):08x}" if share < 1 else "g"  # "same" is a hash in hexadecimal digits
    sample = sorted(entries.where(F.col("same") < drawn_below).select("same", "width", "vector").collect())
    pivots: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
    for width in {r.width for r in sample}:
        drawn = np.stack([np.frombuffer(r.vector) for r in sample if r.width == width])
        spaced = spaced_pivots(drawn, 2 * cosine - 1)  # twice the squared distance of a link
        pivots[width] = spaced, pivot_groups(spaced)
    known = spark.sparkContext.broadcast(pivots)

    @F.pandas_udf("array<int>")
    def describe(vectors: pd.Series, widths: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vectors), index=vectors.index)  # widths without a pivot share one list
        for width, at in widths.groupby(widths).groups.items():
            if width in known.value:
                for start in range(0, len(at), 4096):
                    part = at[start : start + 4096]
                    nearest = nearest_pivots(np.stack([np.frombuffer(v) for v in vectors[part]]), *known.value[width], prefix)
                    out[part] = pd.Series(list(nearest), index=part)
        return out

    described = entries.withColumn("near", describe("vector", "width"))
    lists = described.select("entry", "copies", "width", "vector", F.col("near").alias("nearest"), F.explode("near").alias("pivot"))
    lists = lists.withColumn("list", F.concat_ws(":", "width", "pivot"))

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        keys, copies = part["entry"].to_numpy(), part["copies"].to_numpy()
        vectors = np.stack([np.frombuffer(v) for v in part["vector"]])
        names, nearest = np.unique(np.stack(part["nearest"].to_list()), return_inverse=True)
        nearest = nearest.reshape(len(part), -1)
        marks = np.zeros((len(part), len(names)), np.float32)
        np.put_along_axis(marks, nearest, 1, axis=1)
        pivot = np.searchsorted(names, int(key[0].split(":")[1]))
        linked = marks @ marks.T >= min(shared, nearest.shape[1])
        linked &= marks[:, :pivot] @ marks[:, :pivot].T == 0  # else an earlier list has the pair
        linked &= vectors @ vectors.T >= cosine
        own = part["_block"].to_numpy()
        if key[1] != key[2]:
            linked &= own[:, None] != own
        np.fill_diagonal(linked, False)
        a, b = joining_links(linked.copy(), keys)
        roots = dict(zip(a.tolist(), b.tolist()))
        some = linked.any(axis=1)
        return pd.DataFrame({"a": keys[some], "b": [roots.get(k, k) for k in keys[some].tolist()], "n": (linked @ copies)[some]})

    kind = rows.schema["vec_id"].dataType.simpleString()
    dealt = block_pairs(lists.select("list", "entry", "copies", "vector", "nearest"), "list", "entry", block_rows)
    links = dealt.groupBy("list", "_left", "_right").applyInPandas(compare, f"a {kind}, b {kind}, n bigint").checkpoint()
    counts = links.groupBy(F.col("a").alias("entry")).agg(F.sum("n").alias("others"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "entry")
    known_entries = entries.select("same", "entry", "copies").join(counts, "entry", "left").join(components, "entry", "left")
    found = units.select("vec_id", "same").join(known_entries, "same", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "entry", "vec_id"))
    n_links = F.when(F.col("vec_id").isNull() | F.col("entry").isNull(), 0).otherwise(F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    return found.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
