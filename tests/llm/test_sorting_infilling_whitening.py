"""Exact duplicates, infilling examples and whitened embeddings against plain Python, odd rows included.

All texts and vectors are made up for these tests.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorcast.llm import contentsort, infilling, queries, whitening

TEXTS = ["Same text", "sAME TEXT", "same text ", "", None, "É", "é", "<P> marked", "日本語 <S", "a\x00b", "x" * 1_500_000, "tie", "tie", "tie<", "\U0001f600 ok"]


def _documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({c: F.lit("other") for c in ("text_sha256", "range", "edge", "n", "form", "first", "keep_id", "_size")})


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("ranges", ["1", "7"])
def test_exact_duplicates(spark, keep, ranges):
    rows = [(k * 7 % 50, t) for k, t in enumerate(TEXTS)] + [(100 + k, "often " * 3) for k in range(300)] + [(None, "tie"), (None, "alone")]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = contentsort.exact_duplicates(_documents(spark, rows), keep).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256(_lower(text).encode()).hexdigest()].append(doc_id)
    best = min if keep == "smallest" else max
    wanted = sorted((str(i), str(best((x for x in g if x is not None), default=None)), len(g), h) for h, g in groups.items() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == wanted
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_one_of_equal_rows_stays(spark):
    rows = contentsort.exact_duplicates(_documents(spark, [(1, "a"), (1, "a"), (2, "A")])).collect()
    assert sorted(r.kept for r in rows) == [False, False, True]
    assert contentsort.exact_duplicates(_documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_infilling(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS * 4)] + [(None, "no id"), (3, "second row of this id")]
    made = infilling.infilling_examples(_documents(spark, rows))
    found = made.withColumn("back", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    texts = defaultdict(set)
    for doc_id, text in rows:
        texts[doc_id].add(text or "")
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert r.back in texts[r.doc_id] and r.n == len(r.back)
        if r.form == "plain":
            assert r.output == r.back and r.prefix_chars is None and r.middle_chars is None
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = f"<P>{r.back[:a]}", f"<M>{r.back[a:b]}", f"<S>{r.back[b:]}"
        assert r.output == (prefix + suffix + middle if r.form == "psm" else suffix + prefix + middle)
    assert infilling.infilling_examples(_documents(spark, rows).limit(0)).count() == 0


def _whitened(spark, vectors):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>").withColumn("_index", F.lit("other"))
    found, model, error = whitening.whitened_vectors(rows, components=3)
    return {r.vec_id: r.whitened for r in found.collect()}, model, error


def test_whitening(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5)) + 50
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    vectors = [*base.tolist(), *odd, *[base[0].tolist()] * 200]  # two fifths of the rows are equal
    found, model, error = _whitened(spark, vectors)
    assert set(found) == set(range(300)) | set(range(306, 506)) and model.rows == 300
    values, axes = np.linalg.eigh(np.cov(base.T, bias=True))
    wanted = (base - base.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([found[k] for k in range(300)])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8) and found[0] == found[306]
    assert error < 1e-8 and np.allclose(model.explained, values[::-1][:3] / values.sum())


def test_whitening_without_variance(spark):
    assert _whitened(spark, [[1.0, 2.0]] * 3)[0] == {} == _whitened(spark, [None])[0]
    flat, model, _ = _whitened(spark, [[float(k), 2.0 * k, 7.0] for k in range(9)])
    assert len(flat) == 9 and len(model.variances) == 1  # two of three axes are constant


def test_queries_on_odd_tables(spark, odd_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.infilling_documents(spark, odd_dir).collect()
    assert rows and all(r.restored_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest() or r.doc_id is None for r in rows)
    latest = defaultdict(lambda: -1)
    for doc_id, text in docs.items():
        latest[_lower(text)] = max(latest[_lower(text)], -1 if doc_id is None else doc_id)
    assert all(r.keep_id == latest[_lower(docs[r.doc_id])] for r in queries.equal_documents(spark, odd_dir).collect() if r.doc_id is not None)
    white = queries.whitened_embeddings(spark, odd_dir)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.agg(F.max("identity_error")).first()[0] < 1e-4 and white.agg(F.max("component")).first()[0] == 16
