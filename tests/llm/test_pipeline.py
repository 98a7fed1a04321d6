"""The pipeline's stages on a few made-up documents with odd rows among them."""

import zlib

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"
WORDS = "the cat and dog were walking home from school when rain began to fall over green hills".split()


def story(k: int) -> str:
    return " ".join(WORDS[(k * 7 + i * (k % 5 + 1) + i * i * k) % len(WORDS)] + ("s" * (i * k % 3)) for i in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(k, story(k), "en", f"s{k % 3}" if k % 4 else "s0", 1, 0) for k in range(40)]
    rows += [(100, story(3) + " end", "en", "s1", 1, 0), (101, story(4), None, None, None, None), (5, story(5), "en", "s1", 1, 0)]
    rows += [(102, None, "en", "s1", 1, 0), (103, "", "en", "s1", 0, 0), (104, "123 456 !!", "en", "s1", 1, 0), (None, story(50), "en", "s1", 1, 0)]
    rows += [(105, story(60) + " write to ann@example.org now", "en", "s2", 1, 0)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/empty/documents.parquet")
    return str(path)


def test_stages(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == pipeline.COLUMNS
        ids.append(sorted((r.doc_id is None, r.doc_id) for r in docs.select("doc_id").collect()))
        if name == "personal_data":
            text, n_chars = docs.where("doc_id = 105").select("text", "n_chars").first()
            assert text.endswith(" write to [EMAIL] now") and n_chars == len(text)
    kept = [(False, k) for k in [*range(40), 105]] + [(True, None)]
    assert [i for i in ids[0] if i[1] in (102, 103, 104)] == []
    assert ids[1] == kept and ids[2] == kept
    assert sorted(set(ids[3])) == kept and sorted(set(ids[4])) == kept
    assert len(ids[3]) == len(ids[4])
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in docs.collect())


def test_no_documents(spark, folder):
    assert pipeline.run(spark, f"{folder}/empty").count() == 0
