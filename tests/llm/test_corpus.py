"""Scores, mixing, packing, shards and fingerprints on made-up rows."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from donorcast.llm import language, mixing, packing, sharding, sketches, toxicity
from donorcast.llm.tokens import WordTokenizer

ODD = ["", " ", "don't STOP!!'s x'll", "a b c\x85d\x1ce  ́x", "ΑΣ ΑΣ. İx ﬁ", "<|endoftext|>a <b>", "日本語 text 12345", "é Ünï", "x" * 3000]


def test_tokens_equal_the_library(tokenizer_json):
    ours, theirs = WordTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for text in ODD:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids, text


def test_packing(spark, tokenizer_json):
    texts = [*ODD, None, "many words " * 700, *("w " * n for n in range(1, 90))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer_json, capacity=100, with_ids=True)
    rows = packing.packed_sequences(pieces, capacity=100, pieces_per_group=60).collect()
    theirs = Tokenizer.from_str(tokenizer_json)
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == theirs.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == [100 * r.piece for r in own]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 100
    assert packing.packed_sequences(pieces.limit(0)).count() == 0


def test_fullest_combination_is_optimal():
    draw = np.random.default_rng(3)
    for _ in range(200):
        lengths = sorted({int(x) for x in draw.integers(1, 40, 6)}, reverse=True)
        counts = [int(x) for x in draw.integers(1, 4, len(lengths))]
        room = int(draw.integers(1, 100))
        sums = {0}
        for n, c in zip(lengths, counts):
            sums = {s + k * n for s in sums for k in range(c + 1)}
        chosen = packing.fullest(lengths, counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= c for n, c in zip(lengths, counts))


def test_language(spark):
    words = {"en": "the house and that green river with many fish", "de": "das haus und der grüne fluss mit vielen fischen"}
    rows = [(f"{w} {w[k % 20:]}", lang) for lang, w in words.items() for k in range(30)] + [(None, "en"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("The green fish",), ("DER grüne Fluss",), ("12 !?",), (None,), ("",)], "text string")
    found = [r[0] for r in asked.select(language.predicted_language(spark, model, F.col("text"))).collect()]
    assert [r.lang for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found) and language.train(asked.selectExpr("text", "text lang").limit(0)).languages == []


def test_language_learns_different_texts(spark):
    copies = [("zebra", "en")] * 3000 + [("quokka", "en")] * 3000
    rows = copies + [(f"walrus{chr(97 + k)}", "en") for k in range(8)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), documents_per_language=10)
    assert all(model.predict(text) == ("en", 1.0) for text in {text for text, _ in rows})


def test_more_languages_than_a_mask_holds():
    """Seventy invented languages, each with words of its own."""
    draw = np.random.default_rng(2)
    words = {f"l{k:02d}": ["".join(chr(97 + c) for c in draw.integers(0, 26, 7)) for _ in range(30)] for k in range(70)}
    model = language.fit_filter({name: [" ".join(own)] for name, own in words.items()})
    assert all(model.predict(" ".join(own[:9]))[0] == name for name, own in words.items())


def test_toxicity_on_unseen_texts(spark):
    draw = np.random.default_rng(4)
    plain = [f"{a}{b}{c}" for a in ("ta", "ri", "mo") for b in ("len", "dor", "pi") for c in ("s", "na", "x")]
    text = lambda bad: " ".join([*draw.choice(plain, 60), *(["frumpbucket", "gnashwort"] * bad)])  # invented insults
    docs = [(k, text(k % 3 == 0), int(k % 3 == 0)) for k in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r[0]: r[1] for r in table.select("doc_id", toxicity.toxicity(spark, model, F.col("text"))).collect()}
    assert all((scores[k] > 0.5) == bool(y) for k, _, y in docs if k >= 300)
    assert 0 <= model.score(None) <= 1 and 0 <= toxicity.train(table.limit(0), table.limit(0)).score("a") <= 1


def test_toxicity_of_new_wording(spark):
    """Invented insults are learnt with some endings and met with others."""
    draw = np.random.default_rng(5)
    plain = [f"{a}{b}{c}" for a in ("ta", "ri", "mo", "du") for b in ("len", "dor", "pi") for c in ("s", "na", "x", "fel")]
    insult = lambda endings: f"{draw.choice(['frumpbucket', 'gnashwort'])}{draw.choice(endings)}"
    text = lambda bad, endings: " ".join(draw.permutation([*draw.choice(plain, 80), *(insult(endings) for _ in range(3 * bad))]))
    learnt = [(text(k % 3 == 0, ["ish", "ly", "ed"]), int(k % 3 == 0)) for k in range(400)]
    model = toxicity.fit([t for t, _ in learnt], [y for _, y in learnt])
    assert all((model.score(text(bad, ["ing", "ness", "os"])) > 0.5) == bool(bad) for bad in [0, 1] * 50)


def test_toxicity_keeps_the_shares_of_all_labels(spark):
    docs = [(k, f"word {k % 7}", int(k % 20 == 0)) for k in range(8000)]  # the texts say nothing about the label
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"), documents_per_label=200)
    assert sum(model.score(text) for _, text, _ in docs) == pytest.approx(400, rel=0.3)


def test_mixing(spark):
    rows = [(k, s, 10) for k, s in enumerate(["big"] * 800 + ["mid"] * 200 + ["small"] * 50 + [None] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    uses = mixing.mixture(docs, F.col("n").cast("long"), max_repeats=2.0, block_tokens=2000).toPandas()
    assert set(uses.doc_id) == set(range(1100))
    repeats = uses.groupby("source", dropna=False).size() / docs.toPandas().groupby("source", dropna=False).size()
    assert repeats["big"] == 1 and 1.9 < repeats["small"] <= 2
    assert not uses.duplicated(["doc_id", "epoch"]).any() and not uses.duplicated(["block", "slot"]).any()
    some = mixing.mixture(docs, F.col("n").cast("long"), entropy=1.2, budget=3000).toPandas()
    weights = some.groupby("source", dropna=False).weight.first()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.2, abs=1e-4)
    assert some.tokens.sum() == pytest.approx(3000, abs=50)
    assert mixing.mixture(docs.limit(0), F.col("n").cast("long")).count() == 0


def test_shards(spark):
    places = {sharding.hilbert_index((x, y, z), 2): (x, y, z) for x in range(4) for y in range(4) for z in range(4)}
    assert all(sum(abs(a - b) for a, b in zip(places[k], places[k + 1])) == 1 for k in range(63))
    rows = [(k % 500, None if k % 9 == 0 else f"src{k % 7}", k % 50, k) for k in range(1003)] + [(7, "src1", 1, 1)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, shard long")
    placed = sharding.hilbert_shards(docs, ["source", "size"], ["doc_id", "size"], 8).toPandas()
    slots = placed.groupby("shard").slot.apply(sorted)
    assert len(placed) == 1033 and len(slots) == 8
    assert all(s == list(range(len(s))) and len(s) in (129, 130) for s in slots)
    assert sharding.hilbert_shards(docs.limit(0), ["source", "size"], ["doc_id"], 8).count() == 0


def test_shards_by_long_similar_names(spark):
    """One outlier must not make all other names equal: readers can still skip most shards by name."""
    rows = [(k, f"https://example.org/a/long/path/{k * 37 % 1600:05d}", k * 61 % 997) for k in range(1600)] + [(1600, "zebra", 5), (1601, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    placed = sharding.hilbert_shards(docs, ["source", "size"], ["doc_id"], 16).where("doc_id < 1600").toPandas()
    for column in ("source", "size"):
        ranges = placed.groupby("shard")[column].agg(["min", "max"])
        held = [((ranges["min"] <= value) & (value <= ranges["max"])).sum() for value in placed[column]]
        assert np.mean(held) <= 6, (column, np.mean(held))


def test_fingerprints(spark):
    draw = np.random.default_rng(5)
    texts = ["", None, "é😀", "short", *(" ".join(map(str, draw.integers(0, 10**6, 300))) for _ in range(40))]
    found = sketches.fingerprints_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    rows, plain = {r.doc_id: r for r in found}, [t or "" for t in texts]
    assert len(found) == len(texts)
    for k, text in enumerate(plain):
        half = len(text) // 2
        edited = text[: len(text) - half] + plain[(k + 1) % len(plain)][:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if 4 <= k < len(texts) - 1:  # the last is followed by the empty first
            assert 0.25 < rows[k].near_edited < 0.75 and (rows[k].near_next < 0.1)
    a, b = sketches.sketch(plain[5]), sketches.sketch(plain[5] + plain[6] + plain[7])
    assert sketches.containment(a, b) > 0.9 and sketches.containment(b, sketches.merge(a, b)) == 1
