"""Personal data against Python's regular expressions, and masking.

All addresses, numbers and tokens here are made up for the tests.
"""

import random
import re
import string

from pyspark.sql import functions as F

from donorcast.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "", None, "nothing here 12.5 and 2024-01-01",
    "é😀 a.b@c.de_f@g.org. x@y @z.de a@b@c.d q@w..e",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.0.0 1.2.3 999999999999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 0 4111111111111111 5  5500005555555559",
    "+1 (017) 555-7713, +12 +1..2 ++49 30 123456 7 (", "a" * 50_000 + " 1" * 8_000 + " x@y.zz",
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text: str) -> dict[str, list[tuple[int, int]]]:
    out: dict[str, list[tuple[int, int]]] = {}
    for kind, pattern in PLAIN.items():
        out[kind] = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out[kind].append(m.span())
    return out


def test_pattern_spans(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "k int, text string")
    for row in pii.find_spans(rows, None).collect():
        want = expected(TEXTS[row.k] or "")
        assert {kind: [tuple(s) for s in row[kind]] for kind in PLAIN} == want, row.k
        assert row.secret == []


def test_trees_find_unannounced_secrets(spark):
    hexes = [f"{k * 7919:08x}{k * 104729:012x}{k:04x}{k * 31337:010x}" for k in range(1, 200)]
    docs = [f'words then token = "{h}" and more' for h in hexes] + [f"order {k:020d} shipped" for k in range(200)]
    model = pii.train(spark.createDataFrame([(d,) for d in docs], "text string"))
    assert model is not None
    text = "see 9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c or 00000000000000000123"
    row = pii.find_spans(spark.createDataFrame([(text,)], "text string"), model).first()
    assert [tuple(s) for s in row.secret] == [(4, 36)]
    assert pii.train(spark.createDataFrame([], "text string")) is None


def test_keys_whose_first_digit_comes_late(spark):
    draw = random.Random(1)
    key = lambda start, size: start + "".join(draw.choices(string.ascii_letters + string.digits, k=size - 1)) + "7"
    kinds = [("ghp_", 36), ("AKIA", 16), ("sk_live_", 24), ("", 40)]  # made-up keys
    docs = [f"words then token {key(*kinds[k % 4])} and more" for k in range(800)]
    docs += [f"see /articles/{2000 + k % 25}/some-longer-{'abcdefgh'[k % 8] * 3}-title or order {k:020d}" for k in range(800)]
    model = pii.train(spark.createDataFrame([(d,) for d in docs], "text string"))
    late = ["ghp_kQzRtWbXvNmLpYhGfDsAqWe4RtYuIoPlKj7H", "sk_live_QwErTyUiOpAsDfGh4JkLzX8v", "fGhJkLqWeRtYuIoPzXcVbNmAsDf5GhJk9LqWeRt2"]
    texts = spark.createDataFrame([(f"see {k} there",) for k in late] + [("see /articles/about/some-longer-title-2011 there",)], "text string")
    found = [[tuple(s) for s in r.secret] for r in pii.find_spans(texts, model).collect()]
    assert found == [[(4, 4 + len(k))] for k in late] + [[]]


def test_precision_counts_all_harmless_candidates(spark):
    draw = random.Random(2)
    made_up = lambda: "".join(draw.choices("0123456789abcdef", k=39)) + "7"
    docs = [f"token {made_up()} and more" for _ in range(400)]
    docs += [f"commit {made_up()} and more" if k % 20 == 0 else f"order {k:020d} and more" for k in range(8000)]
    rows = spark.createDataFrame([(d,) for d in docs], "text string")
    assert pii.train(rows, rows_per_label=400) is None  # half of what looks like a token is harmless


def test_redaction(spark):
    text = "é mail a@b.cd or +49 30 1234567, 10.0.0.1!"
    rows = pii.find_spans(spark.createDataFrame([(text,), ("clean",), (None,)], "text string"), None)
    masked = [r[0] for r in rows.select(pii.redact(F.col("text"), [*pii.PATTERNS, "secret"])).collect()]
    assert masked == ["é mail [EMAIL] or [PHONE], [IP]!", "clean", None]


def test_many_numbers_in_one_text(spark):
    """A made-up log of 200,000 numbers; every twentieth is a valid card number."""
    numbers = ["4111 1111 1111 1111," if k % 20 == 0 else f"{k}," for k in range(200_000)]
    text = "; ".join(numbers)
    found = pii.find_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"), None)
    row = found.select("card", pii.redact(F.col("text"), ["card"]).alias("masked")).first()
    assert len(row.card) == 10_000 and all(text[s.start : s.end] == "4111 1111 1111 1111" for s in row.card)
    assert row.masked == text.replace("4111 1111 1111 1111", "[CARD]")


def test_every_document_is_counted_for_training(spark):
    # Tokens made up for the test.
    docs = spark.range(25_000).select(F.concat(F.lit("token: a1b2c3d4e5f6a7b8c9 or part 12345678ABCDEFGH"), F.col("id") % 7).alias("text"))
    counts = {r.label: r.n for r in pii.candidate_counts(docs).groupBy("label").agg(F.sum("n").alias("n")).collect()}
    assert counts == {1.0: 25_000, 0.0: 25_000}
