"""Personal data in text: exact patterns, and candidates judged by boosted trees.

Four kinds are defined by patterns and checks (e-mail and IP addresses, card and
phone numbers); these spans always count.  Beyond them, generators with high
recall propose further spans that may overlap.  Gradient-boosted trees judge
each candidate by its format and context, and those above a calibrated threshold
are added as kind ``secret``.  The trees learn from candidates whose context
names them (such as ``password:``) or that the patterns confirm; the model itself
does not see those names, so it also finds secrets that nothing announces.

Everything runs inside Spark's own expressions: positions come from regular
expressions that also return the text before each match, and the fitted trees
become one column expression.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorcast.operators.ranking import stratified_ranks
from donorcast.sources.storage import checkpoint_root

# Possessive repeats and look-behinds keep long runs linear; they match the same spans.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",  # shorter runs are no cards, and none is entered midway
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A cheap test that every text with a valid match passes.
POSSIBLE = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
# Long runs with a digit, and quoted values after a colon or equals sign; each with a cheap test.
GENERATORS = {
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16}",
    r"(?<=[:=] ?[\"'])[^\s\"']{6,}+": "[:=] ?[\"']",
}
ANNOUNCED = r"(?i)(?:token|secret|passw|pwd|api.?key|credential|auth)[a-z]*[^A-Za-z]*$"
_BLOCK = 512
EMPTY = "array<struct<start:int,end:int,found:string,before:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array in pieces of ``_BLOCK``; appending within a piece keeps long arrays from being copied for each item."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK))
    return F.transform(starts, lambda k: F.slice(items, k, _BLOCK))


def _located(text: Column, pattern: str) -> Column:
    """Every match with its place and up to 24 characters before it."""
    whole = F.lit(rf"(?s)(.*?)({pattern}|\z)")
    pairs = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("before"), F.regexp_extract_all(text, whole, F.lit(2)).alias("found"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["found"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["before"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.when(end > start, F.concat(done["spans"], F.array(match))).otherwise(done["spans"]).alias("spans"))

    def block(done: Column, some: Column) -> Column:
        found = F.aggregate(some, F.struct(done["at"].alias("at"), F.array().cast(EMPTY).alias("spans")), step)
        return _once(found, lambda f: F.struct(f["at"].alias("at"), F.concat(done["spans"], F.array(f["spans"])).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{EMPTY}>").alias("spans"))
    return _once(pairs, lambda p: F.flatten(F.aggregate(_blocks(p), start, block)["spans"]))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":  # parts may be too long for a number
        return F.forall(F.split(F.regexp_replace(found, r"(?<![0-9])0+", ""), r"\."), lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255"))
    size = F.length(_digits(found))
    if kind == "card":
        return size.between(13, 19) & F.when(size.between(13, 19), _luhn(_digits(found))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def pattern_spans(kind: str, text: Column) -> Column:
    """The valid matches of one kind, left to right."""
    possible = text.contains("@") if kind == "email" else text.rlike(POSSIBLE[kind])
    return F.when(possible, F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["found"]))).otherwise(F.array().cast(EMPTY))


def _features(c: Column) -> Column:
    """Format and context of a candidate, as numbers."""
    found, size = c["found"], F.length(c["found"])
    share = lambda drop: F.length(F.regexp_replace(found, drop, "")) / size
    flag = lambda test: test.cast("double")
    return F.array(
        size.cast("double"), share("[^0-9]"), share("[^A-Z]"), share("[^0-9a-fA-F]"), share("[A-Za-z0-9]"),
        F.size(F.regexp_extract_all(found, F.lit("[0-9][A-Za-z]|[A-Za-z](?=[0-9])"), F.lit(0))) / size,
        flag(c["before"].rlike("[:=][ \"']*$")), flag(c["before"].rlike("[\"']$")),
        flag(F.length(_digits(found)).between(13, 19) & (share("[^0-9]") == 1) & _luhn(F.concat(F.lit("0"), _digits(found)))),
    )


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


@dataclass
class CandidateModel:
    """Boosted trees as nested tuples ``(feature, threshold, left, right)`` or leaf values."""

    trees: list
    threshold: float

    def probability(self, features: Column) -> Column:
        def value(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

        return 1 / (1 + F.exp(-2 * sum((value(t) for t in self.trees), F.lit(0.0))))


def _tree(node: object, weight: float) -> tuple | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction()) * weight
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight)


def _with_spans(rows: DataFrame, text: str) -> DataFrame:
    """Add the arrays of spans of each kind, and the candidates."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = rows.withColumns({f"_{kind}": pattern_spans(kind, value) for kind in PATTERNS})
    proposed = [F.when(value.rlike(test), _located(value, g)).otherwise(F.array().cast(EMPTY)) for g, test in GENERATORS.items()]
    return rows.withColumn("_candidates", F.concat(*proposed))


def candidate_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The candidates of all documents: how many there are (``n``) of each label and features ``x``.

    A quarter of each label, chosen by hash, is ``kept`` from training.
    """
    checkpoint_root(docs.sparkSession)
    found = _with_spans(docs.select(text), text).select(F.explode("_candidates").alias("c"), F.concat(*(f"_{k}" for k in PATTERNS)).alias("sure"))
    label = (F.col("c.before").rlike(ANNOUNCED) | _overlaps(F.col("c"), F.col("sure"))).cast("double")
    rows = found.select(label.alias("label"), _features(F.col("c")).alias("x"), F.xxhash64("c").bitwiseXOR(F.lit(-(1 << 63))).alias("order"))
    ranked = stratified_ranks(rows.checkpoint(), ["label"], "order", "x", name="at")
    return ranked.groupBy("label", "x", (F.col("at") % 4 == 0).alias("kept")).agg(F.count(F.lit(1)).alias("n"))


def train(docs: DataFrame, text: str = "text", rows_per_label: int = 5000, precision: float = 0.9) -> CandidateModel | None:
    """Fit the trees on the candidates of all documents.

    A label with more than ``rows_per_label`` candidates weighs as much as so many, so
    that the rarer label is not drowned.

    The threshold is the lowest from 0.5 at which the candidates above it, on a
    quarter kept from training, reach ``precision``.  They must be as many as it
    takes to expect one wrong among them, so that a few lucky ones do not decide.  Returns None if candidates of one
    label are missing or no threshold is good enough.
    """
    rows = candidate_counts(docs, text).checkpoint()
    counts = {(r.label, r.kept): r.n for r in rows.groupBy("label", "kept").agg(F.sum("n").alias("n")).collect()}
    if len(counts) < 4:
        return None
    weight = {label: 1 / max(1.0, (counts[label, True] + counts[label, False]) / rows_per_label) for label in (0.0, 1.0)}
    weighted = F.col("n") * F.when(F.col("label") == 1, weight[1.0]).otherwise(weight[0.0])
    learner = GBTClassifier(maxIter=5, maxDepth=3, stepSize=0.3, seed=1, featuresCol="v", weightCol="w")
    fitted = learner.fit(rows.where("NOT kept").select("label", array_to_vector("x").alias("v"), weighted.alias("w")))
    model = CandidateModel([_tree(t._call_java("rootNode"), w) for t, w in zip(fitted.trees, fitted.treeWeights)], 1.0)
    scored = rows.where("kept").select("label", "n", F.round(model.probability(F.col("x")), 2).alias("p")).where("p >= 0.5")
    right = total = 0.0
    model.threshold = 2.0
    for row in scored.groupBy("p").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).orderBy(F.desc("p")).collect():
        right += row.right
        total += row["all"]
        if right >= precision * total and total >= round(1 / (1 - precision)):
            model.threshold = row.p - 0.005
    return model if model.threshold <= 1 else None


def find_spans(rows: DataFrame, model: CandidateModel | None, text: str = "text") -> DataFrame:
    """Add an array of ``(start, end)`` for each kind: email, ip, card, phone and secret.

    A null text has no spans.  Existing columns of these names are replaced.
    """
    found = _with_spans(rows.drop(*PATTERNS, "secret"), text)
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    if model:
        sure = F.concat(*(f"_{k}" for k in PATTERNS))
        likely = F.filter("_candidates", lambda c: (model.probability(_features(c)) >= model.threshold) & ~_overlaps(c, sure))
    else:
        likely = F.array().cast(EMPTY)
    found = found.withColumns({kind: F.transform(f"_{kind}", place) for kind in PATTERNS})
    found = found.withColumn("secret", F.array_sort(F.array_distinct(F.transform(likely, place))))
    return found.drop("_candidates", *(f"_{k}" for k in PATTERNS))


def redact(text: Column, kinds: list[str]) -> Column:
    """Replace the spans in the columns ``kinds`` by their kind in brackets.

    Overlapping spans become one replacement, named after the first.
    """
    def tag(kind: str) -> Column:
        name = F.lit(f"[{kind.upper()}]").alias("tag")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), name))

    def masked(tagged: Column) -> Column:
        parts = lambda at: F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))

        def block(done: Column, some: Column) -> Column:
            """The text from the end of the last block to that of this one, cut out once."""
            first = done["at"]
            last = F.greatest(first, F.array_max(F.transform(some, lambda s: s["end"])))

            def step(piece: Column) -> Callable[[Column, Column], Column]:
                def one(so_far: Column, span: Column) -> Column:
                    between = F.substring(piece, so_far["at"] - first + 1, span["start"] - so_far["at"])
                    more = F.when(span["start"] >= so_far["at"], F.concat(so_far["parts"], F.array(between, span["tag"]))).otherwise(so_far["parts"])
                    return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), more.alias("parts"))
                return one

            joined = _once(F.substring(text, first + 1, last - first), lambda piece: F.array_join(F.aggregate(some, parts(first), step(piece))["parts"], ""))
            return F.struct(last.alias("at"), F.concat(done["parts"], F.array(joined)).alias("parts"))

        finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
        return F.aggregate(_blocks(tagged), parts(F.lit(0)), block, finish)

    tagged = F.array_sort(F.concat(*map(tag, kinds)))
    return F.when(F.size(tagged) > 0, _once(tagged, masked)).otherwise(text)
