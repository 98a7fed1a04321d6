"""Near-duplicate documents and embeddings against brute force, on made-up rows."""

import numpy as np

from donorcast.llm.minhash import near_duplicates
from donorcast.llm.vectors import near_vectors, nearest_pivots, pivot_groups, spaced_pivots


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, width=3):
    words = (text or "").lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_documents_in_a_dense_family(spark):
    draw = np.random.default_rng(1)
    base = [f"w{k}" for k in draw.integers(0, 5000, 120)]
    texts = ["", None, "One two", "one TWO", "one"]
    for _ in range(150):  # copies with up to 6 changed words: many pairs lie near the threshold
        words = list(base)
        for k in draw.integers(0, len(words), draw.integers(0, 7)):
            words[k] = f"x{draw.integers(0, 10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"y{k}" for k in draw.integers(0, 5000, 50)) for _ in range(20)] + texts[5:10]
    rows = list(enumerate(texts))
    sets = {i: shingles(t) for i, t in rows}
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = components(sets, linked)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component_id long")
    found = near_duplicates(docs, words=3, percent=85, block_rows=40).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_embeddings(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(300, 16))
    data = [c + draw.normal(size=16) * spread for c in centres for spread in (0.0, 0.1, 0.3)] + [centres[0]] * 50
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0, 2.0]), (5005, [])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), block_rows=100).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(axis=1) - 1).all()
    assert links.sum() >= 0.95 * (near.sum() - len(rows))
    assert found[900].component_id == 0 and not found[900].kept
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_embeddings_in_a_crowded_region(spark):
    draw = np.random.default_rng(3)
    spread = draw.normal(size=(6000, 64)) / 8
    center = draw.normal(size=64) / 8
    for cosine in (0.95, 0.88):  # of two members on average
        vectors = spread.copy()
        vectors[:2000] = cosine**0.5 * center + (1 - cosine) ** 0.5 * spread[:2000]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        true = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
        rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
        assert 0.9 * true <= near_vectors(rows).agg({"n_links": "sum"}).first()[0] <= true


def test_pivots_found_through_groups():
    draw = np.random.default_rng(4)
    pivots = draw.normal(size=(4000, 32)) + 2 * draw.normal(size=(50, 32))[draw.integers(0, 50, 4000)]
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    groups = pivot_groups(pivots)
    assert sorted(np.concatenate(groups)) == list(range(4000))
    vectors = pivots[:500] + draw.normal(size=(500, 32)) * 0.05
    exact = np.argsort(-(vectors @ pivots.T), axis=1)[:, :8]
    assert (nearest_pivots(vectors, pivots, groups, 8, visits=len(groups)) == exact).all()
    some = nearest_pivots(vectors, pivots, groups, 8)
    assert np.mean([len(set(a) & set(b)) / 8 for a, b in zip(some, exact)]) > 0.95
    spaced = spaced_pivots(pivots, 0.8, block=300)
    near = spaced @ spaced.T >= 0.8
    assert near.sum() == len(spaced) and ((pivots @ spaced.T >= 0.8).any(axis=1)).all()
