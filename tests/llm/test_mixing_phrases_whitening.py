"""Mixing, phrases and whitening against plain restatements, on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerwatch.llm import mixing, phrases, whitening

# ---------------------------------------------------------------- mixing

SIZES = "doc_id long, source string, size long, target string, slot string"  # the last two clash


def _mixed(spark, rows, **options):
    documents, mix = mixing.mix(spark.createDataFrame([(*r, "x", "x") for r in rows], SIZES), **options)
    return documents.collect(), mix.collect()


def _plain_targets(totals, weights, share, most):
    """Hand out by weight again and again what full sources leave."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, wanted = set(), share * sum(totals.values())
    while True:
        left = wanted - sum(most * totals[s] for s in full)
        free = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if part[s] > most * totals[s]}
        if not over:
            return part | {s: most * totals[s] for s in full}
        full |= over


@pytest.fixture(scope="module")
def sized_rows():
    rng = random.Random(5)
    sources = ["a", "B", "é", "", None, "hot", "hot", "hot", "hot", "tiny"]
    rows = [(i, rng.choice(sources[:-1]), rng.choice([0, 1, 7, 300, None])) for i in range(600)]
    return [*rows, (900, "tiny", 3), (901, "long", 50_000), (902, "none", 0), (5, *rows[5][1:]), (None, "a", 9)]


def test_sources_reach_their_targets_and_documents_stay_within_their_limit(spark, sized_rows):
    documents, mix = _mixed(spark, sized_rows, block_words=64)
    size = {r["doc_id"]: r["size"] for r in documents}
    source = {r["doc_id"]: r["source"] for r in documents}
    assert size == {i: s or 0 for i, _, s in sized_rows if i is not None}
    totals = Counter()
    for i, s in size.items():
        totals[source[i]] += s
    expected = _plain_targets(totals, (3, 1, 2), 1.5, 2)
    given, taken = Counter(), Counter()
    for r in mix:
        given[source[r["doc_id"]]] += r["n_words"]
        taken[r["doc_id"]] += r["n_words"]
    for r in documents:
        assert r["source_size"] == totals[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert abs(given[r["source"]] - r["target"]) <= 0.5
        assert taken[r["doc_id"]] <= 2 * r["size"]


def test_mix_holds_every_word_once_before_any_twice(spark, sized_rows):
    _, mix = _mixed(spark, sized_rows, share=2.0, block_words=64)
    seen = Counter()
    for r in mix:
        for word in range(r["first_word"], r["first_word"] + r["n_words"]):
            seen[r["doc_id"], word] += 1
    assert set(seen.values()) == {2}
    assert len(seen) == sum({i: s or 0 for i, _, s in sized_rows if i is not None}.values())


def test_every_stretch_of_the_mix_holds_sources_by_weight(spark):
    rows = [(i, "abc"[i % 3], 100) for i in range(3000)]
    _, mix = _mixed(spark, rows, share=0.5, block_words=100)
    slots = sorted((r["slot"], r["number"]) for r in mix if r["place"] % 100 == 0)
    for start in range(0, len(slots) - 120, 60):
        part = Counter(number for _, number in slots[start : start + 120])
        assert abs(part[0] - 60) <= 4 and abs(part[1] - 20) <= 4 and abs(part[2] - 40) <= 4


def test_mix_is_the_same_each_time_and_of_nothing_is_empty(spark, sized_rows):
    first, again = (_mixed(spark, rows)[1] for rows in (sized_rows, sized_rows[::-1]))
    assert sorted(first) == sorted(again)
    assert _mixed(spark, []) == ([], [])
    documents, mix = _mixed(spark, [(1, "a", 0)])
    assert documents[0]["target"] == 0 and not mix


# ---------------------------------------------------------------- phrases


def _plain_collocations(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for k in range(1, longest + 1):
                counts.update((lang, *found[i : i + k]) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = {}
    for (lang, *ws), a in frequent.items():
        inside = lambda p: any(p[i : i + len(ws)] == tuple(ws) for i in range(1, len(p) - len(ws) + 1))
        if any(p[0] == lang and len(p) > len(ws) + 1 and 100 * b >= 50 * a and inside(p) for p, b in frequent.items()):
            continue
        cuts = [(counts[lang, *ws[:k]], counts[lang, *ws[k:]]) for k in range(1, len(ws))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(ws).encode(), left, right))
    return {
        (lang, i, p.decode(), -a, x, y, totals[lang], -s)
        for lang, found in out.items()
        for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(11)
    vocabulary = ["The", "of", "É", "a b", "naïve", "x-y", "W", "w", "über", "%"] + [f"v{i}" for i in range(30)]
    gaps = [" ", "  ", "\t", ", ", "\n", ".", " ? ", "\x0b", "\r\n"]
    weights = [60, 3, 2, 2, 2, 1, 1, 1, 1]
    rows = [(None, None), ("en", ""), ("en", " ,. \n"), ("en", "one"), ("de", "the the " * 400), ("de", "w " * 5000)]
    for i in range(150):
        n = rng.choice([1, 2, 3, 40, 400])
        text = "".join(rng.choice(vocabulary) + rng.choices(gaps, weights)[0] for _ in range(n))
        rows += [(rng.choice(["en", "en", "de", None]), text)] * rng.choice([1, 1, 1, 5])
    return rows


@pytest.mark.parametrize("longest,top", [(2, 50), (3, 2000), (4, 40)])
def test_phrases_match_plain_counting(spark, phrase_rows, longest, top):
    docs = spark.createDataFrame([(*r, "x", "x") for r in phrase_rows], "lang string, text string, n string, key string")
    found = phrases.collocations(docs, longest=longest, least=10, top=top).collect()
    assert {tuple(r) for r in found} == _plain_collocations(phrase_rows, longest, 10, top)
    assert len(found) == len({tuple(r) for r in found})


def test_phrases_of_nothing(spark):
    assert not phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect()


# ---------------------------------------------------------------- whitening


def _covariance(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turn * np.array(values, float)) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [9, 4, 1, 0.5],
        np.linspace(100, 30, 64),
        [3.0] * 10,  # all equal
        [8, 5, 5, 5, 5, 1, 1, 1],  # a tie where the third component ends
        [1e9, 10, 1, 1e-2, 0, 0],
        np.geomspace(1e6, 1e-3, 40),
    ],
)
@pytest.mark.parametrize("k", [1, 3, 16])
def test_components_are_the_leading_eigenvectors(values, k):
    matrix = _covariance(values)
    found, vectors = whitening.leading_components(matrix, k)
    expected = np.sort(np.array(values, float))[::-1]
    expected = expected[expected > 1e-12 * expected[0]][:k]
    assert found == pytest.approx(expected, rel=1e-6, abs=1e-12 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)


def test_number_of_eigenvalues_above_a_value():
    above = lambda matrix, v: whitening.eigenvalues_above(whitening.tridiagonal(matrix), v)
    matrix = _covariance([7, 3, 3, 1, -2, -5])
    assert [above(matrix, v) for v in (8, 6, 2, 0, -3, -6)] == [0, 1, 3, 4, 5, 6]
    assert above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0.0) == 1
    assert above(np.diag([1.0, 0.0, 2.0]), 0.5) == 2
    assert whitening.leading_components(np.zeros((3, 3)), 2)[0].size == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0]).tolist()
    good += [good[0]] * 200 + [good[1]]
    odd = [None, [None] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0]]
    rows = [(i, v, "x", "x") for i, v in enumerate([*good, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string, steps string")
    found = whitening.whitened(table, components=16).collect()
    assert len(found) == 5 * len(good)  # the sixth dimension does not vary

    x = np.floor(64 * np.array(good)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    for r in found:
        i, c = r["vector_id"], r["component"] - 1
        assert r["n"] == n
        assert r["deviation"] == ((n * x[i] - sums) ** 2).sum()
        assert abs(r["whitened"]) == pytest.approx(abs(expected[i, c]), abs=1e-9)
        assert r["explained"] == pytest.approx(values[::-1][c] / values.sum())
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_too_few_vectors_have_no_components(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert not whitening.whitened(table).collect()
