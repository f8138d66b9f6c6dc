"""Exact search, hard negatives and spelling variants against brute-force versions, on small rows
that each test builds."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from incident_analytics.llm import hard_negatives, spelling, top_k, vectors

SCHEMA = "key long, vector array<float>, label int, id string, score string"


def _rows(seed, count, width=8):
    """Random vectors with ties, copies, negative and unusable ones; the last two columns clash with
    names that the operators use."""
    rnd = random.Random(seed)
    rows = [(i, [round(rnd.gauss(0, 1), 1) for _ in range(width)], rnd.randrange(3), "x", "y")
            for i in range(count)]
    rows += [(1000 + i, rows[i % 3][1], i % 3, None, None) for i in range(12)]
    return rows + [(2000, None, 1, "", ""), (2001, [1.0] * (width - 1) + [None], 1, "", ""),
                   (2002, [math.inf] * width, 1, "", ""), (2003, [math.nan] * width, 1, "", ""),
                   (None, [1.0] * width, 1, "", ""), (2004, [9.0] * width, None, "", ""),
                   (2005, [], 2, "", ""), (2006, [0.5] * (width + 2), 2, "", "")]


def _whole(rows, scale, labelled=False):
    return {key: ([math.floor(scale * float(np.float32(x))) for x in vector], label)
            for key, vector, label, *_ in rows
            if key is not None and vector is not None and (label is not None or not labelled)
            and all(x is not None and math.isfinite(x) for x in vector)}


def _score(one, other):
    return sum(x * y for x, y in zip(one, other))


def test_top_scores_equal_brute_force(spark):
    rows = _rows(1, 150)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = df.where("key % 10 = 0")
    known = _whole(rows, 16)
    want = set()
    for q in (k for k in known if k % 10 == 0):
        best = sorted((-_score(known[q][0], v), k) for k, (v, _) in known.items() if k != q)
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best[:4], 1)}
    for block in (3, 1000):
        got = top_k.top_scores(df, queries.unionByName(queries), "key", "vector", 4, 16, block)
        assert Counter(map(tuple, got.collect())) == Counter(want)


def test_few_or_no_rows_to_search(spark):
    df = spark.createDataFrame(_rows(2, 3)[:3], SCHEMA)
    assert top_k.top_scores(df, df, "key", "vector", 10).count() == 6
    empty = df.limit(0)
    assert not top_k.top_scores(empty, df, "key", "vector").collect()
    assert not top_k.top_scores(df, empty, "key", "vector").collect()
    assert not hard_negatives.hard_negatives(df, empty, "key", "vector", "label").collect()
    assert not hard_negatives.hard_negatives(empty, df, "key", "vector", "label").collect()


def test_hard_negatives_equal_brute_force(spark):
    rows = _rows(3, 200)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    known = _whole(rows, 16, labelled=True)
    want = set()
    for a in (k for k in known if k % 10 == 0):
        scored = sorted((-_score(known[a][0], v), k, label == known[a][1])
                        for k, (v, label) in known.items() if k != a)
        for p, positive in [(-s, k) for s, k, alike in scored if alike][:3]:
            fits = [(-s, k) for s, k, alike in scored if not alike and 30 * p <= -100 * s <= 90 * p]
            want |= {(a, positive, rank, k, p, s) for rank, (s, k) in enumerate(fits[:4], 1)}
    assert len(want) > 100
    for block in (3, 1000):
        got = hard_negatives.hard_negatives(df, df.where("key % 10 = 0"), "key", "vector", "label",
                                            3, 4, scale=16, block=block)
        assert Counter(map(tuple, got.collect())) == Counter(want)


@pytest.mark.parametrize("width,largest", [(1, 5), (64, 300), (700, 40_000), (3, 2 ** 29)])
def test_products_by_residues_are_exact(width, largest):
    rnd = np.random.default_rng(width)
    one, other = (rnd.integers(-largest, largest + 1, (n, width)) for n in (7, 11))
    one[0], other[0] = largest, -largest
    got = hard_negatives.exact_scores(one.astype(float), other.astype(float))
    assert (got == one @ other.T).all()


def test_scores_beyond_64_bits_are_refused():
    huge = np.full((1, 2), 2.0 ** 40)
    with pytest.raises(ValueError):
        hard_negatives.exact_scores(huge, huge)


def test_blocks_hold_every_query_once(spark):
    df = spark.createDataFrame([(i % 7, [float(i % 7)]) for i in range(20)], "id long, vector array<double>")
    blocks = list(vectors.query_blocks(df, 2, 3))
    assert [list(b.ids) for b in blocks] == [[0, 1, 2], [3, 4, 5], [6]]
    assert [v for b in blocks for v in b.values[:, 0]] == [2.0 * i for i in range(7)]


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(texts):
    counts = Counter(w for t in texts for w in spelling.letter_words((t or "").encode()))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if _one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_spelling_variants_equal_brute_force(spark):
    rnd = random.Random(5)
    stems = ["banana", "bananas", "analyses", "étages", "aaaaa", "station", "stations", "nation"]
    texts = [None, "", "  1 2 ", "Straße straße STRASSE", "naïve " * 9 + "naive " * 4]
    for _ in range(1500):
        word = rnd.choices(stems, range(1, 9))[0]
        for _ in range(rnd.choice([0, 0, 0, 1, 2])):
            place, kind = rnd.randrange(len(word)), rnd.randrange(3)
            word = word[:place] + rnd.choice("ané") * (kind > 0) + word[place + (kind < 2):]
        texts.append(f"{word.upper()}, {word}-{word}")
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = spelling.spelling_variants(df.repartition(4)).collect()
    assert len(got) > 100 and len({r["root"] for r in got}) < len(got)
    assert Counter(map(tuple, got)) == Counter(_variants(texts))


def test_one_edit_changes_two_letters_at_most():
    for word, near in (("station", "stations"), ("station", "ststion"), ("étages", "étage"),
                       ("naïve", "naive"), ("aaaaa", "aaaa"), ("ÿÿÿÿÿ", "ÿÀÿÿÿ")):
        changed = spelling.letter_parity(word) ^ spelling.letter_parity(near)
        assert changed.bit_count() <= 2 and changed < 1 << 63
    assert (spelling.letter_parity("station") ^ spelling.letter_parity("staple")).bit_count() > 2


def test_spelling_variants_of_an_empty_table(spark):
    assert not spelling.spelling_variants(spark.createDataFrame([], "text string")).collect()


def test_grams_grow_while_frequent():
    grams = spelling.word_grams("nation", frozenset(["na", "at", "ati", "n\0", "n\0\0"]))
    assert [g for _, g in grams] == ["nat", "atio", "ti", "io", "on", "n\0\0\0"]
    assert spelling.affected(grams) == 3


def test_roots_follow_long_chains(spark):
    forms = [(f"w{i:02}", f"w{i + 1:02}") for i in range(11)] + [("a", "b")]
    roots = spelling.follow_forms(spark.createDataFrame(forms, "word string, form string"))
    assert dict(map(tuple, roots.collect())) == {**{w: "w11" for w, _ in forms[:-1]}, "a": "b"}
