"""Divergence of sources against plain Python integers, and the quadtree's parts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from syncweave.llm import source_divergence as sd


def by_brute_force(rows, least, top):
    counts, spread, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(found)
        spread[lang].update(set(found))
        langs[lang].add(source)
    out = []
    for lang, sources in langs.items():
        kept = [t for t, n in spread[lang].items() if n >= least]
        all_of = sum((counts[lang, s] for s in sources), Counter())

        def share(counter, term):
            return 1 + 10**9 * (counter[term] + 1) // (sum(counter[t] for t in kept) + len(kept))

        for source in sources:
            own = counts[lang, source]
            pairs = [(s, sum((share(own, t) - share(counts[lang, s], t)) ** 2 // share(counts[lang, s], t) for t in kept)) for s in sources - {source}]
            terms = [(t, (share(own, t) - share(all_of, t)) ** 2 // share(all_of, t)) for t in kept if own[t] and share(own, t) > share(all_of, t)]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(found[:limit])]
    return out


@pytest.mark.parametrize("settings", [{}, {"top": 3, "block_cells": 1}])
def test_divergence_equals_plain_arithmetic(spark, settings):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdéщ漢", k=rng.randint(1, 4))) for _ in range(300)]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 80))).upper() + " 12a_b", rng.choice(["en", "de", None]), f"s{rng.randint(0, 6)}") for _ in range(150)]
    rows += [rows[0]] * 40 + [(None, "en", "silent"), ("", "en", None), ("once only", "xx", "a"), (None, "xx", "b"), ("x " * 5, None, None), (". 7 ", "yy", "a")]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    found = sorted(map(tuple, sd.divergence(docs, **settings).collect()))
    assert found == sorted(by_brute_force(rows, 3, settings.get("top", 200)))
    assert sd.divergence(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("shape", [(1, 1), (2, 1), (5, 40), (40, 5), (17, 64)])
def test_tree_sums_equal_all_cells(shape):
    random_state = np.random.default_rng(shape[0])
    matrix = random_state.integers(0, 9, shape) * (random_state.random(shape) < 0.1)
    matrix[0, 0] = 1
    totals = matrix.sum(1) + shape[1]
    rows, columns = np.nonzero(matrix)
    p = sd.shares(matrix, totals[:, None])
    expected = sd.gaps(p[:, None], p[None]).sum(2)
    np.fill_diagonal(expected, 0)
    found = sd.QuadTree(rows, columns, p[rows, columns], shape).sums(sd.shares(np.zeros(shape[0], int), totals))
    assert (found == expected).all()


def test_shares_of_very_large_counts_are_exact():
    counts, total = np.array([0, 10**14, 8 * 10**15 - 1]), 8 * 10**15
    assert sd.shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (n + 1) // total for n in counts.tolist()]


def test_long_texts_are_cut_between_words():
    text = ("word" * 700_000 + " Ab ") * 2
    data = np.frombuffer(text.encode(), np.uint8)
    pieces = list(sd._pieces(data, np.array([0, 0, len(data)])))
    assert sum((p[1].to_pylist()[-1].split() for p in pieces), []) == text.lower().split()
