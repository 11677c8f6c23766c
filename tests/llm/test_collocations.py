"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest


from barlake.llm.collocations import count_pairs, mine_phrases


def plain_phrases(docs, least, longest, keep, covered_percent=100):
    """(lang, rank, phrase, a, l, r, n, score) of every phrase, by counting all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for doc in docs:
        lang = "und" if doc.lang is None else doc.lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), doc.text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if a >= least and len(phrase) > 1}
        covered = {phrase[i:j] for phrase, f in frequent.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                   if j - i < len(phrase) and 100 * f >= covered_percent * found[phrase[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def phrase_docs(spark):
    """Invented texts over few words, with fixed phrases, punctuation, NULLs and repeated rows."""
    draw = random.Random(8)
    words = ["Ab", "ab", "cé", "Éa", "d-d", "x", "yy", "(z)"]
    fixed = ["one two three four five six", "x x x x x x", "ab\tyy  d-d", "left, right", "ß und ß"]
    text = lambda: "".join(draw.choice(words + fixed) + draw.choice([" ", " ", " ", "  ", ". ", "\n", ";"]) for _ in range(60))
    rows = [(i, text(), draw.choice(["en", "en", "en", "de", None, "und", ""]), 7) for i in range(150)]
    rows += [(200, None, "en", 7), (201, "", "fr", 7), (202, " .\n ", None, 7), (None, None, None, None), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, code long")


@pytest.mark.parametrize("ranked_units", [1 << 18, 5])
def test_phrases_equal_a_plain_count(phrase_docs, ranked_units):
    found = mine_phrases(phrase_docs, least=9, keep=40, ranked_units=ranked_units).collect()
    wanted = plain_phrases(phrase_docs.collect(), 9, 5, 40)
    assert sorted(tuple(row) for row in found) == wanted and len(wanted) > 100


def test_phrases_covered_in_part_and_shorter_ones(phrase_docs):
    found = mine_phrases(phrase_docs, least=20, longest=3, keep=500, covered_percent=60).collect()
    assert sorted(tuple(row) for row in found) == plain_phrases(phrase_docs.collect(), 20, 3, 500, 60)


def test_no_frequent_phrases(phrase_docs, no_docs):
    assert mine_phrases(no_docs).collect() == []
    assert mine_phrases(phrase_docs, least=10 ** 6).collect() == []


def test_tiles_and_coordinates_count_alike():
    draw = np.random.default_rng(1)
    codes = np.concatenate([draw.zipf(1.3, 400_000) % 90_000, draw.integers(1 << 62, (1 << 62) + 50, 3000), [-1, 5, -1]])
    wanted = Counter((a, b) for a, b in zip(codes.tolist(), codes[1:].tolist()) if a >= 0 and b >= 0)
    found = Counter()
    for a, b, counts in count_pairs(codes):
        for pair, count in zip(zip(a.tolist(), b.tolist()), counts.tolist()):
            found[pair] += count
    assert found == wanted
