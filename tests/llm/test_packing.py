"""Packing: exact pieces, full windows and balanced steps."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from barlake.llm.packing import Tokenizer, balanced_steps, fill_windows, pack_documents

CONTEXTS = (64, 32, 16)


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("lengths", [[], [1], [64], [63], [40] * 50, [1] * 70, [33, 31, 5000, 17], "random"])
def test_windows_are_full_and_hold_every_token_once(lengths):
    if lengths == "random":
        lengths = [random.Random(3).randint(1, 200) for _ in range(500)]
    windows = fill_windows(lengths, CONTEXTS)
    found = defaultdict(list)
    for window in windows:
        size = sum(length for length, _, _ in window)
        assert size & (size - 1) == 0
        for length, item, start in window:
            found[item] += range(start, start + length)
    assert {item: sorted(places) for item, places in found.items()} == {
        item: list(range(length)) for item, length in enumerate(lengths)}
    assert sum(sum(piece[0] for piece in window) not in CONTEXTS for window in windows) <= 6


def test_short_documents_fill_the_gaps_of_long_ones():
    windows = fill_windows([50, 40, 14, 24], CONTEXTS)
    assert windows == [[(50, 0, 0), (14, 2, 0)], [(40, 1, 0), (24, 3, 0)]]


def test_steps_hold_equal_tokens_and_cost():
    draw = random.Random(4)
    windows = fill_windows([draw.randint(1, 90) for _ in range(4000)], CONTEXTS)
    steps, cost, tokens = balanced_steps(windows, 1024), defaultdict(int), defaultdict(int)
    sizes = defaultdict(set)
    for step, window in zip(steps, windows):
        cost[step] += sum(length ** 2 for length, _, _ in window)
        tokens[step] += sum(length for length, _, _ in window)
        sizes[step].add(sum(length for length, _, _ in window))
    assert all(len(size) == 1 for size in sizes.values())
    long_steps = [step for step, size in sizes.items() if size == {64}]
    assert max(tokens.values()) <= 1024
    assert max(cost[s] for s in long_steps) < 1.1 * min(cost[s] for s in long_steps)


def test_token_ids_equal_those_of_the_vocabulary_file(vocabulary):
    plain, ours = tokenizers.Tokenizer.from_str(vocabulary), Tokenizer(vocabulary)
    for text in ["", " a  b\n\n c\t", "it's 12,5 € naïve 東京 <|endoftext|> x", "x" * 5000, "  y " * 9, " " * 1_000_000 + "z"]:
        assert ours.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_join_to_whole_documents(odd_docs, vocabulary):
    rows = pack_documents(odd_docs, vocabulary, CONTEXTS).collect()
    plain = tokenizers.Tokenizer.from_str(vocabulary)
    wanted, found, sequences = defaultdict(int), defaultdict(int), defaultdict(list)
    for doc in odd_docs.collect():
        ids = plain.encode(doc.text or "", add_special_tokens=False).ids + [0]
        wanted[doc.doc_id] += sum((place + 1) * token for place, token in enumerate(ids))
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length
        found[row.doc_id] += sum((row.start + place + 1) * int(token) for place, token in enumerate(ids))
        sequences[row.sequence_id].append((row.offset, row.length, row.context))
    assert found == wanted
    for pieces in sequences.values():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        assert {context for *_, context in pieces} == {end}


def test_no_documents(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).collect() == []
