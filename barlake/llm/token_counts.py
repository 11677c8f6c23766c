"""Count word pieces with a linear longest-match automaton.

Greedy tokenisation splits a word into the longest vocabulary piece at its start, then the
longest at the start of the rest, and so on.  The plain way rereads characters whenever a
long match fails.  The automaton reads each byte once: the vocabulary is a trie, and each of
its nodes has a failure link, to the node that spells what remains after the greedy pieces of
the node's own string are taken off.  The number of pieces taken on the way is stored with
the link, so pieces are counted without being built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a task remembers; at this number it starts afresh.
REMEMBERED_WORDS = 500_000


class PieceCounter:
    """Number of greedy pieces of a byte string, for a vocabulary with all single bytes."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in sorted({*pieces, *(bytes([b]) for b in range(256))} - {b""}):
            node = 0
            for byte in piece:
                node = self.next[node].setdefault(byte, len(self.next))
                if node == len(self.next):
                    self.next.append({})
                    ends.append(False)
            ends[node] = True
        self.fail, self.popped = [0] * len(ends), [0] * len(ends)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if ends[node]:
                        self.popped[node] = 1
                    else:
                        self.fail[node], self.popped[node] = self._step(self.fail[parent], self.popped[parent], byte)
            level = below

    def _step(self, node: int, popped: int, byte: int) -> tuple[int, int]:
        while (found := self.next[node].get(byte)) is None:
            popped += self.popped[node]
            node = self.fail[node]
        return found, popped

    def count(self, text: bytes) -> int:
        node = popped = 0
        for byte in text:
            node, popped = self._step(node, popped, byte)
        while node:
            popped += self.popped[node]
            node = self.fail[node]
        return popped


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with one base64 piece and its rank per line."""
    with open(path, encoding="ascii") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the greedy word pieces of every document: id column, ``n_words``, ``n_tokens``.

    Words are split at ASCII white space, and each carries one leading space, as most pieces that
    start a word do.  Bytes that no piece covers count as one piece each.  NULL, empty and blank
    texts have no tokens.  Repeated rows get equal results.  Other columns are ignored.  The
    vocabulary is sent to every task, so it has to fit in memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        count, known, rows = shared.value.count, {}, []
        for text in texts:
            words, total = (text or b"").split(), 0
            for word in words:
                number = known.get(word)
                if number is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    number = known[word] = count(b" " + word)
                total += number
            rows.append((len(words), total))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select(F.col(id_col), counted(F.col(text_col).cast("binary")).alias("_n")).select(id_col, "_n.*")
