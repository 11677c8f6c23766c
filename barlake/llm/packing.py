"""Pack documents into training sequences of several context sizes, without padding.

Documents are routed to tiers: each goes to the smallest context size that holds it, after full
windows of the largest size have been cut off.  The tiers are packed from the largest down.  A
window starts with the longest document left in its tier, and its gap is filled with the longest
documents that fit, which mostly come from shorter tiers; what no whole document fills takes the
head of the longest one left.  The windows of a size are then dealt to steps so that all steps
cost about the same attention.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens that are packed together at least, if the task has as many.
CHUNK_TOKENS = 1 << 22
#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Piece = tuple[int, int, int]


class Tokenizer:
    """Token ids of a text for a byte-level vocabulary in the ``tokenizers`` format.

    The ids are those of that library without added special tokens.  ``tiktoken`` finds the
    same ids several times faster, but gives up on very long runs of white space.
    """

    def __init__(self, vocabulary: str):
        self.exact = tokenizers.Tokenizer.from_str(vocabulary)
        data = json.loads(vocabulary)
        special = {token["content"]: token["id"] for token in data["added_tokens"]}
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in shown} | {
            chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, special_tokens=special, mergeable_ranks={
            bytes(byte[c] for c in piece): rank for piece, rank in data["model"]["vocab"].items() if piece not in special})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "uint32")


def fill_windows(lengths: Sequence[int], contexts: Sequence[int]) -> list[list[Piece]]:
    """Cut and pack items of the given lengths into full windows of the given sizes.

    Returns each window's pieces as (length, item, start).  What is left when no more items can
    fill a window is cut into windows whose sizes are falling powers of two.
    """
    contexts = sorted(contexts, reverse=True)
    windows, left = [], []
    for item, length in enumerate(lengths):
        over = length % contexts[0]
        windows += [[(contexts[0], item, start)] for start in range(0, length - over, contexts[0])]
        if over:
            left.append((over, item, length - over))
    left.sort()
    for context, shorter in zip(contexts, [*contexts[1:], 0]):
        while left and left[-1][0] > shorter:
            window, gap = [], context
            while gap and left:
                fitting = bisect_right(left, gap, key=lambda piece: piece[0])
                piece = left.pop(fitting - 1)
                if piece[0] > gap:
                    insort(left, (piece[0] - gap, piece[1], piece[2] + gap))
                    piece = (gap, *piece[1:])
                window.append(piece)
                gap -= piece[0]
            windows += _powers_of_two(window) if gap else [window]
    return windows


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    pieces, total = pieces[::-1], sum(length for length, _, _ in pieces)
    while total:
        gap = 1 << total.bit_length() - 1
        total -= gap
        window = []
        while gap:
            length, item, start = pieces.pop()
            taken = min(length, gap)
            window.append((taken, item, start))
            if taken < length:
                pieces.append((length - taken, item, start + taken))
            gap -= taken
        yield window


def balanced_steps(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """Number the step of each window: steps hold ``step_tokens`` tokens in windows of one size.

    Windows are dealt to and fro by falling attention cost, the sum of their squared piece lengths.
    """
    sizes = defaultdict(list)
    for number, window in enumerate(windows):
        sizes[sum(length for length, _, _ in window)].append((-sum(length ** 2 for length, _, _ in window), number))
    steps, first = [0] * len(windows), 0
    for size, costs in sorted(sizes.items()):
        count = -(-len(costs) * size // step_tokens)
        for place, (_, number) in enumerate(sorted(costs)):
            turn, step = divmod(place, count)
            steps[number] = first + (count - 1 - step if turn % 2 else step)
        first += count
    return steps


def pack_documents(docs: DataFrame, vocabulary: str, contexts: Sequence[int] = (1024, 512, 256, 128),
                   step_tokens: int = 1 << 16, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise all documents and pack them into full sequences.

    Returns one row per piece of a document: the id column, ``start`` (the document's tokens
    before the piece), ``length``, ``ids`` (its token ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``context`` (the
    sequence's length) and ``step_id``.  Every document ends with ``end_id``, so NULL and empty
    texts are one token long.  ``vocabulary`` is the text of a vocabulary file and ``contexts``
    are powers of two.  Sequences need no padding: those shorter than the least context have
    a power of two as length.  Repeated rows are packed as often as they occur; other columns
    are ignored.

    Sequences are built from documents that one task reads, so no text or token is shuffled.
    Documents that lie together train together; shuffle the input first if that matters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary))
    key = docs.schema[id_col].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = shared.value.encode, TaskContext.get().partitionId() << 40
        step = sequence
        for keys, documents in _chunks(batches, encode, end_id):
            windows = fill_windows([len(ids) for ids in documents], contexts)
            steps = balanced_steps(windows, step_tokens)
            rows = [(item, start, length, documents[item][start:start + length].tobytes(), len(documents[item]),
                     sequence + number, sum(before for before, _, _ in window[:place]), window, step + steps[number])
                    for number, window in enumerate(windows) for place, (length, item, start) in enumerate(window)]
            columns = list(zip(*rows))
            columns[7] = [sum(length for length, _, _ in window) for window in columns[7]]
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(columns[0])), *(pa.array(column, pa.binary() if place == 2 else pa.int64())
                                                    for place, column in enumerate(columns[1:]))],
                names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_id"])
            sequence, step = sequence + len(windows), step + max(steps) + 1

    return docs.select(F.col(id_col), F.coalesce(text_col, F.lit(""))).mapInArrow(
        packed, f"`{id_col}` {key}, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long, context long, step_id long")


def _chunks(batches, encode, end_id: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and tokens of consecutive documents, ``CHUNK_TOKENS`` or a little more at a time."""
    keys, documents, tokens = [], [], 0
    for batch in batches:
        begin = 0
        for place, text in enumerate(batch.column(1)):
            documents.append(np.append(encode(text.as_py()), end_id).astype("<u4"))
            tokens += len(documents[-1])
            if tokens >= CHUNK_TOKENS:
                yield pa.concat_arrays([*keys, batch.column(0).slice(begin, place + 1 - begin)]), documents
                keys, documents, tokens, begin = [], [], 0, place + 1
        keys.append(batch.column(0).slice(begin))
    if documents:
        yield pa.concat_arrays(keys), documents
