"""Mine collocations: phrases whose words occur together far more often than by chance.

Phrases are counted as pairs of neighbouring units, level by level.  The units of the first
level are words; the frequent pairs of one level are the units of the next, so that two
overlapping units of n words make one of n + 1.  At each level the frequent units are ranked by
frequency and replaced by their ranks.  Pairs of ranks then form a square, most of whose
occurrences lie near the corner: the square is split into tiles, crowded tiles are counted in
place by their address, and the rest is sorted and counted as coordinates.

A unit below the least frequency cannot be part of a frequent phrase, so it only interrupts.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import ensure_checkpoint_dir

#: Width of a tile in ranks, tiles per side that may be counted in place, and pairs that make one crowded.
TILE, TILES, CROWDED = 1024, 32, 1 << 16
#: Words and units that a task gathers before it passes their counts on, and bytes of a text split at a time.
WORDS_AT_ONCE, UNITS_AT_ONCE, BYTES_AT_ONCE = 500_000, 1 << 21, 1 << 20
#: Bits of the filter for units without a rank.
FILTER_BITS = 1 << 27

_ENDS = ".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes.maketrans((string.ascii_uppercase + _ENDS + "\t").encode(),
                          (string.ascii_lowercase + "." * len(_ENDS) + " ").encode())


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order with ``.`` between its pieces, one slice of the text at a time."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[begin:end].translate(_FOLDED).replace(b".", b" . ").split()
        begin = end


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair."""
    h = a.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
    h = ((h ^ (h >> np.uint64(32))) + b.astype("uint64")) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _unranked(hashes: np.ndarray) -> np.ndarray:
    """Codes of units without a rank: above all ranks, from 62 bits of their hash."""
    return (hashes >> np.uint64(2)).astype("int64") | np.int64(1 << 62)


def _word_code(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, seed=xxhash.xxh64_intdigest(lang)) >> 2 | 1 << 62


class _Known(dict):
    """Codes of a language's words: ranks, hashes of frequent words without one, -1 for all others."""

    def __init__(self, lang: str, ranks: dict[bytes, int], rest: np.ndarray | None):
        super().__init__({b".": -1} | ranks)
        self.lang, self.rest = lang, rest

    def __missing__(self, word: bytes) -> int:
        if self.rest is None:
            return -1
        code = np.int64(_word_code(self.lang, word))
        return int(code) if _passes(self.rest, code) else -1


def _passes(rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bits = codes & (FILTER_BITS - 1)
    return (rest[bits >> 3] >> (bits & 7) & 1).astype(bool)


class _Pairs:
    """Codes of the pairs of one level, found by a sorted table of the ranked ones."""

    def __init__(self, ranked: pa.Table, rest: np.ndarray | None):
        a, b = ranked["a"].to_numpy(), ranked["b"].to_numpy()
        hashes = _mixed(a, b)
        self.ranks = np.argsort(hashes)
        self.a, self.b, self.hashes, self.rest = a[self.ranks], b[self.ranks], hashes[self.ranks], rest

    def join(self, codes: np.ndarray) -> np.ndarray:
        """The code of each unit with its right neighbour; -1 where they are not frequent."""
        joined = np.full(max(len(codes) - 1, 0), -1)
        at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        a, b = codes[at], codes[at + 1]
        hashes = _mixed(a, b)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = (self.a[place] == a) & (self.b[place] == b)
        joined[at[known]] = self.ranks[place[known]]
        if self.rest is not None:
            codes = _unranked(hashes)
            found = ~known & _passes(self.rest, codes)
            joined[at[found]] = codes[found]
        return joined


def count_pairs(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count the neighbours in a sequence of codes: first codes, second codes and counts.

    Codes below zero belong to no pair.  A pair can come more than once, with parts of its count.
    """
    a, b = codes[:-1], codes[1:]
    kept = (a >= 0) & (b >= 0)
    a, b = a[kept], b[kept]
    near = (a < TILE * TILES) & (b < TILE * TILES)
    tile = np.where(near, a // TILE * TILES + b // TILE, TILES * TILES).astype("int16")
    crowded = np.flatnonzero(np.bincount(tile, minlength=TILES * TILES + 1)[:-1] >= CROWDED)
    for number in crowded:
        inside = tile == number
        counts = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
        found = np.flatnonzero(counts)
        yield number // TILES * TILE + found // TILE, number % TILES * TILE + found % TILE, counts[found]
    sparse = ~np.isin(tile, crowded)
    order = np.argsort(_mixed(a[sparse], b[sparse]))
    a, b = a[sparse][order], b[sparse][order]
    if len(a):
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        yield a[first], b[first], np.diff(np.append(first, len(a)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and of all words as a NULL word, per language."""
    counts, distinct = defaultdict(Counter), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for words in _words(text.as_py()):
                known = counts[lang]
                distinct -= len(known)
                known.update(words)
                distinct += len(known)
                if distinct > WORDS_AT_ONCE:
                    yield _word_rows(counts)
                    counts, distinct = defaultdict(Counter), 0
    yield _word_rows(counts)


def _word_rows(counts: dict[str, Counter]) -> pa.RecordBatch:
    rows = []
    for lang, known in counts.items():
        known.pop(b".", None)
        rows += [(lang, None, known.total()), *((lang, word, count) for word, count in known.items())]
    langs, words, totals = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
                                       pa.array(totals, pa.int64())], names=["lang", "phrase", "f"])


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, keep: int = 2000, covered_percent: int = 100,
                 ranked_units: int = 1 << 18, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Find the ``keep`` strongest collocations of each language.

    Texts are lower-cased in A-Z, split at punctuation and line ends, and then at blanks.  A
    phrase has 2 to ``longest`` words, occurs at least ``least`` times (overlaps included) and
    does not lie inside a longer one that occurs ``covered_percent`` of its times or more.  Its
    score compares it with chance: 1000 * a * n / (l * r), rounded down, for ``a`` occurrences
    among the ``n`` words of the language and the cut into two parts, with ``l`` and ``r``
    occurrences, that gives the least score; of equal cuts the first one counts.

    Returns ``lang``, ``rank`` (from 1, by falling score, then falling ``a``, then phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  NULL texts are empty, a NULL language is
    ``und``, repeated rows count as often as they occur, and other columns are ignored.

    Each level reads the texts again, which needs no storage.  Tasks know the ``ranked_units``
    most frequent units by rank; frequent units beyond that go by a hash of 62 bits, behind a
    filter of fixed size, so memory stays bounded for any vocabulary.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    words = (texts.mapInArrow(_count_words, "lang string, phrase string, f long")
             .groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
             .where((F.col("f") >= least) | F.col("phrase").isNull()).checkpoint())
    coded, ranked, rest = _coded(words.where("phrase IS NOT NULL"), ["lang", "phrase"], ranked_units, _word_codes)
    levels = [coded.withColumn("last", F.col("phrase"))]
    known, lookups = spark.sparkContext.broadcast(_known_words(ranked, rest)), []
    while len(levels) < longest and ranked.num_rows:
        pairs = (texts.mapInArrow(_pair_counter(known, lookups), "a long, b long, f long")
                 .groupBy("a", "b").agg(F.sum("f").alias("f")).where(F.col("f") >= least).checkpoint())
        coded, ranked, rest = _coded(pairs, ["a", "b"], ranked_units, _pair_codes)
        lookups = [*lookups, spark.sparkContext.broadcast(_Pairs(ranked, rest))]
        starts = levels[-1].select(F.col("code").alias("a"), "lang", "phrase")
        ends = levels[-1].select(F.col("code").alias("b"), "last")
        levels.append(coded.join(starts, "a").join(ends, "b")
                      .withColumn("phrase", F.concat_ws(" ", "phrase", "last")).checkpoint())
    totals = words.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    return _strongest(_scored(levels, totals, covered_percent), keep)


def _coded(frequent: DataFrame, key: list[str], ranked_units: int, hashed) -> tuple[DataFrame, pa.Table, np.ndarray | None]:
    """Give frequent units their codes: the coded units, the ranked ones in order, and a filter for the others."""
    ranked = frequent.orderBy(F.desc("f"), *key).limit(ranked_units).select(*key).toArrow()
    ranks = F.broadcast(frequent.sparkSession.createDataFrame(
        ranked.append_column("code", pa.array(range(ranked.num_rows), pa.int64()))))
    coded = frequent.join(ranks, key)
    if ranked.num_rows < ranked_units:
        return coded, ranked, None
    others = frequent.join(ranks, key, "left_anti").withColumn("code", F.pandas_udf(hashed, "long")(*key)).checkpoint()
    bit = F.pmod("code", F.lit(FILTER_BITS)) + 1  # bitmaps count from 1
    rest = np.zeros(FILTER_BITS // 8, "uint8")
    for number, bits in (others.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
                         .toLocalIterator()):
        rest[(number - 1) * len(bits):number * len(bits)] = np.frombuffer(bits, "uint8")
    return coded.unionByName(others), ranked, rest


def _word_codes(langs: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([_word_code(lang, word.encode()) for lang, word in zip(langs, words)], dtype="int64")


def _pair_codes(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_unranked(_mixed(a.to_numpy(), b.to_numpy())))


def _known_words(ranked: pa.Table, rest: np.ndarray | None) -> dict[str | None, _Known]:
    known: dict[str, dict[bytes, int]] = defaultdict(dict)
    for rank, (lang, word) in enumerate(zip(ranked["lang"].to_pylist(), ranked["phrase"].to_pylist())):
        known[lang][word.encode()] = rank
    return {lang: _Known(lang, ranks, rest) for lang, ranks in known.items()} | {None: _Known("", {}, rest)}


def _pair_counter(known, lookups: list):
    """A task that counts the neighbouring units of one level: first code, second code and count."""
    overlap = len(lookups) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes = known.value.get(lang) or _Known(lang, {}, known.value[None].rest)
                for words in _words(text.as_py()):
                    gathered.append(np.fromiter(map(codes.__getitem__, words), "int64", len(words)))
                    size += len(words)
                    if size >= UNITS_AT_ONCE:
                        gathered = [np.concatenate(gathered)]
                        yield from rows(gathered[0])
                        gathered, size = [gathered[0][-overlap:]], 0
                gathered.append(np.array([-1]))
        if gathered:
            yield from rows(np.concatenate(gathered))

    def rows(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for lookup in lookups:
            codes = lookup.value.join(codes)
        for columns in count_pairs(codes):
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["a", "b", "f"])

    return counted


def _scored(levels: list[DataFrame], totals: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases that no longer one covers, each with the cut that gives the least score."""
    found = []
    for size, level in enumerate(levels[1:], 2):
        if size < len(levels):
            longer = (levels[size].select(F.explode(F.array("a", "b")).alias("code"), "f")
                      .groupBy("code").agg(F.max("f").alias("longer")))
            level = (level.join(longer, "code", "left")
                     .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("f"), F.lit(True))))
        found.append(level.select("lang", "phrase", F.col("f").alias("a"), F.lit(size).alias("size")))
    if not found:
        found = [levels[0].select("lang", "phrase", F.col("f").alias("a"), F.lit(1).alias("size")).limit(0)]
    parts = reduce(DataFrame.unionByName, [level.select("lang", "phrase", "f") for level in levels])
    cuts = (reduce(DataFrame.unionByName, found)
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"),
                          "second": F.expr("substring_index(phrase, ' ', cut - size)")})
            .join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("second"), F.col("f").alias("r")), ["lang", "second"])
            .join(totals, "lang"))
    wide = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r", "n")}
    score = F.call_function("div", 1000 * wide["a"] * wide["n"], wide["l"] * wide["r"])
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select("*", "least.*"))


def _strongest(scored: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
