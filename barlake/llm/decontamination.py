"""Benchmark decontamination: find benchmark passages inside documents by winnowing.

Winnowing keeps, of every run of neighbouring word k-grams, the one with the smallest
hash.  Two texts that share a span as long as a whole run plus one k-gram keep the same
hash there, so joining the kept hashes finds every shared span of that length while
storing a fraction of the k-grams.  Documents with a match are then looked at closely: all their
windows are compared word for word with the windows of the benchmark.

Everything runs as DataFrame expressions.  Only hashes are exploded for all documents; texts are
read again, and moved, only for documents with a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.binding import let
from barlake.llm.sieve import sieved, without_keys
from barlake.session import ensure_checkpoint_dir

#: Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5,
                      id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Count, for every document, the words that lie in windows of benchmark items.

    A window is ``window_words`` consecutive words of an item; a shorter item is one window.
    Words are runs of digits, letters and non-ASCII characters; only A-Z are folded to
    lower case.  ``gram_words`` is the length of the hashed k-grams and at most
    ``window_words``.

    Returns one row per row of ``docs``: the id column, ``n_words``, ``n_hit`` (words inside
    an occurring window), ``items`` (sorted ids, as strings, of items with an occurring
    window) and ``contaminated``.  NULL, empty and wordless texts have no words and no hits;
    an item without an id makes hits but is not listed.  Repeated rows get equal results
    and repeated items count once per id.  Other columns are ignored.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("version"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    found = _hits(keyed, items, window_words, gram_words)
    return (keyed.select("id", "version", F.size(_words(F.col("text"))).cast("long").alias("n_words")).alias("d")
            .join(found.alias("f"), _same_text("d", "f"), "left")
            .select(F.col("d.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5,
                      id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs``, with all columns, without the documents that hold a window of an item."""
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("version"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    found = _hits(keyed, items, window_words, gram_words).select("version").checkpoint()
    return without_keys(docs, F.xxhash64(id_col, text_col), found)


def _same_text(one: str, two: str) -> Column:
    return F.col(f"{one}.id").eqNullSafe(F.col(f"{two}.id")) & (F.col(f"{one}.version") == F.col(f"{two}.version"))


def _hits(keyed: DataFrame, items: DataFrame, window_words: int, gram_words: int) -> DataFrame:
    """Documents with a benchmark window: (id, version, n_hit, items), one row per distinct text."""
    ensure_checkpoint_dir(keyed.sparkSession)
    items = items.select("item", _words(_folded(F.col("text"))).alias("words")).where("size(words) > 0")
    short = sorted(r[0] for r in items.select(F.size("words")).distinct().where(f"size(words) < {window_words}").collect())
    sized = F.least(F.size("words"), F.lit(window_words))
    windows = (items.select("item", F.explode(_runs(F.col("words"), sized)).alias("window"))
               .groupBy("window").agg(F.collect_set("item").alias("items")))
    marks = items.select(F.explode(_kept_hashes(F.col("words"), window_words, gram_words, short)).alias("mark")).distinct()

    matches = (keyed.select("id", "version", F.explode(
                   _kept_hashes(_words(_folded(F.col("text"))), window_words, gram_words, short)).alias("mark"))
               .join(marks, "mark").select("version").distinct().checkpoint())
    likely = sieved(keyed, F.col("version"), matches).where("likely").select("row.*")
    lengths = F.explode(F.array(*map(F.lit, sorted({window_words, *short})))).alias("length")
    suspects = likely.join(matches, "version", "left_semi").select("id", "version", _words(_folded(F.col("text"))).alias("words"), lengths)
    inside = suspects.select("id", "version", "length", F.posexplode(let(F.col("words"), lambda words: F.when(
        F.size(words) >= F.col("length"), _runs(words, F.col("length"))))).alias("start", "window"))
    shared = sieved(inside, F.xxhash64("window"), windows.select(F.xxhash64("window").alias("key"))).where("likely").select("row.*")
    return (shared.join(windows, "window").groupBy("id", "version")
            .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("id", "version", _covered("spans").alias("n_hit"), "items"))


def _folded(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _runs(words: Column, length: Column) -> Column:
    """All runs of ``length`` words, joined by spaces."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                       lambda i: F.array_join(F.slice(words, i, length), " "))


def _kept_hashes(words: Column, window: int, gram: int, short: list[int]) -> Column:
    """The winnowed k-gram hashes of a text, and all hashes of the lengths in ``short``.

    Items shorter than a window fall below the span that winnowing guarantees to find, so
    every run of their length is kept; most benchmarks have none.
    """
    run = window - gram + 1

    def smallest(grams: Column) -> Column:
        return F.when(F.size(grams) >= run, F.transform(
            F.sequence(F.lit(0), F.size(grams) - run),
            lambda i: F.least(*[F.get(grams, i + k) for k in range(run)]) if run > 1 else F.get(grams, i))
        ).otherwise(F.array().cast("array<bigint>"))

    return let(_hashes(words), lambda hashes: F.array_distinct(F.concat(
        let(_gram_hashes(hashes, gram), smallest), *[_gram_hashes(hashes, n) for n in short])))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _gram_hashes(hashes: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; ``hashes`` must be a bound variable or column."""
    grams = F.transform(F.sequence(F.lit(0), F.size(hashes) - length),
                        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))
    return F.when(F.size(hashes) >= length, grams).otherwise(F.array().cast("array<bigint>"))


def _covered(spans: str) -> Column:
    """Number of words covered by sorted (start, length) spans."""
    zero = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(spans, zero, lambda done, span: F.struct(
        F.greatest(done["reach"], span["start"] + span["length"]).alias("reach"),
        (done["hit"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(done["reach"], span["start"]))
         ).alias("hit")), lambda done: done["hit"])
