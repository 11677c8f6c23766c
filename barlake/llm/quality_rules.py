"""Rule-based quality filter whose thresholds adapt to each language and source.

Fixed cut-offs that suit one language or source throw away good text of another.  Here
each measure of a document is compared with quantiles of the same measure in its own
language and source.  The quantiles come from sketches that are built per partition and
merged, so that a source of any size is summarised without being gathered.

Everything runs as DataFrame expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.binding import let
from barlake.llm.expressions import words
from barlake.session import ensure_checkpoint_dir

#: Measures that the adaptive rules look at, as shares of a text, with the least spread that
#: counts as normal; this keeps uniform groups from rejecting tiny deviations.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.02),
    "upper_share": ("n_upper / greatest(word_chars, 1)", 0.05),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.1),
    "duplicate_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.2),
}
#: Size of a quantile sketch: its rank error is about one over this number.
SKETCH_ACCURACY = 1000


def adaptive_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, spreads: float = 4.0,
                     id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns one row per row of ``docs``: the id column, ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word runs that occur more than
    once), ``base_failed`` and ``kept``.

    ``base_failed`` is set below ``min_words`` words or above ``max_repeat_percent`` per cent of
    repeated words.  Other documents are kept unless a measure lies more than ``spreads``
    spreads above the median of its language and source, a spread being the distance from
    the median to the upper quartile.

    NULL, empty and blank texts have no words and fail.  Documents without a language or
    source form groups of their own.  Repeated rows get equal results.  Other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = _measured(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                                     F.col(source_col).alias("source"), F.coalesce(text_col, F.lit("")).alias("text")))
    measured = (measured.withColumn("base_failed", (F.col("n_words") < min_words)
                                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
                .withColumns({name: F.expr(share) for name, (share, _) in MEASURES.items()}).checkpoint())
    quartiles = F.array(F.lit(0.5), F.lit(0.75))
    limits = (measured.where("NOT base_failed").groupBy("lang", "source")
              .agg(*[F.percentile_approx(name, quartiles, SKETCH_ACCURACY).alias(name) for name in MEASURES])
              .select("lang", "source", *[
                  (F.get(name, F.lit(0)) + spreads * F.greatest(F.get(name, F.lit(1)) - F.get(name, F.lit(0)), F.lit(least)))
                  .alias(f"{name}_limit") for name, (_, least) in MEASURES.items()]).checkpoint())
    normal = [F.col(name) <= F.col(f"{name}_limit") for name in MEASURES]
    verdict = normal[0]
    for rule in normal[1:]:
        verdict = verdict & rule
    return (measured.alias("d").join(limits.alias("l"), F.col("d.lang").eqNullSafe(F.col("l.lang"))
                                     & F.col("d.source").eqNullSafe(F.col("l.source")), "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & F.coalesce(verdict, F.lit(False))).alias("kept")))


def _measured(docs: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    both = F.struct(
        let(words(F.col("text")), lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        let(lines, lambda kept: F.struct(F.size(kept).alias("n_lines"), (
            F.size(kept) - F.size(F.array_distinct(kept))).alias("n_dup_lines"))).alias("l"),
        _count("[#*$%&|<>]").alias("n_symbols"), _count(r"\p{Lu}").alias("n_upper"))
    counts = ("w.n_words", "w.word_chars", "w.n_repeat_words", "l.n_lines", "l.n_dup_lines", "n_symbols", "n_upper")
    return docs.select("id", "lang", "source", both.alias("m")).select(
        "id", "lang", "source", *[F.col(f"m.{c}").cast("long").alias(c.rpartition(".")[2]) for c in counts])


def _count(pattern: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))


def _repeated_words(words: Column) -> Column:
    """Number of words covered by three-word runs that occur at least twice in ``words``.

    Sorting the runs by their hashes puts equal ones side by side.
    """
    def covered(hashes: Column) -> Column:
        runs = F.transform(F.slice(hashes, 1, F.size(hashes) - 2), lambda h, i: F.struct(
            F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.cast("long").alias("place")))
        return let(F.sort_array(runs), lambda ordered: _covered(_repeated_places(ordered)))

    return F.when(F.size(words) > 3, let(F.transform(words, lambda w: F.xxhash64(w)), covered)).otherwise(0)


def _repeated_places(ordered: Column) -> Column:
    """Positions, in order, of the runs whose hash also stands beside them in ``ordered``."""
    same = lambda run, i: run["hash"] == F.get(ordered, i)["hash"]
    repeated = F.filter(ordered, lambda run, i: same(run, i + 1) | same(run, i - 1))
    return F.sort_array(F.transform(repeated, lambda run: run["place"]))


def _covered(places: Column) -> Column:
    """Number of words in the three-word runs that start at ``places``."""
    three = F.lit(3).cast("long")
    return let(places, lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.coalesce(F.least(three, F.get(at, i + 1) - p), three)),
        F.lit(0).cast("long"), lambda total, new: total + new))
