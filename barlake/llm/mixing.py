"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source are packed, in a fixed document order, into blocks of equal
length; sources that give few words have shorter blocks, so that whole blocks come near the target.  The output is a row of slots, dealt over shards of equal size, and each slot takes
one block.  How many slots of a shard go to which source is drawn at random in proportion
to the targets: a multinomial draw, held to the targets over all shards, which keeps small
sources from missing theirs by chance.  The n-th slot of a source takes the n-th block of a
pseudorandom permutation of its blocks, starting over with another permutation when all
are taken.  All draws are hashes of the seed and the position, so reruns agree and a lost
task can be recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.expressions import words
from barlake.llm.running_totals import with_starts
from barlake.session import ensure_checkpoint_dir

#: Slots per output shard, rounds of a permutation, and cells in which the slots look up
#: their source.
SHARD_SLOTS = 1024
ROUNDS = 8
CELLS = 1024
#: Least number of blocks that a source's target is made of, if it has as many words.
LEAST_BLOCKS = 64
#: A whole document, in the unit that shares of documents are added up in.
_WHOLE = 1_000_000


def mix_sources(docs: DataFrame, weights: Sequence[float], max_repeats: int, block_words: int, seed: int,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Count the words that a weighted mix of all sources takes from each document.

    The mix is as large as all documents together; ``source_targets`` says what each source
    gives.  Returns one row per row of ``docs``: the id and source columns, ``size`` (words),
    ``source_size``, ``target`` (words asked of its source) and ``taken`` (words the mix takes
    from the document, repeats counted), which never exceeds ``max_repeats`` times ``size``.

    NULL, empty and blank texts have size zero and are never taken.  Documents without a
    source form a source of their own.  Repeated rows count separately.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.size(words(F.col(text_col))).cast("long").alias("size")).checkpoint()
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("target") / LEAST_BLOCKS))).cast("long")
    sources = (source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
               .withColumn("length", length).withColumn("blocks", F.ceil(F.col("source_size") / F.col("length"))).checkpoint())
    times = draw_blocks(sources, seed).groupBy("source", "block").agg(F.count("*").alias("times"))

    known = sources.select(F.col("source").alias("of"), "source_size", "target", "length")
    packed = (with_starts(sized, "source", F.col("size"), ["id", "size"])
              .join(known, F.col("source").eqNullSafe(F.col("of"))))
    covered = F.expr("sequence(start div length, (start + size - 1) div length)")
    pieces = packed.select("*", F.explode_outer(F.when(F.col("size") > 0, covered)).alias("at"))
    overlap = (F.least(F.col("start") + F.col("size"), (F.col("at") + 1) * F.col("length"))
               - F.greatest(F.col("start"), F.col("at") * F.col("length")))
    return (pieces.alias("p").join(times.alias("t"), (F.col("at") == F.col("block"))
                                   & F.col("p.source").eqNullSafe(F.col("t.source")), "left")
            .groupBy("p.source", "bucket", "place", "id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(overlap * F.col("times")), F.lit(0)).cast("long").alias("taken"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], max_repeats: int, block_words: int, seed: int,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as whole documents: ``docs``, each row as often as the mix takes it.

    The share of a document that the mix takes is rounded to whole copies.  What rounding adds or
    drops is made up by the source's next document of similar size, so the sources keep their
    targets.  Rows that agree in id and text get the average of their copies.
    """
    key = F.xxhash64(id_col, text_col)
    taken = mix_sources(docs.select(key.alias("key"), F.col(text_col).alias("text"), F.col(source_col).alias("source")),
                        weights, max_repeats, block_words, seed, "key").where("size > 0")
    shares = taken.select("key", "source", "size", F.expr(f"taken * {_WHOLE} div size").alias("share")).checkpoint()
    laid = with_starts(shares, "source", F.col("share"), ["size", "key"])
    copies = F.expr(f"(start + share + {_WHOLE // 2}) div {_WHOLE} - (start + {_WHOLE // 2}) div {_WHOLE}")
    wanted = (laid.groupBy(F.col("key").alias("_key")).agg(F.round(F.avg(copies)).cast("int").alias("_copies"))
              .where("_copies > 0"))
    return (docs.join(wanted, key == F.col("_key"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target``, the words each source gives, to rows of (source, source_size).

    Sources are ordered by code point, NULL last, and get ``weights`` in turn, repeating.
    The targets add up to all sizes.  None exceeds ``max_repeats`` times its source's size;
    what a source cannot give is shared among the others by weight until none is above.

    A source reaches its limit before another if its limit is lower in proportion to its
    weight.  In that order, each source's level is what would be left per unit of weight if
    all before it gave their limit; the highest level is the one at which all is given.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy("fills_at", "turn")
    given = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("turn", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights)))
            .withColumn("most", F.col("source_size") * max_repeats)
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - given) / open_weight)
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target")))


def draw_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """Deal blocks into output slots: (shard, slot, source, block), one row per slot.

    ``sources`` has one row per source with its size, ``target`` and number of ``blocks``.
    """
    asked = F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0)
    before = Window.partitionBy().orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sources.select("source", "blocks", asked.cast("long").alias("slots"))
              .withColumn("low", F.coalesce(F.sum("slots").over(before), F.lit(0))).where("slots > 0"))
    total = ranges.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    width = total // CELLS + 1
    ranges = ranges.select("*", F.explode(F.expr(f"sequence(low div {width}, (low + slots - 1) div {width})")).alias("cell"))
    ticket = _permuted(F.col("id"), F.lit(total), F.lit(seed))
    slots = sources.sparkSession.range(total).withColumn("ticket", ticket).withColumn("cell", F.expr(f"coalesce(ticket div {width}, 0)"))
    nth = F.col("ticket") - F.col("low")
    block = _permuted(nth % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source", F.expr("(ticket - low) div blocks")))
    return (slots.hint("merge").join(ranges, "cell").where("ticket >= low AND ticket < low + slots")
            .select(F.expr(f"id div {SHARD_SLOTS}").alias("shard"), F.col("id").alias("slot"), "source", block.alias("block")))


def _permuted(position: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 sends ``position``.

    Each round pairs every position with its mirror image around a random centre; a hash of
    the pair decides whether the two swap.  The result is never NULL; the fallback says so
    to the optimiser, which else tests it by computing it once more.
    """
    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        return F.when(F.xxhash64(key, turn, F.greatest(x, mirror)) % 2 == 0, mirror).otherwise(x)

    return F.coalesce(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), position, swap), F.lit(0))
