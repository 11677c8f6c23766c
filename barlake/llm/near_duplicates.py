"""Near-duplicate documents: SimHash fingerprints in a Gray-order hierarchical index.

A fingerprint condenses a document's word shingles to 64 bits, so that similar texts
differ in few bits.  The index finds all pairs within a small bit distance:

* Two fingerprints that differ in at most ``d`` bits agree on at least one of ``d + 1``
  blocks of bits.  Each fingerprint is filed once per block, rotated so that this block
  leads; all fingerprints with the same leading block hang below one upper node.
* Below it they are sorted by their rank in the Gray code, which puts fingerprints with
  shared bits next to each other, and are cut into leaves, and runs of leaves into inner
  nodes.  Leaves and nodes keep the bits that all fingerprints below them share.
* Two nodes whose shared bits already differ in more than ``d`` places are pruned as a
  whole.  The differences of the others are passed down to their leaves, which add those in
  the bits that only they share; within the leaves that remain, members that differ too much
  from the other leaf's shared bits are dropped before the remaining pairs are compared.

Leaves are cut from a range-partitioned sort, and compared by pairs of inner nodes, so one
crowded block spreads over many tasks.  Linked members are reduced to one link per member or pair of sub-groups, never
to all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.sieve import sieved, without_keys
from barlake.session import ensure_checkpoint_dir

HASH_SEED = 42
#: Fingerprints per leaf of the index, and shingles whose bits are counted at a time.
LEAF_SIZE = 256
#: Leaves per inner node.
NODE_LEAVES = 32
COUNTED_AT_ONCE = 1 << 15
#: Bytes of a text that are split into words at a time.
BYTES_AT_ONCE = 1 << 20
_SPACE = re.compile(rb"\s")

_LEAVES = ("block int, branch long, node long, first long, shared long, pattern long, "
           "prints array<long>, ids array<long>, groups array<long>")


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and group those linked by near-equal fingerprints.

    Returns one row per row of ``docs``: the id column, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links of at most
    ``max_distance`` differing bits, the row's own included.

    Words are split at ASCII white space after lower-casing A-Z.  A text with fewer words
    than a shingle counts as one shingle; a NULL, empty or blank text has fingerprint zero
    and is linked like any other.  Repeated rows get equal results.  A row without an id
    keeps its fingerprint but makes no links; it takes the component of documents with the
    same fingerprint, or NULL if there are none.  Other columns are ignored.
    """
    return (_grouped(docs, shingle_words, max_distance, id_col, text_col)
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    "component_id"))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str) -> DataFrame:
    """Id, hash of id and text, fingerprint and component of every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    signed = (docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("version"),
                          F.col(text_col).cast("binary").alias("text"))
              .select("id", "version", _fingerprints(shingle_words)("text").alias("print")).checkpoint())
    distinct = signed.groupBy("print").agg(F.min("id").alias("first_id")).checkpoint()
    links = _links(distinct.where("first_id IS NOT NULL"), max_distance)
    groups = (distinct.join(connected_components(links, "a", "b"), F.col("first_id") == F.col("node"), "left")
              .select("print", F.coalesce("component", "first_id").alias("component_id")))
    return signed.join(groups, "print", "left")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, with all columns, with one document of each group of near duplicates.

    The document with the smallest id stays.  Where rows repeat an id, each text of it is judged by
    itself, so a text only goes if a similar one stays.  Equal rows, and rows without an id that
    have the same text, stay once.
    """
    rows = (_grouped(docs, shingle_words, max_distance, id_col, text_col)
            .groupBy("version").agg(F.max(F.coalesce(F.col("id") != F.col("component_id"), F.lit(False))).alias("repeat"),
                                    F.count("*").alias("n")).checkpoint())
    version = F.xxhash64(id_col, text_col)
    kept = without_keys(docs, version, rows.where("repeat").select("version"))
    copied = sieved(kept, version, rows.where("NOT repeat AND n > 1").select("version"))
    once = copied.where("likely").groupBy("key").agg(F.first("row").alias("row"))
    return copied.where("NOT likely").select("row.*").unionByName(once.select("row.*"))


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is set if more than half of the shingle hashes set it."""
    counts, total, words = np.zeros(64, dtype=np.int64), 0, []
    for part in _slices(text or b""):
        words += part.lower().split()
        if len(words) >= shingle_words:
            total += _count_bits(zip(*(words[i:] for i in range(shingle_words))), counts)
            words = words[len(words) - shingle_words + 1:]
    if not total:
        total = _count_bits([words] if words else [], counts)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _slices(text: bytes) -> Iterator[bytes]:
    """Parts of a text, cut at white space, so that memory does not follow its length."""
    begin = 0
    while begin < len(text):
        space = _SPACE.search(text, begin + BYTES_AT_ONCE)
        end = space.start() if space else len(text)
        yield text[begin:end]
        begin = end


def _count_bits(runs: Iterable[Iterable[bytes]], counts: np.ndarray) -> int:
    """Add the bits set in the hashes of all runs of words to ``counts``; the number of runs."""
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[start:start + COUNTED_AT_ONCE].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return len(hashes)


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return prints


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between ids that connect every group of near-equal fingerprints."""
    blocks, width = max_distance + 1, 64 // (max_distance + 1)
    rotated = F.explode(F.array(*[
        F.struct(F.lit(b).alias("block"),
                 (F.shiftleft("print", b * width).bitwiseOR(F.shiftrightunsigned("print", 64 - b * width))
                  if b else F.col("print")).alias("rotated"))
        for b in range(blocks)])).alias("filed")
    filed = (prints.select("first_id", rotated)
             .select("first_id", "filed.*").withColumn("rank", _gray_rank(F.col("rotated"))))
    leaves = (filed.repartitionByRange("block", "rank").sortWithinPartitions("block", "rank")
              .mapInArrow(_leaf_builder(width, max_distance), _LEAVES).checkpoint())

    inside = leaves.select(F.explode(F.arrays_zip("ids", "groups")).alias("m")).select(
        F.col("m.ids").alias("a"), F.col("m.groups").alias("b")).where("a != b")
    # The shared bits of a node: those in which the least and the greatest pattern below it agree.
    lowest, highest = F.bit_and("pattern"), F.bit_or(F.col("pattern").bitwiseOR(F.bitwise_not("shared")))
    nodes = leaves.groupBy("block", "branch", "node").agg(
        lowest.alias("pattern"), F.bitwise_not(lowest.bitwiseXOR(highest)).alias("shared")).checkpoint()

    def common(one: str, two: str):
        return F.col(f"{one}.shared").bitwiseAND(F.col(f"{two}.shared"))

    def differences(one: str, two: str):
        return F.col(f"{one}.pattern").bitwiseXOR(F.col(f"{two}.pattern"))

    so_far = F.bit_count(differences("m", "n").bitwiseAND(common("m", "n")))
    near = (nodes.alias("m").join(nodes.alias("n"), (F.col("m.block") == F.col("n.block")) & (F.col("m.branch") == F.col("n.branch"))
                                  & (F.col("m.node") <= F.col("n.node")) & (so_far <= max_distance))
            .select(F.col("m.block").alias("near_block"), F.col("m.node").alias("low"), F.col("n.node").alias("high"),
                    common("m", "n").alias("known"), so_far.alias("so_far")))
    added = F.bit_count(differences("one", "two").bitwiseAND(common("one", "two")).bitwiseAND(F.bitwise_not("known")))
    pairs = (near.join(leaves.alias("one"), (F.col("near_block") == F.col("one.block")) & (F.col("low") == F.col("one.node")))
             .join(leaves.alias("two"), (F.col("near_block") == F.col("two.block")) & (F.col("high") == F.col("two.node"))
                   & (F.col("one.first") < F.col("two.first")) & (F.col("so_far") + added <= max_distance)))
    across = pairs.select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("one", "two")
                            for c in ("prints", "groups", "shared", "pattern")]
                          ).mapInArrow(_leaf_matcher(max_distance), "a long, b long")
    return inside.unionByName(across)


def _gray_rank(code):
    """Position of a code word in the Gray code: each bit XORed with all bits above it."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _leaf_builder(width: int, max_distance: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, block, prints, rank = (batch.column(c).to_numpy() for c in ("first_id", "block", "rotated", "rank"))
            bits, branch = prints.view(np.uint64), prints.view(np.uint64) >> np.uint64(64 - width)
            new = np.r_[True, (block[1:] != block[:-1]) | (branch[1:] != branch[:-1])]
            at = np.arange(len(ids))
            new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % LEAF_SIZE == 0
            starts, leaf = np.flatnonzero(new), np.cumsum(new)
            # Inner nodes: runs of leaves below the same upper node, named by the first rank in them.
            other = np.r_[True, (block[starts][1:] != block[starts][:-1]) | (branch[starts][1:] != branch[starts][:-1])]
            number = np.arange(len(starts))
            begun = np.maximum.accumulate(np.where(other, number, 0))
            node = rank[starts][begun + (number - begun) // NODE_LEAVES * NODE_LEAVES]
            low, high = np.bitwise_and.reduceat(bits, starts), np.bitwise_or.reduceat(bits, starts)
            ends, left, right = np.r_[starts[1:], len(ids)], [], []
            for step in range(1, int((ends - starts).max())):
                at = np.flatnonzero(leaf[step:] == leaf[:-step])
                at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_distance]
                left.append(at)
                right.append(at + step)
            groups = _smallest_linked(ids, left, right)
            offsets = np.r_[starts, len(ids)].astype(np.int32)
            listed = [pa.ListArray.from_arrays(offsets, x) for x in (prints, ids, groups)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[starts]), pa.array(branch[starts].astype(np.int64)), pa.array(node), pa.array(rank[starts]),
                 pa.array((~(low ^ high)).view(np.int64)), pa.array(low.view(np.int64)), *listed],
                names=["block", "branch", "node", "first", "shared", "pattern", "prints", "ids", "groups"])

    return build


def _smallest_linked(ids: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For each position, the smallest id among those connected by the linked positions."""
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    root = np.arange(len(ids))
    if left:
        a, b = place[np.concatenate(left)], place[np.concatenate(right)]
        while (root[a] != root[b]).any():
            low, hooked = np.minimum(root[a], root[b]), root.copy()
            np.minimum.at(hooked, root[a], low)
            np.minimum.at(hooked, root[b], low)
            while (hooked[hooked] != hooked).any():
                hooked = hooked[hooked]
            root = hooked[root]
    return ids[order[root[place]]]


def _leaf_matcher(max_distance: int):
    def near(prints: np.ndarray, shared: int, pattern: int) -> np.ndarray:
        return np.bitwise_count((prints ^ pattern) & shared) <= max_distance

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), dtype=np.int64)]
            masks = {c: batch.column(c).to_numpy().view(np.uint64)
                     for c in ("one_shared", "one_pattern", "two_shared", "two_pattern")}
            for i in range(batch.num_rows):
                one, two = (batch.column(f"{side}_prints")[i].values.to_numpy().view(np.uint64)
                            for side in ("one", "two"))
                a = np.flatnonzero(near(one, masks["two_shared"][i], masks["two_pattern"][i]))
                b = np.flatnonzero(near(two, masks["one_shared"][i], masks["one_pattern"][i]))
                x, y = np.nonzero(np.bitwise_count(one[a][:, None] ^ two[b][None, :]) <= max_distance)
                if len(x):
                    ends = [batch.column(f"{side}_groups")[i].values.to_numpy()[k]
                            for side, k in (("one", a[x]), ("two", b[y]))]
                    found.append(np.unique(np.stack(ends, axis=1), axis=0))
            links = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())],
                                             names=["a", "b"])

    return match
