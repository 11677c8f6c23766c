import random
from collections import defaultdict

from pyspark.sql import functions as F

from barlake.llm.mixing import draw_blocks, mix_sources, mixed_documents, source_targets
from barlake.llm.sharding import balanced_shards, merge_partitions

MIX = dict(weights=(5, 2, 1), max_repeats=3, block_words=8, seed=4)


def test_targets_are_capped_and_shared(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0, None: 300}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3)
    found = {r.source: r.target for r in rows.collect()}
    total, weights, capped = sum(sizes.values()), dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}
    while True:  # shares what sources cannot give until none is above its limit
        rest = [s for s in sizes if s not in capped]
        level = (total - sum(capped.values())) / sum(weights[s] for s in rest)
        over = {s: 3 * sizes[s] for s in rest if weights[s] * level > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    assert all(abs(found[s] - capped.get(s, weights[s] * level)) < 1e-6 for s in sizes)


def test_mix_meets_targets(odd_docs):
    rows = mix_sources(odd_docs, **MIX).collect()
    assert len(rows) == odd_docs.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(odd_docs.repartition(5), **MIX).collect()))


def test_small_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame([(n, "w " * 30, f"s{n % 9}") for n in range(27)], "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    for row in mix_sources(docs, weights=(5, 2, 1), max_repeats=3, block_words=64, seed=20).collect():
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert len(target) == 9 and all(abs(taken[source] - target[source]) <= 2 for source in target)


def test_every_slot_gets_a_block(spark):
    sources = spark.createDataFrame([("a", 80, 240.0, 10), (None, 800, 320.0, 100)],
                                    "source string, source_size long, target double, blocks long")
    rows = draw_blocks(sources, 3).collect()
    assert sorted(r.slot for r in rows) == list(range(70))
    times = defaultdict(int)
    for r in rows:
        times[r.source, r.block] += 1
    assert all(times["a", b] == 3 for b in range(10)) and max(v for (s, _), v in times.items() if s is None) == 1


def test_whole_documents_follow_the_mix(odd_docs, no_docs):
    mixed = mixed_documents(odd_docs, **MIX)
    assert mixed.columns == odd_docs.columns
    assert mixed.groupBy("doc_id").count().where("doc_id BETWEEN 4 AND 399 AND count > 3").count() == 0
    assert mixed_documents(no_docs, **MIX).count() == 0


def test_shards_are_balanced_and_gapless(odd_docs, no_docs):
    rows = balanced_shards(odd_docs.where("doc_id <> 403"), 4).collect()
    shards, texts = defaultdict(list), {r.doc_id: r.text or "" for r in odd_docs.collect()}
    where = defaultdict(set)
    for r in rows:
        shards[r.shard].append(r)
        where[texts[r.doc_id]].add(r.shard)
        assert r.size == len(texts[r.doc_id].encode()) + 1
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    copies = sum(r.size for r in rows if texts[r.doc_id] == texts[0])
    sums = [sum(r.size for r in s) for s in shards.values()]
    assert max(sums) <= max(copies, sum(sums) / 4 + 50)
    assert balanced_shards(no_docs, 4).count() == 0


def test_differencing_beats_round_robin():
    draw = random.Random(2)
    sizes = [[draw.randint(1, 10_000)] for _ in range(500)]
    sums = [0] * 16
    for size, shard in zip(sizes, merge_partitions(sizes, 16)):
        sums[shard[0]] += size[0]
    assert max(sums) - min(sums) <= 20


def test_many_batches_merge_to_one(spark, monkeypatch):
    from barlake.llm import sharding

    monkeypatch.setattr(sharding, "BATCH_ITEMS", 100)
    items = spark.range(2000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 977 + 1).alias("size"))
    sums = [r[1] for r in sharding.difference(items, "key", "size", 8).join(items, "key").groupBy("shard")
            .agg(F.sum("size")).collect()]
    assert len(sums) == 8 and max(sums) - min(sums) <= 20
