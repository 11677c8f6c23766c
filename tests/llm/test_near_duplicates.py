import numpy as np
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.near_duplicates import drop_near_duplicates, fingerprint, near_duplicates


def smallest_reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Components by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_groups_match_all_pairs(odd_docs):
    rows = near_duplicates(odd_docs, 3, 3).collect()
    assert len(rows) == odd_docs.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows if r.doc_id is not None}
    wanted = smallest_reachable(prints, 3)
    assert all(r.component_id == wanted[r.doc_id] for r in rows if r.doc_id is not None)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert all(v == fingerprint((texts[i] or "").encode(), 3) for i, v in prints.items())


def test_crowded_index_finds_every_link(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**62, 3)
    flips = [sum(1 << int(b) for b in draw.choice(62, draw.integers(0, 5), replace=False)) for _ in range(900)]
    prints = {i: int(base[i % 3]) ^ flips[i] for i in range(900)}
    from barlake.llm.near_duplicates import _links

    distinct = {v: k for k, v in reversed(prints.items())}
    frame = spark.createDataFrame([(p, i) for p, i in distinct.items()], "print long, first_id long")
    found = {r.node: r.component for r in connected_components(_links(frame, 3), "a", "b").collect()}
    wanted = smallest_reachable({i: p for p, i in distinct.items()}, 3)
    assert all(found.get(i, i) == c for i, c in wanted.items())


def test_one_of_each_group_stays(odd_docs):
    groups = {r.doc_id: r.component_id for r in near_duplicates(odd_docs, 3, 3).collect()}
    kept = drop_near_duplicates(odd_docs, 3, 3)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted({c for i, c in groups.items() if i is not None})


def test_texts_of_repeated_ids_and_clashing_columns_survive(spark):
    """Invented texts: A and B share an id, and other columns carry names that the operator might use."""
    one, two = "a b c d e f", "some other words in a text"
    rows = [(3, one), (5, one), (5, two), (9, two), (7, None), (7, None), (None, "x y z"), (None, "x y z"), (None, "u v w")]
    docs = spark.createDataFrame([(*row, f"v{n // 2}", 1, 2) for n, row in enumerate(rows)],
                                 "doc_id long, text string, version string, key int, row int")
    kept = drop_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns
    found = sorted(((row.doc_id, row.text) for row in kept.collect()), key=str)
    assert found == sorted([(3, one), (5, two), (7, None), (None, "x y z"), (None, "u v w")], key=str)
    assert {row.version for row in kept.collect()} <= {f"v{n}" for n in range(5)}


def test_no_documents(no_docs):
    assert near_duplicates(no_docs, 3, 3).collect() == []
    assert drop_near_duplicates(no_docs, 3, 3).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links, "a", "b").collect()} == {0}


def test_long_texts_are_read_in_slices(monkeypatch):
    from barlake.llm import near_duplicates as module
    text = " ".join(f"w{n % 97}\n" for n in range(500)).encode()
    wanted = {words: fingerprint(text, words) for words in (1, 3, 600)}
    monkeypatch.setattr(module, "BYTES_AT_ONCE", 20)
    assert {words: fingerprint(text, words) for words in wanted} == wanted
