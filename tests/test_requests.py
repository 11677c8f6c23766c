"""Streams over dashboard requests against plain walks, for any arrival order within the allowed lateness."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from barlake import schemas
from barlake.streaming.requests import (FeedStore, end_feed, freshness_table, start_freshness_stream, start_visit_stream,
                                        visits_table)

UTC = dt.timezone.utc
START = dt.datetime(2025, 11, 3, tzinfo=UTC)


def _in_pieces(rows, at, n, lateness=3000):
    """Rows in an order in which none comes more than ``lateness`` seconds late, cut into ``n`` pieces."""
    draw = random.Random(n)
    rows = sorted(rows, key=lambda row: row[at] + dt.timedelta(seconds=draw.randint(0, lateness)))
    size = -(-len(rows) // n)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def _requests():
    draw, rows, at = random.Random(2), [], START
    for number in range(400):
        at += dt.timedelta(seconds=draw.choice([5, 60, 240, 900]))
        rows.append((number, f"s{draw.randint(0, 8)}", at, draw.choice(["AAA", "aaa", "BBB", None, "ZZZ"]), "x", None))
    last = rows[-1][2]
    # Pauses of exactly 30 minutes, which join, and of a microsecond more, which part.
    edge = last + dt.timedelta(minutes=30)
    rows += [(900, "edge", last, "AAA", None, None), (901, "edge", edge, "BBB", None, None),
             (902, "edge", edge + dt.timedelta(minutes=30, microseconds=1), None, None, None)]
    return rows


def _visits(rows):
    found, open_visits = [], {}
    for _, session, at, ticker, *_ in sorted(rows, key=lambda row: row[2]):
        visit = open_visits.get(session)
        if visit is None or at - visit[2] > dt.timedelta(minutes=30):
            visit = open_visits[session] = [session, at, at, 0, set()]
            found.append(visit)
        visit[2], visit[3] = at, visit[3] + 1
        visit[4] |= {ticker} - {None}
    return sorted((session, start, end, n, len(tickers)) for session, start, end, n, tickers in found)


def _plain(rows):
    return sorted(tuple(value.astimezone(UTC) if isinstance(value, dt.datetime) else value for value in row) for row in rows)


@pytest.mark.parametrize("pieces", [1, 5])
def test_visits_equal_a_plain_walk(spark, workdir, pieces):
    rows, store, source = _requests(), FeedStore(f"{workdir}/feed"), f"{workdir}/requests"
    for number, piece in enumerate(_in_pieces(rows, 2, pieces)):
        spark.createDataFrame(piece, schemas.REQUESTS).coalesce(1).write.mode("append").parquet(source)
        if number % 2:  # a restart between two pieces
            start_visit_stream(spark, source, store, files_per_batch=1).awaitTermination()
    start_visit_stream(spark, source, store, files_per_batch=1).awaitTermination()
    before = visits_table(spark, store).count()
    end_feed(spark, store, rows[-1][2])
    start_visit_stream(spark, source, store).awaitTermination()
    found = visits_table(spark, store).collect()
    assert before < len(found) and _plain(found) == _visits(rows)


@pytest.mark.parametrize("pieces", [1, 4])
def test_freshness_equals_a_plain_search(spark, workdir, pieces):
    draw, rows, store = random.Random(6), _requests(), FeedStore(f"{workdir}/feed")
    fetches = []
    for number in range(60):
        at = START + dt.timedelta(seconds=draw.randint(-100_000, 150_000))
        fetches += [(START, 1.0, 1.0, 1.0, 1.0, 1.0, draw.choice(["AAA", "BBB", "CCC"]), number, at)] * draw.randint(1, 3)
    fetches += [(START, 1.0, 1.0, 1.0, 1.0, 1.0, "AAA", 99, rows[0][2])]
    for request, landed in zip(_in_pieces(rows, 2, pieces), _in_pieces(fetches, 8, pieces)):
        spark.createDataFrame(request, schemas.REQUESTS).coalesce(1).write.mode("append").parquet(f"{workdir}/requests")
        spark.createDataFrame(landed, schemas.LANDING).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
    run = lambda: start_freshness_stream(spark, f"{workdir}/requests", f"{workdir}/landing", store, files_per_batch=1).awaitTermination()
    run()
    end_feed(spark, store, max(rows[-1][2], max(fetch[8] for fetch in fetches)))
    run()
    wanted = []
    for number, _, at, ticker, *_ in rows:
        near = {(fetch[7], fetch[8]) for fetch in fetches if fetch[6] == ticker and dt.timedelta(0) <= at - fetch[8] <= dt.timedelta(hours=24)}
        last = max((moment for _, moment in near), default=None)
        wanted.append((number, len(near), last, last and (at - last) // dt.timedelta(seconds=1)))
    found = freshness_table(spark, store).select("request_id", "n_fetches", "last_fetched_at", "age_seconds").collect()
    assert _plain(found) == wanted


def test_many_fetches_leave_one_row_per_request(spark, workdir):
    asked = [(number, "s", START + dt.timedelta(hours=7 * number), "AAA", None, None) for number in range(6)]
    # Fetch 0 occurs at several times, but is one fetch.
    fetches = [(START, 1.0, 1.0, 1.0, 1.0, 1.0, "AAA", number % 50, START + dt.timedelta(minutes=20 * number)) for number in range(100)]
    spark.createDataFrame(asked, schemas.REQUESTS).write.parquet(f"{workdir}/requests")
    spark.createDataFrame(fetches, schemas.LANDING).write.parquet(f"{workdir}/landing")
    store = FeedStore(f"{workdir}/feed")
    run = lambda: start_freshness_stream(spark, f"{workdir}/requests", f"{workdir}/landing", store).awaitTermination()
    run()
    end_feed(spark, store, asked[-1][2])
    run()
    day = dt.timedelta(hours=24)
    wanted = {number: len({fetch[7] for fetch in fetches if dt.timedelta(0) <= at - fetch[8] <= day}) for number, _, at, *_ in asked}
    stored = spark.read.parquet(store.path("answers")).collect()
    assert len(stored) == len(asked)
    assert {row.request_id: row.n_fetches for row in stored} == wanted
