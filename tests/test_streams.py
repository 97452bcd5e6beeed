"""Streaming jobs: decoded messages and distinct counts against DuckDB,
restarts that add nothing, the drain's promise and published messages."""

import json

import pytest

from talentlake.plans import streams as s
from talentlake.plans.postings import unify_postings
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_read_job_events_matches_duckdb_and_restarts_cleanly(spark, request, which):
    d = request.getfixturevalue(which)
    first = s.read_job_events(spark, d)
    n = assert_same(first, duck(d), s.READ_JOB_EVENTS_SQL)
    assert s.read_job_events(spark, d).count() == n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_event_counts_match_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(s.stream_job_event_counts(spark, d), duck(d), s.STREAM_JOB_EVENT_COUNTS_SQL)
    assert_same(s.stream_job_event_counts(spark, d), duck(d), s.STREAM_JOB_EVENT_COUNTS_SQL)


def test_drain_takes_earliest_valid_events(spark, small_dir):
    got = s.drain_job_events(spark, small_dir).collect()
    valid = s.read_job_events(spark, small_dir).where("valid")
    assert len(got) == min(5, valid.count())
    assert len({(r["partition"], r["offset"]) for r in got}) == len(got)
    for p in {r["partition"] for r in got}:
        mine = sorted(r["offset"] for r in got if r["partition"] == p)
        first = [r["offset"] for r in valid.where(f"partition = {p}").orderBy("offset").limit(len(mine)).collect()]
        assert mine == first


def test_published_messages_carry_every_posting_once(spark, small_dir):
    msgs = s.publish_job_events(spark, small_dir)
    again = s.publish_job_events(spark, small_dir)
    rows = msgs.collect()
    assert again.count() == len(rows)
    assert {(r["topic"], r["key"]) for r in rows} == {("job_market_events", None)}
    parsed = [json.loads(r["value"]) for r in rows]
    assert all(set(p) == {"event_type", "job_id", "title", "company", "salary", "location", "timestamp"} for p in parsed)
    unified = unify_postings(spark, small_dir).collect()
    want = sorted((u["job_id"], u["job_title"], u["salary_amount"]) for u in unified)
    have = sorted((p["job_id"], p["title"], p["salary"]) for p in parsed)
    assert have == want


def test_event_counts_with_one_partition_far_behind(spark, tmp_path):
    # made-up messages by micro-batch: the third is 20 days behind, the last a late retry
    import datetime as dt

    from talentlake.streaming.job_events import MESSAGE_SCHEMA, add_new_events, decode, event_counts

    def message(n, days):
        at = dt.datetime(2024, 10, 1) + dt.timedelta(days=days)
        return ("t", 0, n, at, json.dumps({"event_type": "x", "job_id": str(n), "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ")}))

    retry = message(1, 25)
    batches = [[retry], [message(2, 25), message(3, 26), ("t", 0, 8, None, "{bad")], [message(4, 5)], [(*retry[:2], 9, dt.datetime(2024, 11, 5), retry[4])]]
    for number in (0, 1, 2, 2, 3):  # the third batch is replayed
        seen = add_new_events(decode(spark.createDataFrame(batches[number], MESSAGE_SCHEMA)), str(tmp_path / "seen"), number)
    assert {(r["event_type"], r["day"].day, r["events"]) for r in event_counts(seen).collect()} == {("x", 26, 2), ("x", 27, 1), ("x", 6, 1)}


def test_postings_that_arrive_later_are_published(spark, small_dir, tmp_path):
    postings = spark.read.parquet(f"{small_dir}/job_postings.parquet")
    path = str(tmp_path / "job_postings.parquet")
    counts = []
    for part in (postings.where("pmod(hash(job_id), 2) = 0"), postings.where("pmod(hash(job_id), 2) = 1"), None):
        if part is not None:
            part.write.mode("append").parquet(path)
        counts.append((s.publish_job_events(spark, str(tmp_path)).count(), unify_postings(spark, str(tmp_path)).count()))
    assert all(a == b for a, b in counts) and 0 < counts[0][0] < counts[1][0] == counts[2][0]


def split_messages(spark, folder, target, parts, seed):
    """The messages as several files in another order; returns a function that delivers the next file."""
    from pyspark.sql import functions as F

    messages = spark.read.parquet(f"{folder}/job_stream.parquet")
    number = F.pmod(F.hash("partition", "offset", F.lit(seed)), F.lit(parts))

    def deliver(i):
        messages.where(number == i).orderBy(F.rand(seed)).coalesce(1).write.mode("append").parquet(f"{target}/job_stream.parquet")

    return deliver


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_states_match_duckdb_after_a_restart(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(s.current_job_state(spark, d), duck(d), s.CURRENT_JOB_STATE_SQL)
    assert_same(s.current_job_state(spark, d), duck(d), s.CURRENT_JOB_STATE_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_states_and_counts_do_not_depend_on_arrival(spark, small_dir, tmp_path, seed):
    deliver = split_messages(spark, small_dir, tmp_path, 3, seed)
    for i in range(3):  # each delivery meets a stream that starts again
        deliver(i)
        states = s.current_job_state(spark, str(tmp_path), max_files_per_trigger=1)
        counts = s.stream_job_event_counts(spark, str(tmp_path), max_files_per_trigger=1)
    assert_same(states, duck(small_dir), s.CURRENT_JOB_STATE_SQL)
    assert_same(counts, duck(small_dir), s.STREAM_JOB_EVENT_COUNTS_SQL)


def test_a_replayed_batch_is_counted_once(spark, tmp_path):
    # made-up event hashes by micro-batch; the second batch runs twice
    from talentlake.streaming.job_events import add_counts, stored_counts

    rows, path = [], str(tmp_path / "counts")
    for number, new in [(0, 3), (1, 2), (1, 2), (2, 4)]:
        rows = [r for r in rows if r[2] != number] + [("x", f"{number}-{i}", number, None) for i in range(new)]
        events = spark.createDataFrame(rows, "event_type string, text_hash string, batch long, day date")
        # Batches before the last must come from the stored counts, not from the table.
        add_counts(events.where(f"batch = {number}") if number else events, path, number)
    assert [r["events"] for r in stored_counts(spark, path).collect()] == [9]
