"""Streaming jobs: the final output equals the batch job whatever the arrival
order and batch size, and a restart resumes without loss or repeats."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from jobscope.operators.ingest import snapshot_from_pages
from jobscope.plans import streams
from jobscope.sources import tables
from jobscope.sources.bucketed import BucketedTable
from jobscope.streaming import gone_alerts, listing_ingest, seen_history
from tests.helpers import assert_same_rows, duck


def _split_into_files(df, folder, key, n_parts, reverse=False):
    """Write ``df`` as ``n_parts`` files in ``folder``, grouped by ``key``,
    each a separate landing; returns the file-group folders in landing order."""
    ranked = df.withColumn("_part", F.abs(F.hash(key)) % n_parts)
    order = list(range(n_parts))[::-1] if reverse else list(range(n_parts))
    landed = []
    for i, part in enumerate(order):
        target = os.path.join(folder, f"landing_{i:02d}")
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(target)
        landed.append(target)
    return landed


def _move_files(sources, dest):
    """Expose landed files to the stream by copying their data files into ``dest``."""
    os.makedirs(dest, exist_ok=True)
    for i, src in enumerate(sources):
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                with open(os.path.join(src, name), "rb") as fin, open(os.path.join(dest, f"f{i:03d}_{name}"), "wb") as fout:
                    fout.write(fin.read())


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_listing_ingest_stream_equals_batch_under_any_order(spark, sf001, tmp_path):
    pages = tables.search_pages(spark, sf001)
    expected = snapshot_from_pages(pages)
    landed = _split_into_files(pages, str(tmp_path / "landings"), "page_id", 5, reverse=True)
    inbox = str(tmp_path / "inbox")
    _move_files(landed[:2], inbox)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = listing_ingest.read_page_stream(spark, inbox, files_per_batch=1)
    listing_ingest.start_listing_ingest(stream, out, ckpt).awaitTermination()
    # More pages land; the restarted query picks up only the new files.
    _move_files(landed[2:], inbox)
    stream = listing_ingest.read_page_stream(spark, inbox, files_per_batch=1)
    listing_ingest.start_listing_ingest(stream, out, ckpt).awaitTermination()
    got = listing_ingest.landed_snapshots(spark, out)
    assert got.count() == expected.count()
    assert _same(got.select(*expected.columns), expected)


def test_seen_history_stream_counts_runs_once(spark, sf001, tmp_path):
    snaps = tables.job_snapshots(spark, sf001)
    expected = (snaps.groupBy("link").agg(
        F.min(F.to_date("snapshot_ts")).alias("first_seen"), F.max(F.to_date("snapshot_ts")).alias("last_seen"),
        F.count_distinct("snapshot_ts").alias("runs_seen"), F.max_by("title", "snapshot_ts").alias("last_title")))
    # Late runs: newer runs land first.
    landed = _split_into_files(snaps, str(tmp_path / "landings"), "snapshot_ts", 4, reverse=True)
    inbox = str(tmp_path / "inbox")
    _move_files(landed[:3], inbox)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    records = seen_history.read_snapshot_stream(spark, inbox, files_per_batch=1)
    seen_history.start_seen_history(records, out, ckpt).awaitTermination()
    _move_files(landed[3:] + landed[:1], inbox)   # a late run and a re-landed copy of a file
    records = seen_history.read_snapshot_stream(spark, inbox, files_per_batch=1)
    seen_history.start_seen_history(records, out, ckpt).awaitTermination()
    got = seen_history.read_seen_history(spark, out)
    assert _same(got, expected.select(*got.columns))


def test_gone_alerts_follow_late_runs_and_restarts(spark, sf001, tmp_path):
    snaps = tables.job_snapshots(spark, sf001)
    landed = _split_into_files(snaps, str(tmp_path / "landings"), "snapshot_ts", 4, reverse=True)
    inbox = str(tmp_path / "inbox")
    _move_files(landed[:3], inbox)
    store = gone_alerts.AlertStore(str(tmp_path / "out"))
    gone_alerts.start_gone_alerts(seen_history.read_snapshot_stream(spark, inbox, files_per_batch=1), store).awaitTermination()
    before = store.alerts(spark).persist()
    before.count()
    # A batch that ran before starts again from the state before it.
    last = json.loads((tmp_path / "out/_checkpoint/sources/0/2").read_text().splitlines()[1])["path"]
    store.apply(spark.read.schema(snaps.schema).parquet(last), 2)
    assert _same(store.alerts(spark), before)
    _move_files(landed[3:] + landed[:1], inbox)   # the missing runs, and a copy of a file that came before
    gone_alerts.start_gone_alerts(seen_history.read_snapshot_stream(spark, inbox, files_per_batch=1), store).awaitTermination()
    got = store.alerts(spark).select("link", "title", "company", "last_seen_at", "gone_at", "returned_at")
    assert_same_rows(got, duck(sf001), streams.POSTING_GONE_ALERTS_SQL)
    # Replaying the changes gives the alerts that hold now: none was lost or told twice.
    held, kinds = {}, set()
    for r in sorted(store.changes(spark).collect(), key=lambda r: r.batch):
        kinds.add(r.change)
        assert (r.change == "gone") == ((r.link, r.last_seen_at) not in held)
        held[r.link, r.last_seen_at] = r.gone_at, r.returned_at
        if r.change == "withdrawn":
            del held[r.link, r.last_seen_at]
    assert held == {(r.link, r.last_seen_at): (r.gone_at, r.returned_at) for r in got.collect()}
    assert {"gone", "withdrawn"} <= kinds


def test_merge_keeps_the_stored_rows_in_their_buckets(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").cast("string").alias("link"), "id")
    table = BucketedTable.open(spark, str(tmp_path / "t"), rows.schema, buckets=4)
    assert table.read(spark) is None
    stored = table.write(rows)
    new = spark.range(50, 150).select(F.col("id").cast("string").alias("link"), F.lit(1).alias("more"))
    merged = stored.hint("merge").join(new, "link", "full_outer").select("link", F.coalesce("id", "more").cast("long").alias("id"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    again = table.write(merged, dealt=True)
    assert BucketedTable.open(spark, str(tmp_path / "t"), rows.schema, buckets=9) == table
    assert again.count() == 150 and table.versions(spark) == [1, 2] and table.read(spark, 1).count() == 100
