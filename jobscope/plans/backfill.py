"""Brings the stored pool up to date from every landed run.

The daily job enriches the newest run only. After an outage, or when raw
search pages landed without being ingested, this job makes up for all runs in
one pass, whatever order they landed in. It also never looks at a known
posting's page again; mining the pool afresh makes up for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import schemas
from jobscope.operators import history as h
from jobscope.operators.changes import newest_pages
from jobscope.operators.enrich import enrich_new_postings, remine_pool as _remine_pool
from jobscope.operators.ingest import snapshot_from_pages
from jobscope.plans.history import current_pool, store_pool
from jobscope.plans.model import materialize_marts
from jobscope.session import job_dir, stored
from jobscope.sources import tables


def all_runs(snapshots: DataFrame, search_pages: DataFrame) -> DataFrame:
    """The landed snapshot rows, and those of every further run that only has search pages.

    Rows without a link are left out.
    """
    known = snapshots.select("snapshot_ts").distinct()
    missed = snapshot_from_pages(search_pages.join(known, "snapshot_ts", "left_anti"))
    columns = ["snapshot_ts", *h.SNAPSHOT_RECORD]
    rows = snapshots.select(columns).unionByName(missed.select(columns))
    return rows.where(F.col("link").isNotNull() & (F.col("link") != ""))


def backfilled_pool(pool: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """``pool`` with the seen history of all ``runs``, and a record for each link that it lacks.

    A new link is enriched from its row in the first run that holds it.
    Known postings keep all but their last date seen, remote status and
    modification date. A second pass over the same runs changes nothing.
    """
    columns = schemas.MASTER_POOL.fieldNames()
    newest = runs.agg(F.max("snapshot_ts")).first()[0]
    if newest is None:
        return pool.select(columns)
    firsts = h.one_row_per_link(runs, ["link", "snapshot_ts", *h.SNAPSHOT_RECORD[1:]])
    unseen = stored(firsts.join(pool.select("link"), "link", "left_anti"), "unseen-links")
    new = enrich_new_postings(unseen, pages, newest, bulk=True).withColumns(
        {c: F.lit(None).cast("date") for c in ("first_seen", "last_seen")})
    seen = h.summarize_runs(runs)
    updated = {
        "first_seen": F.coalesce("first_seen", F.to_date("first_ts")),
        "last_seen": F.coalesce(F.to_date("last_ts"), "last_seen"),
        "remote_status": F.coalesce("rs", "remote_status"),
        "modification_date": F.coalesce("md", "modification_date"),
    }
    return (pool.select(columns).unionByName(new.select(columns)).join(seen, "link", "left")
            .select(*[updated.get(c, F.col(c)).alias(c) for c in columns]))


def backfill_missed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Store a pool that knows all runs under ``root``, with its metadata, and rebuild and check the marts."""
    out = job_dir(spark, "backfill", root)
    runs = stored(all_runs(tables.job_snapshots(spark, root), tables.search_pages(spark, root)), "runs")
    pool = current_pool(spark, out, seed=tables.master_pool(spark, root))
    newest = runs.agg(F.max("snapshot_ts")).first()[0] or pool.agg(F.max("processed_at")).first()[0]
    result = store_pool(backfilled_pool(pool, runs, tables.page_html(spark, root)), newest, out)
    materialize_marts(result, f"{out}/marts")
    return result


def remine_pool(spark: SparkSession, root: str) -> DataFrame:
    """Store the pool with its mined fields from each page's newest fetch, and rebuild and check the marts."""
    out = job_dir(spark, "remine", root)
    pool = current_pool(spark, out, seed=tables.master_pool(spark, root))
    pages, refetches = tables.page_html(spark, root), tables.page_refetches(spark, root)
    newest = pages.select("fetched_at").unionByName(refetches.select("fetched_at")).agg(F.max("fetched_at")).first()[0]
    if newest is None:
        return pool
    result = store_pool(_remine_pool(pool, newest_pages(pages, refetches), newest), newest, out, dealt=True)
    materialize_marts(result, f"{out}/marts")
    return result.select(*schemas.MASTER_POOL.fieldNames())
