"""jobscope: job-posting analytics on Spark.

The library turns landed search-result pages and stored posting pages into a
deduplicated posting history, mines the page text for technologies, salary,
seniority and formal requirements, builds a checked star schema, and answers
labour-market questions over it. Every step is a DataFrame function, so Spark
plans, partitions and runs the work.

Subpackages:

* ``functions``  -- ``Column -> Column`` rules (text mining, geo, roles, dates)
* ``sources``    -- table readers and writers (landed pages, snapshots, the
  versioned pool, published marts)
* ``operators``  -- ``DataFrame -> DataFrame`` steps (ingest, history, model,
  selection, metrics, graph components, near-duplicates)
* ``plans``      -- end-to-end jobs taking ``(spark, root)``
* ``streaming``  -- Structured Streaming versions of ingest and seen history
"""

__version__ = "0.1.0"
