"""Mixes sources to target weights by entropy balancing.

Each document gets a rate: how often the mix should hold it. Among all rates
that give every source its target number of words, the closest to one copy
each (in relative entropy, with at most ``max_copies``) have the form

    rate = max_copies / (1 + (max_copies - 1) * exp(-tilt * size / mean size))

with one ``tilt`` per source, found by Newton's method on the convex dual.
Each step needs two sums per source, which Spark adds up over the counts of
distinct document sizes, for all sources at once. The sums are decimals, so
they don't depend on the order of rows and a rerun agrees.

Rates are then rounded to whole copies. Running sums over the documents of a
source, in order of size, decide where the next whole copy falls, so the
words taken stay within about one document of the target. They are taken
within ranges of sizes and then over the ranges, so no task gets all sizes of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which documents of one source and size are dealt, so that many copies don't meet in one task.
PARTS = 32
#: Neighbouring sizes in one range.
RANGE = 64
#: Newton's method ends when the words taken differ from the target by this share of the source.
CLOSE = 1e-9
MAX_STEPS = 200


def source_targets(sizes: DataFrame, weights: tuple = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """``(source, source_size, target)`` for each source of ``(source, size)`` rows.

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share the sum of all sizes. No target exceeds ``max_copies`` times its
    source's size; the excess is shared again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(table, (F.row_number().over(order) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * float(max_copies)))
    # Sources reach their limit in order of limit per weight; a source is limited
    # if its share of what those before it leave would exceed it.
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = (Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    share = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = sources.withColumn("level", share).withColumn("limited", F.col("most") <= F.col("level") * F.col("weight"))
    free = F.min(F.when(~F.col("limited"), F.struct(F.col("most") / F.col("weight"), "level"))).over(whole)["level"]
    return levels.select("source", "source_size", F.when(F.col("limited") | free.isNull(), F.col("most"))
                         .otherwise(free * F.col("weight")).alias("target"))


def _rate(max_copies: int) -> Column:
    """The rate of a document ``size``, from its source's ``tilt``, mean size and fixed rate."""
    tilted = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -F.col("tilt") * F.col("size") / F.col("mean")))
    return F.coalesce("fixed", max_copies / (1 + (max_copies - 1) * F.exp(tilted)))


def source_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``(key, mean, tilt, fixed)``: what gives each source its target.

    ``sizes`` has the number of ``docs`` per ``key`` and ``size``, and
    ``targets`` one row per ``key`` with ``source_size`` and ``target``. A source
    without words, or whose documents are all taken as often as allowed, has a fixed rate.
    """
    filled = sizes.where(F.col("size") > 0).groupBy("key").agg(F.sum("docs").alias("filled"))
    total, most = F.col("source_size"), F.col("source_size") * float(max_copies)
    state = stored(targets.join(filled, "key", "left").select(
        "key", "source_size", "target", (total / F.coalesce("filled", F.lit(1))).alias("mean"),
        F.when(total == 0, 1.0).when(F.col("target") >= most * (1 - 1e-12), float(max_copies)).alias("fixed"),
        F.lit(0.0).alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.lit(False).alias("done")), "tilts")
    exact = lambda c: F.sum(c.cast("decimal(38,9)")).cast("double")
    words, rate = F.col("size") * F.col("docs"), _rate(max_copies)
    for _ in range(MAX_STEPS):
        sums = (sizes.join(state.where(F.col("fixed").isNull() & ~F.col("done")), "key").groupBy("key")
                .agg(exact(words * rate).alias("taken"),
                     exact(words * F.col("size") / F.col("mean") * rate * (1 - rate / max_copies)).alias("slope")))
        over = F.col("taken") - F.col("target")
        low = F.when(over > 0, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        # Newton's step can leave the bracket where the curve is flat; then halve it on a log scale.
        step = F.when(F.col("slope") > 0, F.col("tilt") - over / F.col("slope"))
        middle = F.sinh((F.asinh(low) + F.asinh(high)) / 2)
        inside = lambda x: (x > low) & (x < high)
        near = F.abs(over) <= CLOSE * total
        done = F.col("taken").isNull() | near
        moved = (F.when(done, F.col("tilt")).when(inside(step), step).when(inside(middle), middle).otherwise((low + high) / 2))
        state = stored(state.join(sums, "key", "left").select(
            "key", "source_size", "target", "mean", "fixed", moved.alias("tilt"),
            F.when(done, F.col("low")).otherwise(low).alias("low"), F.when(done, F.col("high")).otherwise(high).alias("high"),
            done.alias("done")), "tilts")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("key", "mean", "tilt", "fixed")


def _copies(counts: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``(key, size, part, source_size, target, copies, extra)``: whole copies of each document, and how many get one more."""
    sizes = stored(counts.groupBy("key", "size").agg(F.sum("docs").alias("docs")), "source-sizes")
    tilts = source_tilts(sizes, targets, max_copies)
    rate = F.round(_rate(max_copies), 9).cast("decimal(18,9)")
    rated = (counts.join(tilts, "key").withColumn("rate", rate).withColumn("copies", F.floor("rate").cast("bigint"))
             .withColumn("rest", ((F.col("rate") - F.col("copies")).cast("decimal(10,9)")
                                  * F.col("docs").cast("decimal(18,0)")).cast("decimal(28,9)"))
             .withColumn("range", F.floor(F.col("size") / RANGE)))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(28,9)")
    ranges = (rated.groupBy("key", "range").agg(F.sum("rest").cast("decimal(28,9)").alias("sum"))
              .select("key", "range", F.coalesce(F.sum("sum").over(before), zero).cast("decimal(28,9)").alias("start")))
    so_far = Window.partitionBy("key", "range").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, 0)
    last = (F.col("start") + F.sum("rest").over(so_far)).cast("decimal(28,9)")
    whole = lambda x: F.floor(x + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")
    return (rated.join(ranges, ["key", "range"]).withColumn("last", last).join(targets, "key")
            .select("key", "size", "part", "source_size", "target", "copies",
                    (whole(F.col("last")) - whole(F.col("last") - F.col("rest"))).alias("extra")))


def with_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                weights: tuple = (1, 2, 3), max_copies: int = 3, out: str = "mix") -> DataFrame:
    """``docs`` with a column ``out``: ``struct<source_size, target, copies>``.

    ``copies`` says how often the mix holds the document, 0 to ``max_copies``.
    The choice depends on ids, sources and sizes alone, so a rerun agrees. A
    null source is a source of its own, and a null size counts as 0. A document
    of size 0 gets one copy, or ``max_copies`` where its whole source is taken that often.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("-"))
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("bigint")
    drawn = F.xxhash64(F.col(id_col), F.lit("copies"))
    known = docs.select(key.alias("key"), F.col(source_col).alias("source"), size.alias("size"),
                        F.pmod(drawn, F.lit(PARTS)).alias("part"))
    counts = known.groupBy("key", "source", "size", "part").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    targets = (source_targets(counts.select("source", (F.col("size") * F.col("docs")).alias("size")), weights, max_copies)
               .select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("key"), "source_size", "target"))
    plan = stored(_copies(counts.drop("source"), stored(targets, "source-targets"), max_copies), "source-plan")
    by = ["_mix_key", "_mix_size", "_mix_part"]
    plan = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in plan.columns])
    row = F.row_number().over(Window.partitionBy(*by).orderBy("_mix_drawn"))
    return (docs.withColumn("_mix_key", key).withColumn("_mix_size", size)
            .withColumn("_mix_drawn", drawn).withColumn("_mix_part", F.pmod("_mix_drawn", F.lit(PARTS)))
            .join(plan, by).withColumn("_mix_row", row)
            .select(*docs.columns, F.struct(
                F.col("_mix_source_size").alias("source_size"), F.col("_mix_target").alias("target"),
                (F.col("_mix_copies") + (F.col("_mix_row") <= F.col("_mix_extra")).cast("bigint")).alias("copies"))
                .alias(out)))


def word_count(text) -> F.Column:
    """Number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    size, share = "_mix_words", "_mix_share"
    rows = with_copies(docs.withColumn(size, word_count(F.col(text_col))), id_col, source_col, size,
                       weights, max_copies, share)
    return (rows.withColumn(share, F.explode(F.array_repeat(F.lit(1), F.col(share)["copies"].cast("int"))))
            .select(docs.columns))
