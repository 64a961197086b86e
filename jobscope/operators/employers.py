"""Employers behind the spellings of company names.

Two names mean one employer when their cores, the names without legal forms,
punctuation and case, differ by few characters. Comparing every core with
every other one isn't an option, so candidates are found by their rarest
parts. Each core is cut into overlapping pieces of ``Q`` characters. An edit
changes at most ``Q`` of them, so of two cores within ``d`` edits each has
one of its ``Q * d + 1`` rarest pieces in common with the other. Only cores
that share such a piece, at nearly the same place and with nearly the same
length, have their edit distance computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.operators.components import pair_components
from jobscope.session import stored

#: Characters in a piece.
Q = 3
#: One edit is allowed for this many characters of the longer core.
CHARS_PER_EDIT = 10


def name_core(name: Column) -> Column:
    """The name in lower case without legal forms at its end, then without all but letters and digits.

    A name that consists of nothing else is its own core.
    """
    gap = r"[^\p{L}\p{N}]"
    forms = "|".join(f.replace(".", r"\.") for f in vocab.LEGAL_FORMS)
    bare = F.regexp_replace(F.regexp_replace(F.lower(name), rf"((^|{gap}+)({forms}))+{gap}*$", ""), gap, "")
    return F.when(bare == "", F.lower(name)).otherwise(bare)


def near_cores(cores: DataFrame) -> DataFrame:
    """Pairs ``(core, other)`` of distinct cores within one edit per ``CHARS_PER_EDIT`` characters of the longer one."""
    length = F.length("core")
    # A partner may be longer and so allow more edits: d edits need 10 d <= length + d.
    sized = cores.select("core", length.alias("chars"), F.floor(length / (CHARS_PER_EDIT - 1)).cast("int").alias("edits"))
    starts = F.sequence(F.lit(1), F.col("chars") - Q + 1)
    pieces = stored(sized.where("edits > 0").select("*", F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.substring(F.col("core"), i, F.lit(Q)).alias("piece")))).alias("p")).select("core", "chars", "edits", "p.*"),
        "name-pieces")
    # There are no more pieces than combinations of Q characters in names.
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("core").orderBy("n", "piece", "at")
    marked = (pieces.join(counts, "piece").withColumn("rank", F.row_number().over(rarest))
              .where(F.col("rank") <= Q * F.col("edits") + 1))
    longer = marked.select("piece", F.col("core").alias("other"), F.col("chars").alias("other_chars"), F.col("at").alias("other_at"))
    # Partners are looked up by piece and length, so a common piece doesn't bring all its cores together.
    shorter = marked.select("piece", "core", "chars", "at", F.explode(
        F.sequence(F.col("chars"), F.col("chars") + F.col("edits"))).alias("other_chars"))
    allowed = F.floor(F.col("other_chars") / CHARS_PER_EDIT).cast("int")
    met = (shorter.join(longer, ["piece", "other_chars"])
           .where((F.col("core") != F.col("other")) & (F.abs(F.col("at") - F.col("other_at")) <= allowed)
                  & (F.col("other_chars") - F.col("chars") <= allowed))
           .select("core", "other", allowed.alias("allowed")).distinct())
    apart = F.levenshtein("core", "other")
    return met.where(apart <= F.col("allowed")).select("core", "other")


def merge_employer_names(postings: DataFrame) -> DataFrame:
    """``(company, postings, employer, employer_postings)`` for every spelling of a company name.

    ``employer`` is the spelling with most postings among all that mean the
    same employer, directly or through others; ties go to the smallest. A null name
    stands for itself.
    """
    names = stored(postings.groupBy("company").agg(F.count(F.lit(1)).alias("postings"))
                   .select("*", name_core(F.col("company")).alias("core")), "company-names")
    groups = pair_components(near_cores(names.select("core").where(F.col("core").isNotNull()).distinct()))
    grouped = (names.join(groups, F.col("core") == F.col("node"), "left")
               .select("company", "postings", F.coalesce("component", "core").alias("group")))
    best = grouped.groupBy("group").agg(
        F.min(F.struct((-F.col("postings")).alias("most"), "company"))["company"].alias("employer"),
        F.sum("postings").alias("employer_postings"))
    return (grouped.join(best.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
            .select("company", "employer", "postings", "employer_postings"))
