"""Page-text mining: hand-worked cases and a brute-force check at sf0.01."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from jobscope.functions import html as fhtml
from jobscope.functions import text as ftext
from jobscope.operators import changes, enrich, pages
from jobscope.plans import text as pt
from jobscope.sources import tables
from tests import text_reference as ref


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("text,expected", [
    ("Wir nutzen PySpark und dbt", ["Python", "Spark", "dbt"]),
    ("weltweit digital fragen html", ["Classic Tools / Open Research"]),
    ("Sparkasse sucht excellent archive", ["Excel", "Hadoop/Hive", "Spark"]),
    ("Python, R, SQL", ["Python", "SQL"]),
    ("wir nutzen r und git und ml-modelle", ["Git/Version Control", "Machine Learning", "R"]),
    ("digital_ml und forml", ["Classic Tools / Open Research"]),
    ("Looker Studio", ["GCP", "Looker"]),
])
def test_tags(spark, text, expected):
    assert _one(spark, lambda c: ftext.tag_technologies(ftext.normalize_text(c)), text) == expected


def test_labels_are_looked_up_once_per_text(spark):
    tags = ftext.tag_technologies(F.col("norm"), {"Databricks": ["databricks", "databricks sql"]})
    plan = spark.createDataFrame([], "norm string").select(tags.alias("tags"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("THEN Databricks") == 1 and plan.count("cast(norm") == 1


def test_vocabulary_is_found_without_a_search_per_synonym(spark):
    rows = spark.createDataFrame([("ämlich ml", ["AI"]), ("äml", []), ("a.i (x", ["AI", "Dot"]), ("axi", []), (None, [])],
                                 "text string, expected array<string>")
    words = {"Dot": ["a.i"], "AI": ["ml", "(x"], "None": []}
    assert rows.select(ftext.labels_found(F.col("text"), words, ["ml"]).alias("found"), "expected").where("found != expected").count() == 0
    fetch = spark.createDataFrame([], "url string, frame_index int, fetched_at timestamp, status int, html string")
    plan = changes.page_versions(fetch, fetch)._jdf.queryExecution().analyzed().toString()
    assert "Contains(norm" not in plan


def test_many_texts_are_mined_like_few(spark):
    texts = ["", None, "Git, SQL und\u00a0Power\n BI; 55.000 bis 70.000 €", "Digital beitragen", "R-Studio, B.Sc. (Statistik)",
             "Langjährige Erfahrung, 3 - 5 Jahre", "Seniorenheim", "Teamleitung", "Erste Erfahrungen", "ML\u0301 ml_ops (AWS)"]
    rows = spark.createDataFrame([(str(n), "Data Engineer", t) for n, t in enumerate(texts)], "url string, title string, text string")
    assert pages.mine_many_texts(rows).sort("url").collect() == pages.mine_text(rows).sort("url").collect()
    levels = [[r.experience_level for r in ftext.with_experience(rows, bulk=bulk).sort("url").collect()] for bulk in (True, False)]
    assert levels[0] == levels[1] and len(set(levels[0])) == 4


@pytest.mark.parametrize("text,expected", [
    ("55.000 bis 70.000 €", "55.000 € - 70.000 € / Year"),
    ("ab 60.000 €, Bonus 10.000 €", "60.000 € - 10.000 € / Year"),
    ("60.000 €", "Not specified"),
    ("4.500 € - 5.500 €", "Not specified"),
    ("1234.567 € und 55.000 € und 66.000 €", "55.000 € - 66.000 € / Year"),
    ("55.000 € - 70.000", "55.000 € - 70.000 € / Year"),
])
def test_salary(spark, text, expected):
    assert _one(spark, ftext.extract_salary, text) == expected


@pytest.mark.parametrize("title,text,level", [
    ("Analyst", "3-5 Jahre", "Regular"),
    ("Analyst", "3 bis 5 Jahre", "Senior"),
    ("Analyst", "seit 50 Jahren", "Lead"),
    ("Junior Manager", "", "Lead"),
    ("Junior Analyst", "10+ years", "Junior"),
    ("Data Professional", "", "Senior"),
    ("Analyst", "2 Jahre, junior", "Junior"),
    ("Analyst", "Führungsverantwortung", "Lead"),
])
def test_experience(spark, title, text, level):
    df = spark.createDataFrame([(title, text)], "t string, x string")
    assert df.select(ftext.classify_experience(F.col("t"), F.col("x"))).first()[0] == level


def test_flags(spark):
    got = _one(spark, lambda c: F.struct(*[v.alias(k) for k, v in ftext.flag_requirements(
        ftext.normalize_text(c)).items()]), "Studium der Wirtschaftsinformatik, Scrum Master")
    on = sorted(k for k, v in got.asDict().items() if v)
    assert on == ["matches_informatik", "matches_wirtschaftsinformatik", "requires_master", "verlangt_studium"]


def test_visible_text(spark):
    html = ("<html><head><style>p{x}</style><script>var a='</p>';</script></head><body>"
            "<p>K&auml;se &amp;lt; &#65;&#x42; &nbsp;x</p>\n<SCRIPT type=x>y</SCRIPT></body></html>")
    assert _one(spark, fhtml.visible_text, html) == "Käse &lt; AB  x\n"


def test_concat_frames_threshold(spark):
    short = "a" * 199
    rows = [("u1", 0, None, "<p></p>"), ("u1", 1, None, f"<p>{short}</p>"), ("u1", 1, None, f"<p>{short}</p>"),
            ("u2", 0, None, "<p>x</p>"), ("u2", 2, None, "<p>y</p>"), ("u3", 0, None, " ")]
    df = spark.createDataFrame(rows, "url string, frame_index int, fetched_at timestamp_ntz, html string")
    got = {r.url: (r.text, r.text_length) for r in pages.concat_frame_text(df).collect()}
    assert got["u1"] == ("\n" + short, 200)
    assert got["u2"] == ("\nx\ny", 4)
    assert got["u3"] == ("", 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def page_rows(spark, root):
    main = tables.page_html(spark, root).where("frame_index = 0").dropDuplicates(["url"])
    return {r.url: r.html for r in main.collect()}


def test_main_text_matches_brute_force(spark, root, page_rows):
    got = {r.url: r.text for r in pt.html_visible_text(spark, root).collect()}
    assert got.keys() == page_rows.keys()
    bad = [u for u in got if got[u] != ref.visible_text(page_rows[u])]
    assert not bad, bad[:3]


def test_mined_fields_match_brute_force(spark, root, page_rows):
    texts = {u: ref.visible_text(h) for u, h in page_rows.items()}
    tags = {r.url: r.technologies for r in pt.tag_page_technologies(spark, root).collect()}
    assert all(tags[u] == ref.tags(t) for u, t in texts.items())
    sal = {r.url: r.salary for r in pt.extract_page_salary(spark, root).collect()}
    assert all(sal[u] == ref.salary(t) for u, t in texts.items())
    yrs = {r.url: r.years for r in pt.extract_page_years(spark, root).collect()}
    assert all(yrs[u] == ref.years(t) for u, t in texts.items())
    flg = {r.url: r.asDict() for r in pt.flag_page_requirements(spark, root).collect()}
    assert all({k: flg[u][k] for k in ref.flags(t)} == ref.flags(t) for u, t in texts.items())


def test_experience_matches_brute_force(spark, root, page_rows):
    pool = {r.link: r.title for r in tables.master_pool(spark, root).select("link", "title").collect()}
    got = {r.link: r.experience_level for r in pt.classify_posting_experience(spark, root).collect()}
    assert got.keys() == pool.keys()
    bad = [l for l, t in pool.items()
           if got[l] != ref.experience(t, ref.visible_text(page_rows[l]) if l in page_rows else "")]
    assert not bad, bad[:3]


def test_cascade_rules(spark, root):
    pool = tables.master_pool(spark, root)
    page_html = tables.page_html(spark, root)
    needs = {r.link: r.reason for r in enrich.needs_fallback_postings(pool, page_html).collect()}
    texts = {r.url: r.text for r in pages.main_page_text(page_html).collect()}
    frames = {r.url: r.text for r in pages.concat_frame_text(page_html).collect()}
    for r in pool.select("link", "external_url").collect():
        primary = texts.get(r.link, "") if r.link.startswith("http") else ""
        if not r.external_url.startswith("http"):
            assert r.link not in needs
            continue
        expected = ("empty" if primary == "" else "untagged" if ref.tags(primary) == [ref.vocab.FALLBACK_TECH]
                    else "placeholder" if "kooperationspartner" in primary.lower()
                    else "ams" if "ams.at" in r.external_url else None)
        assert needs.get(r.link) == expected, r.link
    cascade = {r.link: r for r in enrich.resolve_text_cascade(pool, page_html).collect()}
    assert len(cascade) == pool.count()
    for link, row in cascade.items():
        ext = row.resolved_url
        if row.source == "fallback":
            assert link in needs and len(frames[ext]) > 200
            assert row.technologies == ref.tags(frames[ext])
        else:
            assert row.resolved_url == link
            assert not (link in needs and len(frames.get(pool.where(F.col("link") == link).first().external_url, "")) > 200)


def test_every_numeric_entity_decodes_once(spark):
    cases = {"&#9999999;": "�", "&#x110000;": "�", "&#55357;": "�", "&#0;": "�", "&#00000065;": "A",
             "&#x0000041;": "A", "&#38;lt;": "&lt;", "&amp;amp;": "&amp;", "a &# b &x; & &amp": "a &# b &x; & &amp",
             "&#99999999999999999999;": "�", "&#128512;&lt;p&gt;": "\U0001f600<p>"}
    df = spark.createDataFrame([(k,) for k in cases], "html string")
    got = {r.html: r.text for r in df.select("html", fhtml.visible_text(F.col("html")).alias("text")).collect()}
    assert got == cases


def test_long_white_space_after_numbers_is_read_once(spark):
    page = "45.000" + " " * 100_000 + "x 5 -" + "\n" * 100_000 + "y 3 " + " " * 100_000 + "jahre"
    df = spark.createDataFrame([(page,)], "text string")
    start = time.perf_counter()
    row = df.select(ftext.extract_salary(F.col("text")), ftext.extract_years(F.col("text"))).first()
    assert tuple(row) == ("Not specified", 3.0) and time.perf_counter() - start < 20


def test_no_markup_is_shuffled(spark, root):
    texts = pages.main_page_text(tables.page_html(spark, root))
    for mined in (pages.tag_page_technologies(texts), pages.flag_page_requirements(texts), pages.extract_page_salary(texts)):
        plan = mined._jdf.queryExecution().executedPlan().toString()
        assert "html" not in plan[:plan.index("Exchange")]


def test_unclosed_marks_take_linear_time(spark):
    """Stray marks are text; pages full of them, made up here, must not be searched from each mark again."""
    n = 100_000
    pages = ["a " + "<" * n, "<script>" * n, "<style " * n + "x", "<script " * n + "</script>", "</script" * n,
             "b<script>x</script>c<script>d" + "<" * n, "<p>" * n + "&amp;" * n, "&#38;lt;" * 1000]
    want = ["a " + "<" * n, "", "<style " * n + "x", "", "</script" * n, "bcd" + "<" * n, "&" * n, "&lt;" * 1000]
    rows = spark.createDataFrame(list(enumerate(pages)), "id int, html string").repartition(1)
    start = time.monotonic()
    got = {r.id: r.text for r in fhtml.with_visible_text(rows).collect()}
    assert [got[i] for i in range(len(pages))] == want
    assert time.monotonic() - start < 20


def test_marks_and_entities_match_the_plain_rules(spark):
    # Made-up markup of all marks that interact.
    draw = random.Random(8)
    bits = ["<script>", "<SCRIPT a=1>", "</script >", "<script", "<style>", "</style>", "<b>", "<", ">", "x", " y ", "&amp;", "&lt;",
            "lt;", "&#60;", "&#38;", "&", ";"]
    pages = ["".join(draw.choice(bits) for _ in range(draw.randint(1, 14))) for _ in range(3000)]
    named = {"amp": "&", "lt": "<", "#60": "<", "#38": "&"}
    for r in spark.createDataFrame([(p,) for p in pages], "html string").transform(fhtml.with_visible_text).collect():
        text = r.html
        for pattern in (r"<script\b[^>]*>.*?</script\s*>", r"<style\b[^>]*>.*?</style\s*>", r"<[^>]*>"):
            text = re.sub(pattern, "", text, flags=re.S | re.I)
        assert r.text == re.sub("&(amp|lt|#60|#38);", lambda m: named[m[1]], text).strip(" "), r.html
