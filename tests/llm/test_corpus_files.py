"""Operators that write: exact round trips, and places that follow from the rules."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jobscope.llm import jobs, mixing, shards, token_files, web_archives

# Made up for the tests.
TEXTS = [None, "", "Don't stop. 'Tis (the) END...", "a\x1cb \x85 c", "<|endoftext|> é É ΣΑΣ 中文字 1234567",
         "word, word. word! " * 9000, "é ́x", "İstanbul K", "x" * 5000]


def _docs(spark, texts):
    return spark.createDataFrame([(None if i == 3 else i * 7, t, "s", i) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, shard string, n_tokens int").repartition(5)


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, sf001):
    path = token_files.tokenizer_path(jobs.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tables = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 5 = 0")
    for name, docs in {"odd": _docs(spark, TEXTS), "table": tables, "empty": tables.limit(0)}.items():
        files = token_files.write_tokens(docs, f"{tmp_path}/{name}", path, 2, length=64, files=3)
        got = sorted(token_files.read_documents(spark, files).collect(), key=lambda r: r.start)
        rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
        start, stream = 0, []
        for r, row in zip(got, rows, strict=True):
            ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
            assert tuple(r) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)
            stream += ids
    packed = []
    for file in token_files.write_tokens(_docs(spark, TEXTS), f"{tmp_path}/again", path, 2, length=64, files=3):
        with pa.memory_map(file["path"]) as source:
            reader = pa.ipc.open_file(source)
            for k in range(-(-file["ids"] // 64)):
                ids, mask = token_files.sequence(reader, k)
                assert len(ids) == len(mask) == 64
                packed += ids[mask].tolist()
            assert len(packed) and not ids.flags.owndata
            del ids, reader
    assert len(packed) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)


def _sha(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("min_bytes", [0, 6])
def test_archives_give_back_every_page(spark, tmp_path, min_bytes):
    bodies = [None, "", "same page", "same page", "tiny", "tiny", "same page", "<p>ü</p>" * 50_000, "\r\n\r\nWARC/1.1\r\n", None]
    pages = spark.createDataFrame([(i, f"http://a/{i}", b, "x") for i, b in enumerate(bodies)] + [(None, None, "same page", "x")],
                                  "page_id bigint, url string, html string, refers_to string").repartition(4)
    paths = web_archives.write_archives(pages, str(tmp_path), min_bytes)
    got = {r.page_id: tuple(r)[2:6] for r in web_archives.read_archives(spark, paths).collect()}
    payloads = {i: (b or "").encode() for i, b in enumerate(bodies)}
    last = {p: max(i for i, q in payloads.items() if p == q) for p in payloads.values()}
    want = {i: (len(p), _sha(p), *(("response", None) if last[p] == i or len(p) < min_bytes else ("revisit", last[p])))
            for i, p in payloads.items()}
    assert got == want | {None: (9, _sha(b"same page"), "response", None)}
    assert web_archives.read_archives(spark, web_archives.write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_archives_keep_pages_that_share_an_id_apart(spark, tmp_path):
    rows = [(1, "one"), (1, "one"), (1, "two"), (5, "one"), (6, "two")]
    pages = spark.createDataFrame([(i, None, b) for i, b in rows], "page_id bigint, url string, html string")
    got = web_archives.read_archives(spark, web_archives.write_archives(pages, str(tmp_path))).collect()
    one, two = _sha(b"one"), _sha(b"two")
    assert Counter((r.page_id, r.payload_digest, r.refers_to) for r in got) == Counter(
        [(1, one, 5), (1, one, 5), (1, two, 6), (5, one, None), (6, two, None)])


def _foreign(kind, name, content_type, block, **headers):
    """A record as another tool may write it, made up for the test."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Date": "2024-01-01T00:00:00Z",
             "Content-Type": content_type, "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in headers.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_tools_can_be_read(spark, tmp_path):
    body = b"<p>page</p>"
    http = b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + body
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nb\r\n" + body + b"\r\n0\r\n\r\n"
    sha256 = "sha256:" + hashlib.sha256(body).hexdigest()
    records = [
        _foreign("warcinfo", "i", "application/warc-fields", b"software: a\r\n"),
        _foreign("request", "q", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        _foreign("response", "r", "application/http; msgtype=response", http, WARC_Payload_Digest=sha256,
                 WARC_Block_Digest="md5:" + hashlib.md5(http).hexdigest(), WARC_Target_URI="http://a/"),
        _foreign("response", "c", "application/http; msgtype=response", chunked, WARC_Payload_Digest=sha256),
        _foreign("revisit", "v", "application/http; msgtype=response", b"HTTP/1.1 304 Not Modified\r\n\r\n",
                 WARC_Refers_To="<urn:uuid:r>"),
        _foreign("resource", "e", "text/plain", b""),
    ]
    (tmp_path / "plain.warc.zst").write_bytes(b"".join(map(zstandard.ZstdCompressor().compress, records)))
    got = {r.record_id.removeprefix("urn:uuid:"): tuple(r)[:6]
           for r in web_archives.read_archives(spark, [str(tmp_path / "plain.warc.zst")]).collect()}
    tail = chunked.partition(b"\r\n\r\n")[2]
    assert got == {
        "i": (None, None, 13, _sha(b"software: a\r\n"), "warcinfo", None), "q": (None, None, 0, _sha(b""), "request", None),
        "r": (None, "http://a/", 11, _sha(body), "response", None), "c": (None, None, len(tail), _sha(tail), "response", None),
        "v": (None, None, None, None, "revisit", None), "e": (None, None, 0, _sha(b""), "resource", None)}
    for wrong in (sha256[:-2] + "zz", "sha1:" + _sha(b"other")):
        headers, block = web_archives.parse_record(
            _foreign("response", "r", "application/http", http, WARC_Payload_Digest=wrong))
        with pytest.raises(web_archives.ArchiveError):
            web_archives._row(headers, block)


def test_broken_archives_are_refused():
    sink = io.BytesIO()
    records = [web_archives.record_bytes(i, "http://a/", b"text %d" % i, None, "2024-01-01T00:00:00Z") for i in range(50)]
    web_archives.write_archive(sink, iter(records))
    data = sink.getvalue()
    assert len(list(web_archives.read_archive(io.BytesIO(data)))) == 50
    for broken in (data[:-3], data[:5], b"WARC/1.1" + data, struct.pack("<II", web_archives.DICTIONARY_MAGIC, 1 << 30) + data[8:]):
        with pytest.raises(web_archives.ArchiveError):
            list(web_archives.read_archive(io.BytesIO(broken)))
    for bad in (records[0][:-1], records[0].replace(b"text 0", b"text X"), records[0].replace(b"WARC-Date", b"Date"),
                records[0].replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(web_archives.ArchiveError):
            web_archives.parse_record(bad)


def test_shards_hold_every_document_once(spark, tmp_path, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, docs in {"odd": _docs(spark, TEXTS + ["again"] * 3), "table": table, "empty": table.limit(0)}.items():
        shards.write_shards(docs, f"{tmp_path}/{name}", 5, bucket_bytes=100_000)
        rows = shards.read_shards(spark, f"{tmp_path}/{name}", docs.schema).collect()
        assert Counter(tuple(r.row) for r in rows) == Counter(map(tuple, docs.collect()))
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        if name == "table":
            assert len(slots) == 5 and all(100 < len(s) < 320 for s in slots.values())
            order = [r.row.doc_id for r in sorted(rows, key=lambda r: (r["shard"], r.slot))]
            assert abs(np.corrcoef(np.arange(len(order)), order)[0, 1]) < 0.15
            moved = docs.select(shards.shard_of(F.col("doc_id"), 5).alias("old"), shards.shard_of(F.col("doc_id"), 6).alias("new"))
            changed = [r for r in moved.collect() if r.old != r.new]
            assert 80 < len(changed) < 260 and all(r.new == 5 for r in changed)


def test_copies_of_one_row_are_spread_over_buckets(spark, tmp_path):
    docs = _docs(spark, ["a text of its own %d" % i for i in range(2000)]).unionByName(
        _docs(spark, ["copy " * 4]).crossJoin(spark.range(1000)).drop("id"))
    shards.write_shards(docs, str(tmp_path), 4, bucket_bytes=4000)
    sizes = (spark.read.parquet(f"{tmp_path}/rows").groupBy("shard", "bucket")
             .agg(F.sum(shards.text_size(F.col("row.text"))).alias("size"), F.count(F.lit(1)).alias("n")).collect())
    assert sum(r.n for r in sizes) == 3000 and max(r["size"] for r in sizes) < 1.5 * 4000


def _targets(sizes, weights=(1, 2, 3)):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        share = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: 3.0 * sizes[s] for s in rest if share * weight[s] > 3 * sizes[s]}
        if not over:
            return fixed | {s: share * weight[s] for s in rest}
        fixed |= over


def test_source_mix_meets_its_targets(spark, sf001):
    rng = np.random.default_rng(6)
    rows = [(i, s, int(n)) for i, (s, n) in enumerate(
        (s, n) for s, docs in (("b", 300), ("a", 900), (None, 60), ("é", 5), ("zero", 4), ("c", 2000))
        for n in (rng.lognormal(4, 1, docs) if s != "zero" else [0] * docs))] + [(9999, "c", 250)] * 700
    made = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    for docs in (made, table):
        got = mixing.with_copies(docs).collect()
        sizes, taken, most = Counter(), Counter(), Counter()
        for r in got:
            sizes[r.source] += r.size
            taken[r.source] += r.size * r.mix.copies
            most[r.source] = max(most[r.source], r.size)
            assert 0 <= r.mix.copies <= 3
        targets = _targets(sizes)
        assert len(got) == docs.count()
        for r in got:
            assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(targets[r.source])
        for source, target in targets.items():
            assert abs(taken[source] - target) <= most[source] + 1e-6 * target, source
        assert Counter(got) == Counter(mixing.with_copies(docs.repartition(3)).collect())
    assert mixing.with_copies(made.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, "a", None), (None, "a", 5), (None, "a", 5)], made.schema)
    assert [r.mix.copies for r in mixing.with_copies(odd).collect()] == [1, 1, 1]


def test_pipeline(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    own = docs.orderBy("doc_id").limit(300)
    # Made up: a leaked passage, a near copy, a text without letters, and nulls in every column.
    base = own.where("n_chars > 2000").first().text
    added = spark.createDataFrame([(900_001, "some words " + passage, "en", "s", 1), (900_002, base + " end", "en", "s", 1),
                                   (900_003, "12 !", "en", "s", 1), (900_004, None, None, None, None),
                                   (None, "the and of " * 9, None, None, None)], docs.schema)
    own.unionByName(added).withColumn("mix", F.lit("kept")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        result = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "token_files":
            assert result.columns == docs.columns
        left.append({r.doc_id for r in result.collect()})
        docs = result
    assert {900_001, 900_002, None} <= left[0] and not {900_003, 900_004} & left[0]
    assert 900_001 in left[1] and 900_002 not in left[1] and len(left[1]) > 200
    assert 900_001 not in left[2] and len(left[2]) > 200
    assert left[3] == left[4]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_any_tokenizer_gives_its_own_ids(name):
    """Some tokenizers drop white space and some keep it in front of words."""
    from tokenizers import Tokenizer

    path = token_files.tokenizer_path(name)
    encoder, own = token_files.WordEncoder(path), Tokenizer.from_file(path)
    for text in ("", "Hello  brave new\nworld, again!", " leading and trailing ", "tabs\tand\r\nlines", "größer 中文 \x1c x"):
        assert encoder.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids
