"""The corpus operators applied to the landed tables under ``root``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (decontamination, languages, licences, mixing, pieces, resampling, secrets, shards, simhash,
                          token_files, vector_codes, web_archives)
from jobscope.session import checkpoint_root, work_dir
from jobscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2
SHARDS = 24


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal ones once, and list the records as read back from the archives."""
    paths = web_archives.write_archives(read_table(spark, root, "pages"), work_dir(spark, "archives"))
    return web_archives.read_archives(spark, paths).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest tests the model."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.fit_languages(docs.where(~held_out))
    found = languages.language_of(model, F.col("text"), docs)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, by patterns and by learned formats."""
    docs = read_table(spark, root, "documents")
    found = secrets.secrets_in(secrets.fit_formats(docs), F.col("text"), docs)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = decontamination.with_hits(docs, read_table(spark, root, "benchmark"), "found").select("doc_id", "found")
    summary = decontamination.summary(F.col("found")["hits"], F.col("found")["items"])
    return (marked.select("doc_id", "found", summary.alias("sums"))
            .select("doc_id", "found.n_words", "sums.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
                    "sums.items_sha256", (F.col("sums.n_hit") > 0).alias("contaminated")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into shards, and list each one's place as read back from them."""
    folder = work_dir(spark, "shards")
    docs = read_table(spark, root, "documents")
    shards.write_shards(docs, folder, SHARDS)
    doc, text = F.col("row.doc_id"), F.col("row.text")
    return shards.read_shards(spark, folder, docs.schema).select(
        doc.alias("doc_id"), shards.text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shards.shard_of(doc, SHARDS + 1).alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at target weights."""
    checkpoint_root(spark)
    docs = read_table(spark, root, "documents")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    return mixing.with_copies(sizes).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents, and list each one's place as read back from the files."""
    return tokens_of(read_table(spark, root, "documents"))


def tokens_of(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` and list each document's place in the files."""
    spark = docs.sparkSession
    written = token_files.write_tokens(docs, work_dir(spark, "tokens"), token_files.tokenizer_path(TOKENIZER), END_ID)
    return token_files.read_documents(spark, written)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into pieces and decode them again, with digests of the ids and the decoded texts."""
    model = pieces.PieceModel(token_files.tokenizer_path(PIECES))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", pieces.encode_text(model, F.col("text"), docs).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_ids(model, F.col("ids"), docs), 256).alias("decoded_sha256"))


def document_draws(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that resemble the benchmark's items."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress all embeddings, with the squared error of each and of all that share its label."""
    codes, books = vector_codes.compress(read_table(spark, root, "embeddings"))
    digits = ",".join(map(str, [] if books is None else books.ravel().tolist()))
    return vector_codes.with_label_errors(codes, F.col("rest.label")).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(digits.encode()).hexdigest()).alias("codebooks_sha256"))
