"""Piece encoding and decoding against the model's own library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from jobscope.llm import pieces, token_files


@pytest.fixture(scope="module")
def path():
    return token_files.tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return pieces.PieceModel(path)


def test_made_up_texts(path, model):
    library, draw = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    known = list(model.text.values())
    kinds = [lambda: draw.choice("abetrn  s\n▁"), lambda: draw.choice(" a"), lambda: draw.choice(known).replace("▁", " "),
             lambda: chr(draw.choice([draw.randint(1, 0x500), draw.randint(0x2000, 0x3100), draw.randint(0x1F300, 0x1F700)]))]
    for _ in range(20_000):
        kind = draw.choice(kinds)
        text = "".join(kind() for _ in range(draw.randint(0, 30)))
        ids = model.encode(text).tolist()
        assert ids == library.encode(text), repr(text)
        assert model.decode(ids) == library.decode(ids), repr(text)


def test_long_words_take_linear_time(path, model):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ("a" * 400_000, " " * 300_001, "ab\x00" * 100_000):
        assert model.encode(text).tolist() == library.encode(text)


def test_documents(spark, data_dir, path, model):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).withColumn("ids", F.lit("clash"))
    rows = (docs.select("text", pieces.encode_text(model, F.col("text"), docs).alias("found"))
            .select("text", "found", pieces.decode_ids(model, F.col("found"), docs).alias("decoded")).collect())
    assert len(rows) == docs.count() and any(r.text is None for r in rows)
    for r in rows:
        assert r.found == library.encode(r.text or "", add_eos=True)
        assert r.decoded == library.decode(r.found)
    assert docs.limit(0).select(pieces.encode_text(model, F.col("text"), docs)).count() == 0


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    other = sentencepiece_model_pb2.ModelProto()
    other.trainer_spec.model_type = other.trainer_spec.UNIGRAM
    file = tmp_path / "other.model"
    file.write_bytes(other.SerializeToString())
    with pytest.raises(ValueError, match="not a model of merged pieces"):
        pieces.PieceModel(str(file))
