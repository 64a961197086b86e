"""Token ids in Arrow files for training.

Documents are tokenized in ascending order of their ids, each followed by an
end id, and the stream of ids is cut into sequences of equal length. A file
holds a contiguous part of that order in Arrow's file format: each batch has
two fixed-size-list columns, ``ids`` and ``mask``. Both have one plain buffer
per batch, so a memory-mapped file gives any sequence without copying. Only
the last sequence of a file is padded, which its mask shows. A second small
Arrow file beside it lists the documents with their numbers of ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.files import new_file, open_file

BATCH_SEQUENCES = 256
#: Ids kept per distinct word; a full cache starts anew.
CACHE_WORDS = 1_000_000
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Control characters that Python takes for white space and tokenizers for text.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts, word by word if the tokenizer drops white space.

    Such a text's ids are those of its words in turn, and each distinct word
    is encoded once. The result equals encoding the whole text. With other
    tokenizers, as some sample texts tell, whole texts are encoded. Plain words go
    straight to the tokenizer's model, if it takes lower-case words as bytes,
    which a few samples tell.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[str, bytes] = {}
        # Byte-level models name each byte by a printable character: its own, or else the next from 256 on.
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        rest = [b for b in range(256) if b not in own]
        self.bytes_as_text = {b: b for b in own} | {b: 256 + i for i, b in enumerate(rest)}
        self.direct = all(self._plain(w) == self._whole(w) for w in ("a", "word", "tokenizers", "éàüß", "größenwahn"))

        self.by_word = all(self._whole(text) == b"".join(map(self._whole, text.split()))
                           for text in ("two words", " a  b\n\nc\t1, 2 ", "x y.\r\nZ"))

    def _plain(self, word: str) -> bytes:
        text = word.encode().decode("latin-1").translate(self.bytes_as_text)
        return self._pack([t.id for t in self.tokenizer.model.tokenize(text)])

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word) and self.direct:
            lower = word.lower()
            return self._plain(word) if lower == word else self._known(lower)
        core = word.rstrip(".,;:!?")
        if core != word and PLAIN_WORD.fullmatch(core):
            return self._known(core) + self._known(word[len(core):])
        return self._whole(word)

    def _known(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= CACHE_WORDS:
                self.known.clear()
            ids = self.known[word] = self._word(word)
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or SEPARATORS.search(text):
            return np.frombuffer(self._whole(text), self.dtype)
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            found = [self._known(w) if ids is None else ids for w, ids in zip(words, found)]
        return np.frombuffer(b"".join(found), self.dtype)


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink, dtype, length: int):
        self.length, self.dtype = length, dtype
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= BATCH_SEQUENCES * self.length:
            ids = np.concatenate(self.waiting)
            full = len(ids) - len(ids) % (BATCH_SEQUENCES * self.length)
            for start in range(0, full, BATCH_SEQUENCES * self.length):
                self._write(ids[start:start + BATCH_SEQUENCES * self.length])
            self.waiting, self.count = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
        padded[:len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)], schema=self.schema))

    def close(self) -> None:
        if self.count:
            self._write(np.concatenate(self.waiting))
        self.file.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048,
                 files: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> list[dict]:
    """Write the ids of all texts to ``files`` token files in ``folder``.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read. Null texts count as empty and hold the end id alone. Null ids come
    first, and rows that repeat an id follow each other. Returns one entry per
    file, in order: ``path``, ``docs`` and ``ids``, the numbers of its
    documents and ids.
    """
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path, encoder = f"{folder}/tokens-{part:06d}.arrow", _encoder(tokenizer)
        index = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        docs = total = 0
        with new_file(path) as out, new_file(f"{path}.index") as index_out:
            writer, end = _SequenceWriter(out, encoder.dtype, length), np.array([end_id], encoder.dtype)
            with pa.ipc.new_file(index_out, index) as lists:
                for batch in batches:
                    sizes = []
                    for text in batch.column("text"):
                        ids = encoder.encode((text.as_py() or b"").decode("utf-8", "replace"))
                        writer.add(ids)
                        writer.add(end)
                        sizes.append(len(ids) + 1)
                    lists.write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())],
                                                                 schema=index))
                    docs, total = docs + len(sizes), total + sum(sizes)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "docs": docs, "ids": total}])

    rows = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id"))
    written = rows.mapInArrow(write, "part bigint, path string, docs bigint, ids bigint").collect()
    return [{"path": r.path, "docs": r.docs, "ids": r.ids} for r in sorted(written)]


def sequence(reader: pa.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of an open token file; the ids are a view of the file's memory."""
    batch = reader.get_batch(number // BATCH_SEQUENCES)
    ids, mask = (column[number % BATCH_SEQUENCES].values for column in batch.columns)
    return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)


def documents_in(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Id and token ids of each document of a token file, in order."""
    with open_file(path) as source, open_file(f"{path}.index") as index_source:
        reader, lists = pa.ipc.open_file(source), pa.ipc.open_file(index_source)
        batches = (reader.get_batch(i) for i in range(reader.num_record_batches))
        rest = np.empty(0, np.uint16)
        for i in range(lists.num_record_batches):
            for doc, n in zip(*(c.to_pylist() for c in lists.get_batch(i).columns)):
                parts, missing = [rest[:n]], n - len(rest)
                while missing > 0:
                    new = next(batches).column("ids").flatten().to_numpy()
                    parts.append(new[:missing])
                    rest, n, missing = new, missing, missing - len(new)
                rest = rest[n:]
                yield doc, np.concatenate(parts)


def read_documents(spark: SparkSession, files: list[dict]) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files ``write_tokens`` returned.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is
    taken over the ids as little-endian numbers of 32 bits.
    """
    starts = np.r_[0, np.cumsum([f["ids"] for f in files])].tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, rows = row["start"], []
                for doc, ids in documents_in(row["path"]):
                    rows.append((doc, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    paths = spark.createDataFrame([(f["path"], s) for f, s in zip(files, starts)], "path string, start bigint")
    return (paths.repartition(max(1, len(files))).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
