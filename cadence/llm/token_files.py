"""Token-id files: tokenized documents in one global order, Huffman-coded.

Documents are range-sorted by id and tokenized; the ids of all documents are
counted, a canonical length-limited Huffman code is built from the counts, and
each task writes one file of independent blocks.  A catalogue table lists every
block with its place, its tokens and its documents, so a reader decodes any block
by itself.  Files that no catalogue row names (left by a lost executor's attempt)
are never read.

Null texts count as empty; every document ends with ``end_id``.  Documents with a
null id come first; documents with equal ids keep one fixed order.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import filesystem, read_table, remove, stored, work_folder
from cadence.llm.huffman import Codebook, code_lengths
from cadence.llm.ordering import running_total
from cadence.llm.words import text_bytes

END_ID = 2
BLOCK_TOKENS = 1 << 18
# Words an encoder learns before it forgets those that it has not met since the last time.
CACHED_WORDS = 250_000

# A single space between two other characters always starts a new piece for a
# byte-level tokenizer, so the text on both sides can be tokenized apart.
_BREAK = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Token ids of texts; a byte-level tokenizer sees each distinct word once."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        before = settings.get("pre_tokenizer") or {}
        self.by_word = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not settings.get("normalizer")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in settings.get("added_tokens", []))
        )
        # Ids whose token begins with a space: where words begin in a joined text.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.opens[number] = token[:1] == "\u0120"
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Ids of words after a space, from many words joined into one text."""
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            ids = self._encode([" " + " ".join(part)])[0]
            starts = np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * 4
            if len(starts) == len(part):
                ends = [*starts[1:].tolist(), len(ids)]
                self.known.update(zip(part, [ids[i:j] for i, j in zip(starts.tolist(), ends)]))
            else:
                self.known.update(zip(part, self._encode([f" {w}" for w in part])))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if not self.by_word:
            return self._encode(texts)
        split = [t.split(" ") for t in texts]
        used = set(chain.from_iterable(split))
        new = list(used.difference(self.known))
        # Wide gaps stay inside a piece; an empty word or one after a white space tells of one.
        wide = {w for w in new if not w or w[0].isspace()}
        if wide:
            split = [words if wide.isdisjoint(words) else _BREAK.split(t) for t, words in zip(texts, split)]
            used = set(chain.from_iterable(split))
            new = list(used.difference(self.known))
        # The first word of a text has no space before it.
        heads = self._encode([words.pop(0) for words in split])
        if len(self.known) + len(new) > CACHED_WORDS:
            self.older, self.known, new = self.known, {}, list(used)
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        self._learn([w for w in new if w not in self.known])
        get = self.known.__getitem__
        return [head + b"".join(map(get, words)) for head, words in zip(heads, split)]


@lru_cache(1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this process, so that tasks share what it has learnt."""
    return Encoder(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, place, ids)`` in ascending order of ``doc_id``.

    ``place`` grows with the order; ``ids`` are little-endian 32-bit integers.
    """
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", F.monotonically_increasing_id().alias("place"), "text")
    )
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_json)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [x + end for x in own(batch.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(ids, pa.binary())],
                    ["doc_id", "place", "ids"],
                )

    return ordered.mapInArrow(encode, "doc_id long, place long, ids binary")


def token_counts(tokens: DataFrame) -> np.ndarray:
    """Occurrences of every id; as many numbers as the vocabulary has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            bounds, data = text_bytes(batch.column(0))
            found = np.bincount(data[bounds[0] : bounds[-1]].view("<u4"))
            if len(found) > len(total):
                found[: len(total)] += total
                total = found
            else:
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = (
        tokens.select("ids").mapInArrow(count, "id long, n long")
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    )
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _block(book: Codebook, doc_ids: list, ids: list[np.ndarray]) -> bytes:
    """Header (documents, tokens, checkpoints, words), then the parts it counts."""
    flat = np.concatenate(ids)
    words, checkpoints = book.encode(flat)
    known = np.array([d is not None for d in doc_ids], np.uint8)
    return b"".join(x.tobytes() for x in (
        np.array([len(ids), len(flat), len(checkpoints), len(words)], "<u8"),
        np.array([d or 0 for d in doc_ids], "<i8"),
        known,
        np.array([len(x) for x in ids], "<u8"),
        checkpoints,
        words,
    ))


def read_block(data: bytes, book: Codebook) -> tuple[list, list[np.ndarray]]:
    """The document ids of a block and the token ids of each."""
    docs, tokens, checkpoints, words = np.frombuffer(data, "<u8", 4).astype(int)
    at, parts = 32, []
    for kind, count in (("<i8", docs), ("u1", docs), ("<u8", docs), ("<u4", checkpoints), (">u4", words)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    doc_ids, known, sizes, marks, payload = parts
    flat = book.decode(payload, marks, tokens)
    ends = np.cumsum(sizes.astype(np.int64))
    return [int(d) if k else None for d, k in zip(doc_ids, known)], np.split(flat, ends[:-1])


def write_token_files(tokens: DataFrame, book: Codebook, folder: str) -> DataFrame:
    """Writes the files of blocks under ``folder``; the catalogue, one row per block."""
    lengths = book.lengths
    kind = "path string, offset long, bytes long, place long, docs long, tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codebook(lengths)
        path, sink, offset, rows = f"{folder}/{uuid.uuid4().hex}.ids", None, 0, []
        doc_ids, ids, size, first = [], [], 0, None

        def flush() -> None:
            nonlocal sink, offset, doc_ids, ids, size
            data = _block(own, doc_ids, ids)
            if sink is None:
                files, inner = filesystem(path)
                files.create_dir(inner.rpartition("/")[0], recursive=True)
                sink = files.open_output_stream(inner, compression=None)
            sink.write(data)
            rows.append((path, offset, len(data), first, len(ids), size))
            offset, doc_ids, ids, size = offset + len(data), [], [], 0

        for batch in batches:
            for doc_id, place, found in zip(*(batch.column(i) for i in range(3))):
                if not ids:
                    first = place.as_py()
                doc_ids.append(doc_id.as_py())
                ids.append(np.frombuffer(found.as_buffer(), "<u4").copy())
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    flush()
        if ids:
            flush()
        if sink is not None:
            sink.close()
            names = [x.split()[0] for x in kind.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])

    return stored(tokens.mapInArrow(write, kind), f"{folder}/catalogue")


def read_token_files(catalogue: DataFrame, book: Codebook, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files.

    ``start`` is the number of ids of all documents before it in the global order; the
    totals go to the new folder ``folder``.
    """
    blocks = catalogue.select("place", "tokens", F.struct("path", "offset", "bytes").alias("block"))
    blocks = running_total(blocks, "tokens", [F.col("place").asc()], folder).select("block.*", F.col("before").alias("start"))
    lengths = book.lengths

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codebook(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                files, inner = filesystem(row["path"])
                with files.open_input_file(inner) as source:
                    doc_ids, ids = read_block(source.read_at(row["bytes"], row["offset"]), own)
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()),
                    pa.array(row["start"] + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, catalogue.sparkSession.sparkContext.defaultParallelism * 4)
    return blocks.repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_documents(docs: DataFrame, tokenizer_json: str, folder: str) -> tuple[DataFrame, Codebook]:
    """Tokenizes, counts and writes all documents; the catalogue and the code."""
    staged = f"{folder}/staged"
    tokens = stored(tokenize(docs, tokenizer_json), staged)
    book = Codebook(code_lengths(token_counts(tokens)))
    catalogue = write_token_files(tokens, book, f"{folder}/files")
    remove(docs.sparkSession, staged)
    return catalogue, book


def tokenizer_settings(path: str | None = None) -> str:
    """A tokenizer's JSON; by default ``byte_bpe_50k.json`` of ``$TOKENIZER_DIR``."""
    with open(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as source:
        return source.read()


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token-id files and reports them from those files."""
    tokenizer_json = tokenizer_settings()
    docs = read_table(spark, source_dir, "documents")
    folder = work_folder(spark, "token-files")
    catalogue, book = encode_documents(docs, tokenizer_json, folder)
    return read_token_files(catalogue, book, f"{folder}/starts")
