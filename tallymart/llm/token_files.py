"""Token ids in Arrow files of equal-length sequences.

Documents are range-partitioned by id.  Every task encodes its share, ends each document
with ``END`` and writes two Arrow files: ``sequences``, whose record batches hold fixed-size
lists of ids and masks, and ``documents``, with the place of each document.  Sequence k lies
at a known place of a known batch, so a reader maps the file and takes it without a copy.
A task names its files anew in every attempt and reports them when it is done, so repeated
or lost attempts leave nothing that a reader would see.
"""

from __future__ import annotations

import gc
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymart.llm.common import open_folder, read_table, stored, text_of
from tallymart.sources.store import checkpoint_root, new_version

#: Id after the last one of each document.
END = 2
#: Ids in a sequence, and sequences in a record batch.
LENGTH, ROWS = 2048, 256
#: Words whose ids a worker remembers.
REMEMBERED = 1_200_000

#: Words that are encoded as one text.
TOGETHER = 256

#: Marks that the tokenizer splits off a word that they end.
MARKS = ".,;:!?"


class WordEncoder:
    """Encodes texts by their words, each of which the tokenizer sees once.

    The tokenizer splits words off before it merges bytes, so the ids of a text are
    those of its words.  Texts with a space next to other white space are encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # Tokens that begin with a space, which the vocabulary writes as this letter.
        self.spaced = np.array([(self.tokenizer.id_to_token(k) or "").startswith("Ġ") for k in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}
        self.blank: set[str] = set()
        self.marks = dict(zip(MARKS, self._ids(list(MARKS))))

    def _ids(self, texts: list[str]) -> list[bytes]:
        kind = np.dtype(self.kind).char
        return [array(kind, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spaced_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words`` with a space before it, many of them encoded as one text."""
        found = []
        parts = [words[k:k + TOGETHER] for k in range(0, len(words), TOGETHER)]
        for part, encoded in zip(parts, self.tokenizer.encode_batch_fast(["".join([f" {w}" for w in p]) for p in parts], add_special_tokens=False)):
            ids = np.array(encoded.ids, self.kind)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(part):
                flat, at = ids.tobytes(), (starts * ids.itemsize).tolist()
                found += [flat[a:b] for a, b in zip(at, [*at[1:], len(flat)])]
            else:  # some word has spaces of its own
                found += self._ids([f" {w}" for w in part])
        return found

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words with a space before them."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {w: self.known[w] for w in words.intersection(self.known)}
        new = words.difference(self.known)
        ended = {w for w in new if w[-1:] in self.marks and w[-2:-1].isalpha()}
        stems = list((new - ended | {w[:-1] for w in ended}).difference(self.known))
        self.known.update(zip(stems, self._spaced_ids(stems)))
        self.known.update([(w, self.known[w[:-1]] + self.marks[w[-1]]) for w in ended])
        self.blank.update(w for w in new if not w or w[0].isspace() or w[-1].isspace())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.

        Python's cycle collector rests meanwhile: it would go through millions of words that form no cycles.
        """
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [text.split(" ") for text in texts]
        self._learn(set().union(*parts))
        parts = [p if self.blank.isdisjoint(p) else [t] for t, p in zip(texts, parts)]
        firsts = self._ids([p[0] for p in parts])
        return [np.frombuffer(first + b"".join(map(self.known.__getitem__, p[1:])), self.kind) for first, p in zip(firsts, parts)]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def _sequences(ids: np.ndarray, real: int) -> pa.RecordBatch:
    """``ids``, a multiple of ``LENGTH`` of which the first ``real`` ones are no padding, as a record batch."""
    mask = pa.array(np.arange(len(ids)) < real)
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(ids), LENGTH), pa.FixedSizeListArray.from_arrays(mask, LENGTH)], ["ids", "mask"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Write one task's documents; yield a row with the files' names and number of ids."""
    encode = encoder(tokenizer)
    files, root = open_folder(folder)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    end, size, total = np.array([END], encode.kind), LENGTH * ROWS, 0
    documents = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
    schema = _sequences(np.zeros(0, encode.kind), 0).schema
    batch = next(batches, None)
    if batch is None:
        return
    with files.open_output_stream(f"{root}/{name}.sequences") as a, files.open_output_stream(f"{root}/{name}.documents") as b, \
            pa.ipc.new_file(a, schema) as sequences, pa.ipc.new_file(b, documents) as index:
        rest = np.zeros(0, encode.kind)
        while batch is not None:
            if len(batch):
                encoded = encode.encode(batch["text"].to_pylist())
                counts = np.array([len(x) + 1 for x in encoded], np.int64)
                starts = total + np.cumsum(counts) - counts
                index.write_batch(pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(starts), pa.array(counts)], schema=documents))
                total += int(counts.sum())
                rest = np.concatenate([rest, *(x for ids in encoded for x in (ids, end))])
                for k in range(0, len(rest) - size + 1, size):
                    sequences.write_batch(_sequences(rest[k:k + size], size))
                rest = rest[len(rest) // size * size:]
            batch = next(batches, None)
        padded = np.concatenate([rest, np.zeros(-len(rest) % LENGTH, encode.kind)])
        sequences.write_batch(_sequences(padded, len(rest)))
    yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "name": name, "n_ids": total}])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) in ascending order of id below ``folder``.

    Returns the list of files in order: ``name``, ``n_ids`` and ``start``, the number of ids before.
    Nulls come first, a null text is empty, and rows that repeat an id are ordered by text.
    """
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", text_of().alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    written = stored(ordered.mapInArrow(lambda rows: _write(rows, folder, tokenizer), "part long, name string, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("name", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


class TokenFile:
    """Random access to the ids of one ``sequences`` file."""

    def __init__(self, files: fs.FileSystem, path: str):
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k``."""
        row = self.reader.get_batch(k // ROWS).slice(k % ROWS, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to ``stop``, whichever batches they lie in."""
        size = LENGTH * ROWS
        parts = []
        for k in range(start // size, -(-stop // size)):
            values = self.reader.get_batch(k)["ids"].flatten().to_numpy()
            parts.append(values[max(0, start - k * size):stop - k * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    for file in (row for batch in batches for row in batch.to_pylist()):
        tokens = TokenFile(files, f"{root}/{file['name']}.sequences")
        with files.open_input_file(f"{root}/{file['name']}.documents") as f:
            index = pa.ipc.open_file(f)
            for documents in map(index.get_batch, range(index.num_record_batches)):
                starts, counts = documents["start"].to_numpy(), documents["n_tokens"].to_numpy()
                sums = [zlib.crc32(tokens.ids(a, a + n).astype("<u4")) for a, n in zip(starts.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [documents["doc_id"], pa.array(starts + file["start"]), documents["n_tokens"], pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(written: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum (of 32-bit ids) of every document, taken from the files."""
    return written.repartition(max(1, written.count()), "name").mapInArrow(lambda rows: _read(rows, folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to Arrow files and list the documents that these hold."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    to = f"{checkpoint_root(spark)}/tokens-{new_version()}"
    return read_documents(write_token_files(read_table(spark, folder, "documents"), to, path), to)
