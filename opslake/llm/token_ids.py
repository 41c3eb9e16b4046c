"""Token ids of a corpus in compact binary files, for training jobs that read them with numpy.

A vocabulary of 49,408 ids needs 16 bits an id, so each id takes that fixed width and not 32 bits.
A file holds, one after the other:

* blocks of ``BLOCK_IDS`` ids, the last one shorter, packed from the lowest bit up;
* an index, an Arrow stream with one row: ``doc_id`` and ``n_tokens`` of each document in order,
  and ``block_offsets``, the byte at which each block starts; its metadata name the width ``bits``;
* the size of the index as 8 bytes, and ``MAGIC``.

``PackedFile`` reads any run of ids without touching the blocks before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opslake.llm.text import CodedWords, bounded_slices, total_bytes

MAGIC = b"PACKIDS1"
#: A multiple of 64, so that blocks start at whole bytes whatever the width.
BLOCK_IDS = 1 << 16
FILE_BYTES = 128 << 20
#: For known words and their ids in each Python worker, some 45 bytes a word; words forgotten too early are tokenized again.
WORD_BYTES = 32 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as numbers of ``bits`` bits without gaps: 64 ids make ``bits`` words of 64 bits."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), bits), np.uint64)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack`` made."""
    rows = -(-count // 64)
    words = np.frombuffer(data.ljust(rows * bits * 8, b"\0"), "<u8", rows * bits).reshape(rows, bits)
    ids, mask = np.empty((rows, 64), np.uint32), np.uint64((1 << bits) - 1)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value |= words[:, word + 1] << np.uint64(64 - shift)
        ids[:, k] = value & mask
    return ids.reshape(-1)[:count]


class WordIds:
    """Token ids of texts, each distinct word tokenized once and held while it keeps coming.

    This needs a tokenizer that parts texts at white space and drops it. Words and ids are Arrow
    columns, which take less time and memory than a Python object for each word.
    """

    def __init__(self, definition: str, most_bytes: int = WORD_BYTES) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.most_bytes, self.met, self.calls = most_bytes, np.empty(0, np.int64), 0

    def _tokenized(self, words: list[str]) -> pa.Array:
        """Ids of each word; words are handed over many at a time and told apart by the places of their tokens."""
        ids, bounds = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        # One group at a time, as the tokenizer's own record of a token takes a hundred bytes or more.
        for start in range(0, len(words), 500):
            group = words[start : start + 500]
            found = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)) + 1)
            starts = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            bounds.append(bounds[-1][-1] + 4 * np.searchsorted(starts, ends))
            ids.append(np.array(found.ids, np.uint32))
        buffers = [None, pa.py_buffer(np.concatenate(bounds)), pa.py_buffer(np.concatenate(ids))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), buffers)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of each of the distinct ``words``."""
        # Only the given words are hashed, as a hash table of all known ones would take far more memory.
        found = pc.fill_null(pc.index_in(self.words, value_set=words), -1).to_numpy()
        known = np.flatnonzero(found >= 0)
        places = np.full(len(words), -1)
        places[found[known]] = known
        new = np.flatnonzero(places < 0)
        places[new] = np.arange(len(self.words), len(self.words) + len(new))
        added = words.take(pa.array(new))
        self.words = pa.concat_arrays([self.words, added])
        self.ids = pa.concat_arrays([self.ids, self._tokenized(added.to_numpy(zero_copy_only=False).tolist())])
        self.calls += 1
        self.met = np.r_[self.met, np.zeros(len(new), np.int64)]
        self.met[places] = self.calls
        ids = self.ids.take(pa.array(places))
        while self.words.nbytes + self.ids.nbytes > self.most_bytes:
            kept = np.argsort(self.met, kind="stable")[-(-len(self.met) // 2) :]
            self.words, self.ids, self.met = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.met[kept]
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end_id`` after each text, and the number of ids of each text."""
        split = CodedWords.of(texts)
        found = pa.concat_arrays([self._ids_of(split.distinct), pa.array([np.uint32(end_id).tobytes()], pa.large_binary())])
        taken = found.take(pa.array(np.insert(split.codes, split.ends, len(found) - 1)))
        upto = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1] // 4
        ids = np.frombuffer(taken.buffers()[2], np.uint32, upto[-1])
        return ids, np.diff(upto[split.ends + np.arange(1, len(texts) + 1)], prepend=0)


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """Kept by a Python worker from task to task."""
    return WordIds(definition)


class PackedWriter:
    """Writes one file, block by block."""

    def __init__(self, path: str, bits: int) -> None:
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rsplit("/", 1)[0])
        self.file, self.bits = store.open_output_stream(name), bits
        self.waiting, self.offsets, self.doc_ids, self.sizes = np.empty(0, np.uint32), [], [], []

    def _write(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCK_IDS):
            self.offsets.append(self.file.tell())
            self.file.write(pack(ids[start : start + BLOCK_IDS], self.bits))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.sizes.append(sizes)
        ids = np.concatenate([self.waiting, ids])
        whole = len(ids) // BLOCK_IDS * BLOCK_IDS
        self._write(ids[:whole])
        self.waiting = ids[whole:]

    def close(self) -> int:
        """Finish the file; returns its number of ids."""
        self._write(self.waiting)
        sizes = np.concatenate(self.sizes)
        lists = {
            "doc_id": pa.ListArray.from_arrays([0, len(sizes)], pa.concat_arrays(self.doc_ids)),
            "n_tokens": pa.array([sizes]),
            "block_offsets": pa.array([self.offsets], pa.list_(pa.int64())),
        }
        table = pa.table(lists).replace_schema_metadata({"bits": str(self.bits)})
        start = self.file.tell()
        with pa.ipc.new_stream(self.file, table.schema) as stream:
            stream.write_table(table)
        self.file.write((self.file.tell() - start).to_bytes(8, "little") + MAGIC)
        self.file.close()
        return int(sizes.sum())


class PackedFile:
    """Documents and ids of one file; only the index is read at first."""

    def __init__(self, path: str) -> None:
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        end = self.file.size() - 16
        tail = self.file.read_at(16, end)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} holds no packed token ids")
        size = int.from_bytes(tail[:8], "little")
        index = pa.ipc.open_stream(self.file.read_at(size, end - size)).read_all().combine_chunks()
        self.bits = int(index.schema.metadata[b"bits"])
        self.doc_ids = index["doc_id"].chunk(0).flatten()
        self.block_offsets = index["block_offsets"].chunk(0).flatten().to_numpy()
        sizes = index["n_tokens"].chunk(0).flatten().to_numpy()
        #: Where each document's ids start in the file, and where the last one's end.
        self.starts = np.r_[0, np.cumsum(sizes)]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``."""
        if start >= end:
            return np.empty(0, np.uint32)
        block, skipped = divmod(start, BLOCK_IDS)
        skipped -= skipped % 64
        at = int(self.block_offsets[block]) + skipped * self.bits // 8
        first = block * BLOCK_IDS + skipped
        data = self.file.read_at(-(-(end - first) * self.bits // 8), at)
        return unpack(data, self.bits, end - first)[start - first :]


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of all ``docs`` (doc_id, text) to the new folder ``path``, in ascending doc_id order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the submitting process can read and whose
    pre-tokenizer drops white space. ``end_id`` follows each document; no other special tokens are
    added. NULL and empty texts are that one id. Rows without a doc_id come first; rows that share
    one are ordered by their texts' hashes. An empty table gives no files; other columns are ignored.

    A file holds ``file_bytes`` of text, about. Each attempt at a task writes a file of its own, and
    the table in ``path/files`` names those that count, so lost executors leave no wrong files in it.
    Every executor must reach ``path``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    bits = max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id, 1).bit_length()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, to = TaskContext.get().partitionId(), _word_ids(definition.value), None
        name = f"ids-{part:06}-{uuid.uuid4().hex[:8]}.bin"
        for batch in bounded_slices(batches):
            to = to or PackedWriter(f"{path}/{name}", bits)
            to.add(batch["doc_id"], *words.encode(batch["text"], end_id))
        if to:
            columns = [pa.array([part]), pa.array([name]), pa.array([to.close()]), to.doc_ids[0][:1]]
            yield pa.RecordBatch.from_arrays(columns, ["part", "file", "n_ids", "first_doc_id"])

    files = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total_bytes(docs) // file_bytes))
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(files, *order).sortWithinPartitions(*order)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(written, f"part long, file string, n_ids long, first_doc_id {id_type}").write.parquet(f"{path}/files")


def read_token_ids(spark: SparkSession, path: str, ids_at_once: int = 1 << 20) -> DataFrame:
    """(doc_id, start, ids) of every document in the folder ``path``.

    ``start`` counts the ids of all documents before it. ``ids`` are little-endian 32-bit integers,
    which ``numpy.frombuffer(ids, "<u4")`` reads.
    """
    files = spark.read.parquet(f"{path}/files")
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = files.select("file", before.alias("before")).repartition(max(1, files.count()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, before in (row.values() for batch in batches for row in batch.to_pylist()):
            file = PackedFile(f"{path}/{name}")
            first = 0
            while first < len(file.doc_ids):
                start = file.starts[first]
                last = max(first + 1, int(np.searchsorted(file.starts, start + ids_at_once, "right")) - 1)
                bounds = file.starts[first : last + 1]
                ids = file.ids(int(start), int(bounds[-1])).astype("<u4")
                offsets = pa.py_buffer(((bounds - start) * 4).astype(np.int64))
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, offsets, pa.py_buffer(ids)])
                columns = [file.doc_ids[first:last], pa.array(bounds[:-1] + before), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                first = last

    id_type = files.schema["first_doc_id"].dataType.simpleString()
    return numbered.mapInArrow(documents, f"doc_id {id_type}, start long, ids binary")
