"""Token files against the tokenizer on whole texts, and packing against an exact round trip."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from opslake.llm import queries
from opslake.llm.token_ids import BLOCK_IDS, PackedFile, WordIds, pack, read_token_ids, unpack, write_token_ids
from opslake.tables.fs import scratch_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
END = 2


@pytest.mark.parametrize("bits", [1, 3, 13, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    rng = np.random.default_rng(bits)
    for count in (0, 1, 63, 64, 65, 1000):
        ids = rng.integers(0, 1 << bits, count, dtype=np.uint64).astype(np.uint32)
        data = pack(ids, bits)
        assert len(data) == -(-count * bits // 8) and (unpack(data, bits, count) == ids).all()


def expected(rows):
    """(doc_id, start, ids) by the tokenizer on whole texts; ids missing first."""
    tokenizer, start = Tokenizer.from_file(FILE), 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        yield doc_id, start, ids
        start += len(ids)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_files_hold_the_tables_ids(spark, data_root, table):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text").distinct().collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = scratch_dir(spark, "test-ids")
    write_token_ids(docs, path, FILE, END, file_bytes=100_000)
    found = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_ids(spark, path, 5000).collect())
    want = list(expected(rows))
    assert [x[0] for x in found] == list(np.cumsum([0, *(len(x[2]) for x in found[:-1])]))
    assert [x[1] for x in found] == [x[0] for x in want]
    assert sorted((x[1] or -1, x[2]) for x in found) == sorted((x[0] or -1, x[2]) for x in want)


def test_odd_rows_and_other_columns(spark, documents, odd_rows):
    path = scratch_dir(spark, "test-ids")
    write_token_ids(documents(odd_rows), path, FILE, END)
    found = read_token_ids(spark, path).collect()
    assert sorted((r.doc_id or -1, len(r.ids) // 4) for r in found) == sorted((i or -1, len(ids)) for i, _, ids in expected(odd_rows))


def test_text_ids_and_empty_tables(spark):
    path = scratch_dir(spark, "test-ids")
    write_token_ids(spark.createDataFrame([("b", "two words"), ("a", "one")], "doc_id string, text string"), path, FILE, END)
    assert [(r.doc_id, r.start) for r in read_token_ids(spark, path).orderBy("start").collect()] == [("a", 0), ("b", 2)]
    path = scratch_dir(spark, "test-ids")
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), path, FILE, END)
    assert read_token_ids(spark, path).collect() == []


def test_any_run_of_ids_can_be_read(spark):
    path = scratch_dir(spark, "test-ids")
    text = " ".join(f"word{i % 977}" for i in range(60_000))
    write_token_ids(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").coalesce(1), path, FILE, END)
    whole = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids + [END, END]
    at = 0
    for row in spark.read.parquet(f"{path}/files").orderBy("part").collect():
        file, own = PackedFile(f"{path}/{row.file}"), whole[at : at + row.n_ids]
        for start, end in [(0, 1), (5, 5), (70, 200), (BLOCK_IDS - 3, BLOCK_IDS + 9), (BLOCK_IDS * 2 + 65, BLOCK_IDS * 2 + 66), (0, row.n_ids)]:
            assert file.ids(min(start, row.n_ids), min(end, row.n_ids)).tolist() == own[start:end]
        at += row.n_ids


def test_checksums(spark, data_root):
    found = {r.doc_id: r for r in queries.token_files(spark, f"{data_root}/sf0.001").collect()}
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    for doc_id, start, ids in expected(rows):
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_encoding_takes_little_memory_beside_the_ids():
    with open(FILE, encoding="utf-8") as file:
        words = WordIds(file.read())
    texts = pa.array(["one two three four " * 50_000] * 2)
    tracemalloc.start()
    try:
        ids, sizes = words.encode(texts, END)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes.tolist() == [200_001] * 2 and len(ids) == 400_002
    assert peak < 30 * len(ids)


@pytest.fixture
def word_ids():
    with open(FILE, encoding="utf-8") as file:
        return WordIds(file.read())


def test_known_words_take_little_memory(word_ids):
    texts = pa.array([" ".join(f"made{i}up" for i in range(50_000))])
    tracemalloc.start()
    try:
        before = pa.total_allocated_bytes()
        word_ids.encode(texts, END)
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 100 * 50_000


def test_words_are_tokenized_once_until_forgotten(word_ids):
    tokenized, tokenize = [], word_ids._tokenized
    word_ids._tokenized = lambda words: tokenized.extend(words) or tokenize(words)
    texts = [f"often <|endoftext|> it's{i} NEW{i}\n\u00e9{i} often" for i in range(60)] + [None, " ", "often"]
    whole = Tokenizer.from_file(FILE)
    for most_bytes, again in ((1 << 20, False), (500, True), (0, True)):
        word_ids.most_bytes = most_bytes
        for text in texts + texts:
            ids, sizes = word_ids.encode(pa.array([text], pa.string()), END)
            assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, END] and sizes.tolist() == [len(ids)]
            assert word_ids.words.nbytes + word_ids.ids.nbytes <= most_bytes
        assert (len(tokenized) > len(set(tokenized))) == again
        if most_bytes:
            assert tokenized.count("often") == 1
