"""Shuffled shards keep every row, fill their slots and grow without dealing anew."""

from collections import Counter, defaultdict

from opslake.llm.sharding import shuffle_into_shards, write_shards


def rows_of(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_every_row_gets_its_own_slot(documents, odd_rows):
    docs = documents(odd_rows + [(i, f"text {i}") for i in range(100, 900)])
    found = shuffle_into_shards(docs, 7, seed=1, bucket_bytes=500)
    assert rows_of(found.select(docs.drop("shard").columns)) == rows_of(docs.drop("shard"))
    slots = defaultdict(list)
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_shard_more_takes_rows_only_into_itself(documents):
    docs = documents([(i, "t") for i in range(2000)])
    now = {r.doc_id: (r.shard, r.grown_shard) for r in shuffle_into_shards(docs, 9).collect()}
    later = {r.doc_id: r.shard for r in shuffle_into_shards(docs, 10).collect()}
    assert {i: grown for i, (_, grown) in now.items()} == later
    assert all(grown in (shard, 9) for shard, grown in now.values())
    assert 100 < sum(grown == 9 for _, grown in now.values()) < 300


def test_order_is_shuffled_and_repeatable(documents):
    rows = [(i, f"text {i}") for i in range(300)]
    order = lambda parts, seed: [r.doc_id for r in shuffle_into_shards(documents(rows, parts), 1, seed).orderBy("slot").collect()]
    first = order(2, 5)
    assert first == order(5, 5) != order(2, 6)
    assert first != sorted(first) and sum(a < b for a, b in zip(first, first[1:])) in range(110, 190)


def test_written_shards(spark, documents, tmp_path):
    write_shards(documents([(i, "t") for i in range(50)]), str(tmp_path / "out"), 3)
    assert spark.read.parquet(str(tmp_path / "out")).select("doc_id").distinct().count() == 50


def test_empty_table(documents):
    assert shuffle_into_shards(documents([(1, "x")]).where("false"), 4).collect() == []
