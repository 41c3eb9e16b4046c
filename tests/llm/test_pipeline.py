"""Every stage of the corpus pipeline on small made-up tables with missing and repeated ids."""

import random

import pytest

import corpus_pipeline
from opslake.tables.fs import scratch_dir

DICE = random.Random(3)


def prose(n=60):
    return " ".join(f"w{DICE.randrange(10**6)}" for _ in range(n))


LEAK, COPIED = prose(30), prose()
COMMON = "river stone garden window market letter summer winter bridge paper music silver".split()


def remark(word):
    """A made-up remark of any length about someone."""
    return f"you {word} of the house {' '.join(DICE.choices(COMMON, k=DICE.randrange(5, 90)))}"


SCHEMA = "doc_id long, text string, source string, shard int, `a.b` string, row int"


@pytest.fixture(scope="module")
def folder(spark):
    """Labelled documents teach one made-up insult. Among the rest are rows without an id and two ids used for several texts."""
    path = scratch_dir(spark, "test-corpus")
    labelled = [(i, remark("moron" if i % 2 else "friend")) for i in range(1000, 1300)]
    rest = [(None, f"{prose()} {LEAK}"), (None, prose()), (None, remark("moron")), (1, prose()), (1, f"{prose()} {LEAK}"), (2, COPIED),
            (2, prose()), (3, COPIED), (4, None), (5, ""), (6, prose()), (6, f"you moron, moron {prose(8)}")]
    rows = [(i, t, "a" if n % 3 else None, 7, "x", n) for n, (i, t) in enumerate(rest + labelled)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept_by(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert found.columns == docs.columns
    return {r.row for r in found.collect() if r.row < 12}


@pytest.mark.parametrize("name, gone", [("toxicity", {2, 11}), ("near duplicates", {7, 9}), ("benchmark decontamination", {0, 4})])
def test_filters_judge_each_row(spark, folder, name, gone):
    assert kept_by(spark, folder, name) == set(range(12)) - gone


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    rows = [r for r in found.collect() if r.row < 12]
    assert {r.row for r in rows} <= {1, 3, 5, 6, 8, 10} and {"slot", "grown_shard", "a.b"} <= set(found.columns)
    assert not any(LEAK in (r.text or "") for r in rows)


def test_empty_tables(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []
