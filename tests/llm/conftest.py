import pytest

from pyspark.sql import SparkSession


@pytest.fixture
def documents(spark: SparkSession):
    """Makes a table of documents from (doc_id, text) rows, with columns whose names operators use too."""

    def make(rows, partitions=3):
        schema = "doc_id long, text string, source string, size long, shard int, fingerprint string, label string"
        full = [(i, t, f"s{(i or 0) % 3}" if i != 7 else None, 5, 1, "x", None) for i, t in rows]
        return spark.createDataFrame(full, schema).repartition(partitions)

    return make


#: Made-up texts: missing, empty, blank, very short, repeated, non-ASCII and long ones.
ODD_ROWS = [
    (0, None), (1, ""), (2, " \t\n "), (3, "one"), (4, "Zwei Wörter"), (5, "a b c"), (6, "A b C"), (7, "ends\x1fwith\x85odd\xa0spaces"),
    (8, "x " * 30_000), (9, "same text in two rows"), (9, "same text in two rows"), (None, "no id"), (None, None), (10, "é" * 500),
]


@pytest.fixture
def odd_rows():
    return list(ODD_ROWS)
