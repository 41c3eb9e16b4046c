"""Quality verdicts against labelled documents."""

import os

from opslake.llm.quality import quality_report


def test_labelled_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality_report(docs).join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    count = {(r.quality, r.kept): r["count"] for r in found}
    assert count[1, True] > 0.95 * (count[1, True] + count.get((1, False), 0))
    assert count[0, False] > 0.7 * (count[0, False] + count.get((0, True), 0))
