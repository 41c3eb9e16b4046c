"""Token counts without token ids.

Tokenizers split a text into pre-tokens first and never join pieces across white space. So each
distinct white-space-separated word is tokenized once, its number of pieces is kept, and a
document's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from opslake.llm.text import CodedWords, WordTable, bounded_slices

@lru_cache(maxsize=1)
def _pieces(definition: str) -> WordTable:
    """Number of pieces of each word; kept by a Python worker from task to task."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def counted(words: list[str]) -> Iterator[int]:
        for i in range(0, len(words), 10_000):
            yield from map(len, tokenizer.encode_batch_fast(words[i : i + 10_000], add_special_tokens=False))

    return WordTable(counted)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the submitting process can read and
    whose pre-tokenizer parts words at white space; its text goes to the executors. No begin or end
    tokens are added; special strings inside a text count as the library treats them by default.
    NULL and empty texts have no tokens. Repeated rows stay; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(definition.value)
        for batch in bounded_slices(batches):
            words = CodedWords.of(batch["text"])
            each = np.array(pieces.of(words.distinct.to_pylist()), np.int64)[words.codes]
            tokens = np.diff(np.r_[0, np.cumsum(each)][words.ends], prepend=0)
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_slice, f"doc_id {id_type}, n_bytes long, n_tokens long")
