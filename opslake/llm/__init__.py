"""Operators that prepare a text corpus for language-model training, as Spark jobs over a
table of documents (``doc_id``, ``text`` and any further columns)."""
