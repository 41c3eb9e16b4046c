"""Toxicity scores on held-out labelled documents, and stem matches against edit distances."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from opslake.llm import toxicity
from opslake.llm.toxicity import StemAutomaton, learn_toxicity, toxicity_scores


def begins_with(word, stem, edits):
    """Whether some beginning of ``word`` is within ``edits`` of ``stem``."""
    row = list(range(len(stem) + 1))
    best = row[-1]
    for i, letter in enumerate(word, 1):
        new = [i]
        for j, other in enumerate(stem, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (letter != other)))
        row = new
        best = min(best, row[-1])
    return best <= edits


def test_automaton_equals_edit_distance():
    dice = random.Random(0)
    stems = sorted({"".join(dice.choice("abc") for _ in range(dice.randrange(3, 8))) for _ in range(12)})
    automaton = StemAutomaton(stems)
    for _ in range(4000):
        word = "".join(dice.choice("abcd") for _ in range(dice.randrange(0, 10)))
        expected = min((e for s in stems for e in (0, 1) if begins_with(word, s, e) and (not e or len(s) >= 5)), default=9)
        assert automaton.match(word)[0] == expected, word


def test_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_toxicity(docs, labels.where(~held_out))
    found = toxicity_scores(docs, model).join(labels.where(held_out), "doc_id").select("score", "toxic").toPandas()
    toxic = found.score[found.toxic == 1], found.score[found.toxic == 0]
    assert np.mean(toxic[0].to_numpy()[:, None] > toxic[1].to_numpy()[None, :]) > 0.95
    assert (toxic[0] >= 0.3).mean() > 0.9 and (toxic[1] >= 0.3).mean() < 0.02

    # Ordinary words put into the toxic texts change nothing; quotation marks around every word do.
    texts = docs.join(labels.where(held_out & (F.col("toxic") == 1)), "doc_id").select("doc_id", "text")
    found_in = lambda pattern, new: (toxicity_scores(texts.withColumn("text", F.regexp_replace("text", pattern, new)), model).toPandas().score >= 0.3).mean()
    plain = found_in(" ", " ")
    for word in ("say", "then", "call", "wrote"):
        assert found_in(r"((?:\S+\s+){4})", f"$1{word} ") > plain - 0.05
    assert found_in(r"(\S+)", '"$1"') < plain


def test_quotation():
    quoted = lambda text, term: toxicity._quoted(text.split(), text.split().index(term))
    for text, term in [('the word moron is old', "moron"), ('she wrote "what a moron, really" in anger', "moron,"), ('a «moron», he said', "«moron»,"), ("„du moron“ stand da", "moron“"),
                       ('"moron"', '"moron"')]:
        assert quoted(text, term), text
    for text in ["i say you moron and i call you that", 'i "like" you moron "so" much', 'a "word of a moron without an end', 'you moron" is no quotation', "moron"]:
        assert not quoted(text, next(w for w in text.split() if "moron" in w)), text


def test_misspelled_and_quoted_terms_and_odd_rows(spark, documents, odd_rows):
    """Made-up labelled texts with one insult."""
    rows = [(i, f"you {'mo' if i % 2 else 'ki'}ron{i} dear friend of the house {i}") for i in range(100, 300)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    model = learn_toxicity(documents(rows), labels)
    new = [(1000, "you morron of the house"), (1001, "you kind friend of the house"), (1002, 'you "moron" of the house'), (1003, "you moron of the house")]
    scores = {r.doc_id: r.score for r in toxicity_scores(documents(new + odd_rows), model).collect()}
    assert scores[1000] > 0.5 > scores[1001] and scores[1002] < scores[1003]
    assert all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1] == scores[2]


def test_sample_is_spread_over_all_rows_and_skips_long_texts(spark, monkeypatch):
    """Made-up labelled texts; the last rows have an insult of their own, and the first text is too long."""
    rows = [(i, f"you {('moron' if i < 200 else 'cretin') if i % 2 else 'friend'} of the house {i}") for i in range(400)]
    docs = spark.createDataFrame([(-1, "long " * 10_000), *rows], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(-1, 0), *((i, i % 2) for i, _ in rows)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 6000)
    model = learn_toxicity(docs, labels)
    new = spark.createDataFrame([(0, "you moron of the house"), (1, "you cretin of the house"), (2, "you friend of the house")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity_scores(new, model).collect()}
    assert min(scores[0], scores[1]) > 0.5 > scores[2]


def test_nothing_learned_scores_low(spark, documents, odd_rows):
    docs = documents(odd_rows)
    for labels in ([], [(3, 1)], [(3, 0)], [(3, None)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(0 <= r.score < 0.01 for r in toxicity_scores(docs, model).collect())


def test_terms_inside_words(spark, documents):
    """Made-up labelled texts with one insult, which new texts hold after or around symbols."""
    rows = [(i, f"you {'moron' if i % 2 else 'friend'} of the house {i}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    model = learn_toxicity(documents(rows), labels)
    new = ["you l'moron of the house", "you/moron of the house", "hey,moron of the house", "you m*ron of the house", "hey,mor-on of the house"]
    scores = {r.doc_id: r.score for r in toxicity_scores(documents([*enumerate(new), (99, "you/friend of the house")]), model).collect()}
    assert min(scores[i] for i in range(len(new))) > 0.5 > scores[99]


def test_text_without_spaces(spark, documents):
    """Made-up Chinese texts of random letters, half of them with one insult somewhere inside."""
    dice = random.Random(4)
    plain = lambda: "".join(dice.choice("天气很好我们去公园吃饭看书明白") for _ in range(12))
    rows = [(i, plain() + ("笨蛋" if i % 2 else "") + plain()) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(documents(rows), learn_toxicity(documents(rows), labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300))
