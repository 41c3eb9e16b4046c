"""Quality rules that clean a document line by line and then judge what is left of it.

A line fails if it is navigation (short entries side by side), boilerplate (notices on cookies,
copyright, terms or sign-up), mostly symbols, shouting, one word over and over, no finished
sentence, or a copy of an earlier line. A document that loses too large a share of its words with
such lines is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from opslake.llm.text import spaced_words, text_bytes

SYMBOLS = b"#*$%&|<>"
_MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
#: UTF-8 bytes that don't begin a character.
_CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 5
#: What a sentence ends with, closing quotes and brackets included.
SENTENCE_ENDS = tuple(c.encode() for c in ".!?…。！？؟۔।\"”»)")
#: What parts the entries of a menu; marks that prose has inside words count only between spaces.
_PARTS = re.compile(r"[\t|]|»|›|·|•|→| {3}|\s(?:[->/~\\*:]+|–|—)(?=\s)".encode())
#: Phrases of page notices, in the languages of the corpus.
BOILERPLATE = re.compile("|".join((
    "(?:use|uses|using|accept|accept all|manage) (?:of )?cookies", "cookie (?:policy|settings|preferences|notice)", "all rights reserved",
    r"copyright (?:©|\(c\)|[12][0-9]{3})", "© ?[12][0-9]{3}", "terms (?:of (?:use|service)|and conditions|& conditions)", "privacy (?:policy|notice)",
    "sign up (?:for|to|now|today|here)", "subscribe (?:to|now|today)", "(?:our|free|weekly) newsletter", "enable javascript", "create an account",
    "(?:utilise|utilisons|accepter|acceptez) (?:des |les )?cookies", "tous droits réservés", "conditions (?:générales|d'utilisation)", "politique de confidentialité", "inscrivez-vous",
    "(?:verwendet|verwenden|nutzt|nutzen|akzeptieren) cookies", "cookies (?:akzeptieren|zulassen)", "alle rechte vorbehalten", "nutzungsbedingungen", "datenschutzerklärung", "newsletter (?:abonnieren|anmelden)",
    "(?:utiliza|utilizamos|usamos|aceptar) (?:las )?cookies", "todos los derechos reservados", "(?:términos|condiciones) de uso", "política de (?:privacidad|cookies)", "suscríbete",
)))


@dataclass(frozen=True)
class QualityRules:
    """Limits as shares of a line's words, except where said otherwise."""

    min_words: int = 10
    max_repeated: float = 0.2
    navigation_bars: float = 0.2
    #: A menu has three entries or more, none with more words than this.
    entry_words: int = 3
    #: A line is a notice if it has a phrase of one for every so many words; longer ones only mention it.
    notice_words: int = 25
    #: Share of a line that may follow its last finished sentence.
    unfinished: float = 0.5
    #: Lines of so many words may be wrapped text, of which the sentence goes on in the next line.
    wrapped_words: int = 8
    #: The sentence of wrapped text ends within so many further lines.
    wrapped_lines: int = 8
    symbol_words: float = 0.5
    shouted_words: float = 0.7
    same_word: float = 0.5
    #: Shorter lines aren't judged as symbols, shouting or one repeated word.
    min_line_words: int = 4
    #: Share of the document's words that failed lines may take.
    max_lost: float = 0.5


def _is_menu(line: bytes, most: int) -> bool:
    entries = [len(e.split()) for e in _PARTS.split(line)]
    return sum(map(bool, entries)) >= 3 and max(entries) <= most


def _is_unfinished(words: list[bytes], following: Sequence[bytes], rules: QualityRules) -> bool:
    n = len(words)
    tail = next((i for i, w in enumerate(reversed(words)) if w.endswith(SENTENCE_ENDS)), n)
    if tail <= rules.unfinished * n:
        return False
    if not following or not following[0].strip():
        return True
    wrapped = n >= rules.wrapped_words or n >= rules.min_line_words and following[0].decode(errors="replace").lstrip()[:1].islower()
    return not wrapped or not any(w.endswith(SENTENCE_ENDS) for line in following for w in line.split())


def line_failure(line: bytes, words: list[bytes], rules: QualityRules, following: Sequence[bytes] = ()) -> str | None:
    """The rule that a line breaks, if any; ``words`` are the line's, one at least, ``following`` are the next lines."""
    n = len(words)
    if words.count(b"|") >= max(2, rules.navigation_bars * n) or _is_menu(line, rules.entry_words):
        return "navigation"
    text = line.decode(errors="replace")
    notices = len(BOILERPLATE.findall(text.lower()))
    if notices and n <= rules.notice_words * notices:
        return "boilerplate"
    if _is_unfinished(words, following, rules):
        return "unfinished"
    if n < rules.min_line_words:
        return None
    if sum(len(w.rstrip(_MARKS)) + 2 < len(w) or not w.strip(_MARKS) for w in words) >= rules.symbol_words * n:
        return "symbols"
    if sum(w.isupper() for w in text.split()) >= rules.shouted_words * n:
        return "shouting"
    if Counter(words).most_common(1)[0][1] > max(3, rules.same_word * n):
        return "one word"
    return None


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside windows of five that occur twice or more, their first occurrence included."""
    windows = list(zip(*[words[i:] for i in range(WINDOW)]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def _count(text: bytes | None, these: bytes) -> int:
    return len(text) - len(text.translate(None, these)) if text else 0


def judged(text: bytes | None, rules: QualityRules) -> dict:
    """Counts, verdict and cleaned text of one document."""
    words = spaced_words(text)
    seen, kept, lost, copies = set(), [], 0, 0
    lines = text.split(b"\n") if text else []
    for at, line in enumerate(lines, 1):
        own = line.split()
        if own and line in seen:
            copies += 1
            lost += len(own)
        elif own and line_failure(line, own, rules, lines[at : at + rules.wrapped_lines]):
            lost += len(own)
        else:
            kept.append(line)
        if own:
            seen.add(line)
    repeated = repeated_window_words(words)
    failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)) - _count(text, _CONTINUATION),
        "n_symbols": _count(text, SYMBOLS),
        "n_dup_lines": copies,
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": not failed and lost <= rules.max_lost * len(words),
        "lost_words": lost,
        "clean_text": b"\n".join(kept),
    }


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules(), with_text: bool = True) -> DataFrame:
    """One row of counts, verdict and cleaned text for every row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    repeated windows. ``kept`` is false for those and for documents whose failed lines hold more
    than ``max_lost`` of the words. ``clean_text`` has the lines that passed. NULL and empty
    texts have no words and fail. Repeated rows are judged alike; other columns are ignored.
    """
    longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")
    names = [*longs[:5], "base_failed", "kept", "lost_words", *["clean_text"] * with_text]
    kinds = {**{c: pa.int64() for c in longs}, "base_failed": pa.bool_(), "kept": pa.bool_(), "clean_text": pa.string()}

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judged(t, rules) for t in text_bytes(batch["text"])]
            columns = [pa.array([x[c] for x in found], pa.binary() if c == "clean_text" else kinds[c]).cast(kinds[c]) for c in names]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *names])

    sql = {pa.int64(): "long", pa.bool_(): "boolean", pa.string(): "string"}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *[f"{c} {sql[kinds[c]]}" for c in names]])
    return docs.select("doc_id", "text").mapInArrow(per_batch, schema)
