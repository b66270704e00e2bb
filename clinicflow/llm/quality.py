"""Line-first cleaning: failing lines go first, then documents that lost too much.

Rules look at one line at a time, so a good article keeps its text when a menu or a cookie
notice is stuck to it, while a page that is mostly menu is rejected as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_MARK = re.compile(r"[.!?;:…。！？؟।]")
# What else ends a sentence in any script (the Unicode property Sentence_Terminal); slower to search for.
OTHER_SENTENCE_MARK = re.compile(
    r"[\u0589\u061d-\u061f\u06d4\u0700-\u0702\u07f9\u0837\u0839\u083d\u083e\u0964\u0965\u104a\u104b\u1362"
    r"\u1367\u1368\u166e\u1735\u1736\u17d4\u17d5\u1803\u1809\u1944\u1945\u1aa8-\u1aab\u1b4e\u1b4f\u1b5a\u1b5b"
    r"\u1b5e\u1b5f\u1b7d-\u1b7f\u1c3b\u1c3c\u1c7e\u1c7f\u2024\u203c\u203d\u2047-\u2049\u2cf9-\u2cfb\u2e2e\u2e3c"
    r"\u2e53\u2e54\u2e60\u2e61\u3002\ua4ff\ua60e\ua60f\ua6f3\ua6f7\ua876\ua877\ua8ce\ua8cf\ua92f\ua9c8\ua9c9"
    r"\uaa5d-\uaa5f\uaaf0\uaaf1\uabeb\ufe12\ufe15\ufe16\ufe52\ufe56\ufe57\uff01\uff0e\uff1f\uff61"
    r"\U00010a56\U00010a57\U00010f55-\U00010f59\U00010f86-\U00010f89\U00011047\U00011048\U000110be-\U000110c1"
    r"\U00011141-\U00011143\U000111c5\U000111c6\U000111cd\U000111de\U000111df\U00011238\U00011239"
    r"\U0001123b\U0001123c\U000112a9\U000113d4\U000113d5\U0001144b\U0001144c\U000115c2\U000115c3"
    r"\U000115c9-\U000115d7\U00011641\U00011642\U0001173c-\U0001173e\U00011944\U00011946\U00011a42\U00011a43"
    r"\U00011a9b\U00011a9c\U00011c41\U00011c42\U00011ef7\U00011ef8\U00011f43\U00011f44\U00016a6e\U00016a6f"
    r"\U00016af5\U00016b37\U00016b38\U00016b44\U00016d6e\U00016d6f\U00016e98\U0001bc9f\U0001da88]")
DECORATED = re.compile(r"(?:[#*$%&|<>=~^_]|[!?]{2})[!?.,#*$%&|<>=~^_]*(?=\s|$)")
SEPARATOR = re.compile(r"(?:^|(?<=\s))[|>»›·•/\\–-]+(?=\s|$)")
# Phrases of page furniture, in lower case.
BOILERPLATE = re.compile("|".join((
    "accept all cookies", "uses cookies", "use of cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "all rights reserved", "enable javascript", "javascript is disabled", "lorem ipsum",
    "click here", "sign up for our newsletter", "subscribe to our", "share on facebook", "share on twitter",
    "skip to content", "back to top", "powered by wordpress", "add to cart")))


def has_sentence_mark(line: str) -> bool:
    """Whether the line has a mark that ends or parts sentences, in any script."""
    return bool(SENTENCE_MARK.search(line) or not line.isascii() and OTHER_SENTENCE_MARK.search(line))


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares are of a line's words, `max_lost` of a document's characters in words."""

    max_decorated: float = 0.3
    max_separators: float = 0.2
    min_words_for_mark: int = 12
    max_boilerplate_words: int = 40
    max_lost: float = 0.3

    def failure(self, line: str) -> str | None:
        """Which rule the line fails: punctuation, navigation or boilerplate; None if it stays.

        Punctuation: many words end in runs of symbols, or a long line has no sentence mark.
        Navigation: many separators stand between the words. Boilerplate: a short line holds
        a phrase of page furniture. Blank lines stay.
        """
        words = len(line.split())
        if not words:
            return None
        if len(SEPARATOR.findall(line)) > self.max_separators * words and words > 2:
            return "navigation"
        if len(DECORATED.findall(line)) > self.max_decorated * words:
            return "punctuation"
        if words >= self.min_words_for_mark and not has_sentence_mark(line):
            return "punctuation"
        if words <= self.max_boilerplate_words and BOILERPLATE.search(line.lower()):
            return "boilerplate"
        return None


def in_words(text: str) -> int:
    """Characters of the text that are no ASCII blanks."""
    return len(text) - sum(map(text.count, BLANKS))


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window found at least twice in the list, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    total, free = 0, 0  # free: first position not counted yet
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, free)
            free = i + 3
    return total


def repeated_lines(lines: list[str]) -> int:
    """Lines with a word that equal an earlier line."""
    worded = [x for x in lines if x.strip(BLANKS)]
    return len(worded) - len(set(worded))


def judge(text: str | None, rules: LineRules) -> tuple:
    """The statistics, verdicts and cleaned text of one document, in the order of SCHEMA without doc_id."""
    text = text or ""
    words, lines = text.encode().split(), text.split("\n")
    chars, repeats = in_words(text), repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    stay = [x for x in lines if rules.failure(x) is None]
    cleaned = text if len(stay) == len(lines) else "\n".join(stay)
    lost = chars - in_words(cleaned)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(lines), repeats, failed,
            len(lines) - len(stay), not failed and lost <= rules.max_lost * chars, cleaned)


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("n_failed_lines", pa.int64()), ("kept", pa.bool_()), ("cleaned", pa.string())])
DDL = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
       "base_failed boolean, n_failed_lines long, kept boolean")


def judge_lines(docs: DataFrame, rules: LineRules = LineRules(), with_text: bool = True) -> DataFrame:
    """One row per document of `docs` (doc_id, text): statistics, the base checks' and the line rules' verdict.

    `cleaned` holds the text without its failed lines, unless `with_text` is false. A null text
    counts as empty; an empty document has no words and is not kept. Each document is judged on
    its own, in one pass without a shuffle; other columns are ignored and an
    empty table gives an empty result.
    """
    schema = SCHEMA if with_text else pa.schema(list(SCHEMA)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py(), rules) for x in batch.column(1)]
            columns = list(zip(*found)) or [()] * (len(SCHEMA) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [
                pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:])], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, DDL + ", cleaned string" * with_text)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents of `docs` (text, n_chars and others) that the rules keep, without their failed lines."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py(), rules)[-2:] for x in batch.column(names.index("text"))]
            texts = [text for _, text in found]
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(names, batch.columns)], names).filter(
                pa.array([kept for kept, _ in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
