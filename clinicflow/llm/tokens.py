"""Token ids of whole texts, encoding words once instead of at each of their places.

A tokenizer spends most of its time on words that it has met already. Both supported kinds of tokenizer
split a text before every space or line break that follows another character,
and between a letter and a mark behind it, so the ids of a text are the ids of these words put together. Texts are
taken in groups: Arrow finds the different words of a group and puts their ids in place. Each task keeps a
bounded table of words, filled by the tokenizers library itself. It ends with the task, as Python workers live on
and their memory would be missing in later work.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# Every blank but space and line break, and characters that some libraries take for one.
OTHER_BLANKS = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
CUT = "\r"  # stands between words; texts that hold it are not cut
LETTERS = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
SMALL_LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
# Tokenizers always cut between a letter and one of these marks, and no special token holds one.
MARKED = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])([!\"#$%&'()*,\-./:;?])"
GROUP = 1_000_000  # characters whose words are looked up at once


def cut_words(text: str, folds: bool) -> str | None:
    """The text with CUT between its words, each with the blanks before it; None if it has blanks of other kinds.

    If the tokenizer `folds` case and blanks, Western European text loses both, so that fewer words differ. Special
    tokens, which start with "<|", count only as they are written.
    """
    if any(c in text for c in OTHER_BLANKS):
        return None
    if folds and "<|" not in text and is_latin(text):
        return text.lower().replace(" ", CUT).replace("\n", CUT)
    if any(c in text for c in ("  ", " \n", "\n ", "\n\n")):
        return CUT.join(WORDS.findall(text))
    return text.replace(" ", CUT + " ").replace("\n", CUT + "\n" + CUT)


def is_latin(text: str) -> bool:
    """Whether all characters are of Latin-1, which has no combining ones."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def grouped(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Texts in groups of about GROUP characters; a longer one ends its group."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


@cache
def load_tokenizer(tokenizer_file: str):
    """This worker's tokenizer, shared by all of its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core already
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file)


class WordEncoder:
    """Ids of whole texts as bytes (unsigned, 32 bits, little-endian), by one tokenizer file."""

    def __init__(self, tokenizer_file: str, most_words: int = 100_000):
        from tokenizers import AddedToken, Tokenizer, pre_tokenizers
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.of_letters = Tokenizer(self.tokenizer.model)  # the same model, without cleaning and splitting
        self.of_letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.of_letters.add_special_tokens([AddedToken(CUT, normalized=False)])
        # Whether the tokenizer drops the case of letters and the blank before them.
        self.folds = len(set(self.encode(["\u00c9Tat", " \u00e9tat", "\n\u00c9TAT"]))) == 1
        self.ready = SMALL_LETTERS if self.folds else LETTERS  # words that need no cleaning and splitting
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # the last full table: what is still in use moves to the new one
        self.most_words = most_words

    def encode(self, texts: list[str]) -> list[bytes]:
        """Straight from the library, without the table."""
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that need no cleaning and splitting, many in one text with CUT behind each."""
        cut = self.of_letters.token_to_id(CUT)
        texts = [CUT.join(words[at:at + 100]) + CUT for at in range(0, len(words), 100)]
        for x in self.of_letters.encode_batch_fast(texts, add_special_tokens=False):
            ids, start = array("I", x.ids), 0
            data = ids.tobytes()
            for end in np.flatnonzero(np.frombuffer(ids, np.uint32) == cut).tolist():
                yield data[4 * start:4 * end]
                start = end + 1

    def of_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from the table where it has them."""
        if len(self.known) > self.most_words:
            self.older, self.known = self.known, {}
        new = [w for w in words if w not in self.known]
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.older]
        letters = list(filter(self.ready.fullmatch, new))
        others = [w for w in new if not self.ready.fullmatch(w)]
        self.known.update(zip(letters, self.encode_letters(letters)))
        self.known.update(zip(others, self.encode(others)))
        return list(map(self.known.__getitem__, words))

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text in turn; none for a null text. Texts with blanks of other kinds take no short cut."""
        for group in grouped(texts):
            cut = [cut_words(t or "", self.folds) for t in group]
            rows = pc.replace_substring_regex(pa.array([c or "" for c in cut], pa.large_string()), MARKED, rf"\1{CUT}\2")
            rows = pc.split_pattern(rows, CUT)
            words = rows.flatten().dictionary_encode()
            different = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
            placed = pa.array(self.of_words(different), pa.large_binary()).take(words.indices)
            _, offsets, data = placed.buffers()
            at = np.frombuffer(offsets, np.int64)[rows.offsets.to_numpy()].tolist()
            for text, c, start, end in zip(group, cut, at, at[1:]):
                yield self.encode([text])[0] if c is None else data[start:end].to_pybytes()
