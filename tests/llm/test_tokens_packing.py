"""Token files read back exactly; packing against a plain count and a simple lower bound."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import zstandard

from clinicflow.llm import packing, token_files
from clinicflow.llm.tokens import WordEncoder

ROWS = [(5, "Two words.\nNew  line", "x"), (1, None, "x"), (2, "", None), (9, "tab\there  <|endoftext|> it's", "x"),
        (7, "é ü ñ " * 3000, "x"), (3, "same", "x"), (3, "same", "x"), (4, " \n lead", "x"), (8, " ", "x")]
DOCS = "doc_id long, text string, ids string"


def file_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    words = WordEncoder(file_of(name), most_words=50)
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "B", " ", " ", "\n", "\t", "é", ".", "'s", "12", "　", "\r", "Σ"]) for _ in range(60)) for _ in range(500)]
    texts += [t or "" for _, t, _ in ROWS]
    assert list(words.ids(texts)) == words.encode(texts)
    assert list(words.ids([None])) == [b""]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_words_in_parts_equal_the_library(name):
    rng = random.Random(4)
    parts = ["Don", "'T", "'s", "l'art", " ", " ", "\n", "***", ",", ".", "?!", "\u00c9T\u00c9", "\u00fcber", "\u0130", "\u03a3", "\u0331", "H",
             "<|endoftext|>", "<|EndOfText|>", "<|", "|>", "7", "_", "\u00aa", "\u00b5", "\u00d7"]
    texts = ["".join(rng.choice(parts[:n]) for _ in range(12)) for n in (13, 19, len(parts)) for _ in range(1500)]
    words = WordEncoder(file_of(name))
    assert list(words.ids(texts)) == words.encode(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_behind_a_word_do_not_make_it_new(name):
    words, seen = WordEncoder(file_of(name)), []
    encode, encode_letters = words.encode, words.encode_letters
    words.encode = lambda texts: seen.extend(texts) or encode(texts)
    words.encode_letters = lambda letters: seen.extend(letters) or encode_letters(letters)
    list(words.ids([" ".join(word + mark for word in ("river", "valley", "tree") for mark in ("", ",", ".", "?", "!"))]))
    assert len(seen) <= 3 + 1 + 4  # the words, the first of them without a blank too, and the marks


def test_known_words_take_bounded_memory_and_end_with_their_task():
    words = WordEncoder(file_of("word_bpe_49k.json"))
    for part in range(5):
        list(words.ids([" ".join(f"x{part}{i:05}" for i in range(100_000))] * 2))
    assert len(words.known) + len(words.older) <= 300_000
    later = WordEncoder(file_of("word_bpe_49k.json"))
    assert later.tokenizer is words.tokenizer and not later.known


def test_files_give_back_every_document(spark, scratch):
    folder = f"{scratch}/tokens"
    path = file_of("byte_bpe_50k.json")
    token_files.write_token_files(spark.createDataFrame(ROWS, DOCS), folder, path, end_id=2)
    got = token_files.read_tokens(token_files.read_index(spark, folder), folder).orderBy("start").collect()
    library = WordEncoder(path)
    want = [(d, library.encode([t or ""])[0] + (2).to_bytes(4, "little")) for d, t, _ in sorted(ROWS, key=lambda r: r[0])]
    assert [(r.doc_id, bytes(r.ids)) for r in got] == want
    ends = np.cumsum([len(ids) // 4 for _, ids in want]).tolist()
    assert [r.start for r in got] == [0, *ends[:-1]]
    names = sorted(n for n in os.listdir(folder) if n.endswith(".zst"))
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f"{folder}/{n}", "rb"), read_across_frames=True).read() for n in names)
    assert np.frombuffer(whole, "<u2").astype("<u4").tobytes() == b"".join(ids for _, ids in want)


def test_files_of_no_documents(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], DOCS), f"{scratch}/t", file_of("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_tokens(token_files.read_index(spark, f"{scratch}/t"), f"{scratch}/t").count() == 0


def best_fit_count(sizes, capacity):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - size)
        else:
            rooms.append(capacity - size)
    return len(rooms)


@pytest.mark.parametrize("seed", range(40))
def test_plan_packs_all_pieces_at_least_as_well_as_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 97])
    sizes = [min(capacity, max(1, int(rng.expovariate(1 / rng.choice([4, 20, 60]))))) for _ in range(rng.randint(1, 300))]
    plan = packing.Plan({s: sizes.count(s) for s in sizes}, capacity)
    used = {}
    for times, content in plan.bins:
        assert sum(s * n for s, n in content.items()) <= capacity
        for s, n in content.items():
            used[s] = used.get(s, 0) + times * n
    assert used == {s: sizes.count(s) for s in sizes}
    bins = sum(times for times, _ in plan.bins)
    assert -(-sum(sizes) // capacity) <= bins <= best_fit_count(sizes, capacity)


def test_packed_documents_lie_without_gaps(spark):
    path = file_of("word_bpe_49k.json")
    rows = ROWS + [(100 + i, "word " * (i % 19), "x") for i in range(300)]
    got = packing.pack_documents(spark.createDataFrame(rows, DOCS), path, end_id=1, capacity=32).collect()
    library, ids = WordEncoder(path), {}
    for d, t, _ in rows:
        ids[d] = library.encode([t or ""])[0] + (1).to_bytes(4, "little")
    assert sum(r.length for r in got) == sum(len(ids[d]) // 4 for d, _, _ in rows)
    sequences = {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    assert packing.pack_documents(spark.createDataFrame([], DOCS), path).count() == 0
