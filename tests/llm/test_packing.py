"""Packing plans against exhaustive search; token pieces against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm.packing import WORDS_KEPT, best_fit, cut_documents, pack_pieces, reduce_by_dominance, sequence_count
from basketry.llm.tokens import WordCache, word_cache

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def fewest(items: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying everything."""

    @cache
    def place(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return 0
        best = 1 + place(left[1:], tuple(sorted((*rooms, capacity - left[0]))))
        for i, room in enumerate(rooms):
            if room >= left[0] and (i == 0 or rooms[i - 1] != room):
                best = min(best, place(left[1:], tuple(sorted((*rooms[:i], room - left[0], *rooms[i + 1 :])))))
        return best

    return place(tuple(sorted(items, reverse=True)), ())


def test_reduction_keeps_the_optimum_and_shrinks():
    rng = random.Random(5)
    fixed_any = 0
    for _ in range(400):
        capacity = rng.choice([10, 15, 20])
        items = [rng.randint(rng.choice([1, 3, 5]), capacity) for _ in range(rng.randint(1, 9))]
        fixed, rest = reduce_by_dominance(Counter(items), capacity)
        placed = Counter(rest)
        for filling, times in fixed:
            assert sum(x * n for x, n in filling) <= capacity
            for x, n in filling:
                placed[x] += n * times
        assert placed == Counter(items)
        left = tuple(Counter(rest).elements())
        assert sum(t for _, t in fixed) + fewest(left, capacity) == fewest(tuple(items), capacity)
        fixed_any += bool(fixed)
    assert fixed_any > 200


def test_best_fit_places_every_piece_once():
    rng = random.Random(6)
    counts = {rng.randint(1, 2048): rng.randint(1, 500) for _ in range(300)}
    placed = Counter()
    for filling, times in best_fit(counts, 2048):
        assert 0 < sum(x * n for x, n in filling) <= 2048 and times > 0
        for x, n in filling:
            placed[x] += n * times
    assert placed == Counter(counts)
    short = {x: n for x, n in counts.items() if x < 700}
    assert sequence_count(short, 2048) <= 1.01 * sum(x * n for x, n in short.items()) / 2048 + 1


def test_pieces_lie_without_gaps(spark):
    rng = random.Random(7)
    rows = [(i // 2, rng.choice([rng.randint(1, 64), 64, 5])) for i in range(2000)]
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, length long"), 64, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted(rows)
    lying = defaultdict(list)
    for r in packed:
        lying[r.sequence_id].append((r.offset, r.length))
    for places in lying.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long"), 64, ["doc_id"]).count() == 0


@pytest.mark.parametrize("plain_names", [False, True])
@pytest.mark.parametrize("name", FILES)
def test_word_cache_equals_the_whole_text(name, plain_names):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, words = Tokenizer.from_file(path), WordCache(path, limit=500, plain_names=plain_names)
    plain.encode_special_tokens = plain_names
    assert words.mark is not None
    rng = random.Random(8)
    parts = [" ", "  ", "\n", "\t", " ", "\x85", "a", "Word", "it's", "'", "s", ",", ".", "12", "é", "é", "́", "ΑΣ", "中文", "😀", "\x01", "<|endoftext|>"]
    texts = ["", " ", "a  ", *["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(5000)]]
    together = WordCache(path, limit=500, plain_names=plain_names).encode_all([None, *texts])
    assert next(together) == b""
    for text, ids in zip(texts, together, strict=True):
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == np.frombuffer(words.encode(text), "<u4").tolist() == expected, repr(text)


@pytest.mark.parametrize("name", FILES)
def test_words_around_a_line_end_are_learnt_apart(name):
    words = WordCache(os.path.join(os.environ["TOKENIZER_DIR"], name))
    names = [a + b for a in "abcdef" for b in "uvwxyz"]
    for text in [f"the {end}.\n{start} of" for end in names for start in names]:
        words.encode(text)
    assert len(words.known) <= 3 * len(names) + 3


def test_packing_holds_few_of_the_words_that_occur_once():
    words = word_cache(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), WORDS_KEPT)
    for start in range(0, 400_000, 50_000):
        words.encode(" ".join(map(str, range(start, start + 50_000))))
    assert len(words.known) + len(words.older) <= 310_000


def test_long_documents_are_cut(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    texts = {1: "a b c d e f g", 2: "a b c", 3: None, 4: " word" * 20}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "a", "y")], "doc_id long, text string, ids string")
    pieces = cut_documents(docs, path, 4, 0).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in pieces if r.doc_id != 4] == [
        (None, 0, 0, 2), (1, 0, 0, 4), (1, 1, 4, 4), (2, 0, 0, 4), (3, 0, 0, 1),
    ]
    assert [r.length for r in pieces if r.doc_id == 4] == [1, 4, 4, 4, 4, 4]
    joined = b"".join(r.ids for r in pieces if r.doc_id == 4)
    assert joined == WordCache(path).encode(texts[4]) + bytes(4)
