"""Phrases against counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.llm import phrases


def plain_phrases(rows: list[tuple], least: int, covered: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        candidates = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        kept = []
        for phrase, a in candidates.items():
            spaced = f" {' '.join(phrase)} "
            if any(len(q) > len(phrase) and spaced in f" {' '.join(q)} " and 100 * n >= covered * a for q, n in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that many phrases repeat."""
    rng = random.Random(3)
    words = ["a", "B", "b", "é", "É", "ZZ", "new", "york", "city", "\x01x", " ", "x" * 50]
    made = [(None, None), ("en", ""), ("en", " \t "), ("en", "..,\n"), ("xx", None), ("de", "one"), (None, "und so " * 40)]
    for lang in ("en", None, "de"):
        for _ in range(120):
            parts = [rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", "!"]) for _ in range(rng.randint(1, 60))]
            made.append((lang, "".join(parts) + rng.choice(["new york city", "new York", ""])))
    return made + made[10:30]


@pytest.mark.parametrize("least,covered,top,shard", [(5, 80, 2000, 4_000_000), (3, 50, 25, 300), (30, 80, 7, 50)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, least, covered, top, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    documents = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, words string").repartition(3)
    found = phrases.frequent_phrases(documents, least=least, covered=covered, top=top)
    expected = plain_phrases(rows, least, covered, top)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_no_documents_and_no_frequent_phrases(spark):
    for made in ([], [("en", "a b c d e")]):
        assert phrases.frequent_phrases(spark.createDataFrame(made, "lang string, text string")).count() == 0


def test_long_texts_are_split_at_the_end_of_a_piece(monkeypatch):
    text = "one Two. three\tfour, " * 30
    whole = [word for part in phrases.word_lists(text) for word in part if word != b"."]
    monkeypatch.setattr(phrases, "SLICE", 7)
    parts = list(phrases.word_lists(text))
    assert len(parts) > 20 and [word for part in parts for word in part if word != b"."] == whole
    assert all(part[-1] == b"." for part in parts)


def test_transform_sorts_by_the_next_four_words():
    sequence = np.random.default_rng(1).integers(0, 4, 500).astype(np.int32)
    rows = sorted(range(500), key=lambda i: [int(sequence[(i + k) % 500]) for k in range(4)])
    assert phrases.transform(sequence).tolist() == [int(sequence[i - 1]) for i in rows]


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_000_000
    row = spark.createDataFrame([(big, 5, big - 7)], "a long, l long, r long")
    assert row.select(phrases._score(*map(row.__getitem__, "alr"))).first()[0] == 2_000_000 * big // (big - 2)
