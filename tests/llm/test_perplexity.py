"""The stored n-gram model against a plain modified Kneser-Ney; text statistics against a plain form."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm.perplexity import (
    FEATURES, StoredModel, _split, kneser_ney, ngram_counts, quality_verdicts, repeated_words, store_model, text_features, word_counts,
)


def plain_model(words: list[str], order: int):
    """A function giving p(last character | the ones before) by interpolated modified Kneser-Ney."""
    padded = ["\x02" * (order - 1) + w + "\x03" for w in words]
    levels = {order: Counter(w[i - order + 1 : i + 1] for w in padded for i in range(order - 1, len(w)))}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])
    discount = {}
    for k, grams in levels.items():
        n = Counter(min(c, 5) for c in grams.values())
        share = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else None
        for i in (1, 2, 3):
            usable = share is not None and n[i]
            discount[k, i] = max(0.1, min(i - (i + 1) * share * n[i + 1] / n[i], i - 0.1)) if usable else i / 2

    def p(gram: str) -> float:
        k = len(gram)
        if not k:
            return 1 / (len(levels[1]) + 1)
        same = {g: c for g, c in levels[k].items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        off = {g: discount[k, min(c, 3)] for g, c in same.items()}
        total = sum(same.values())
        return (same.get(gram, 0) - off.get(gram, 0)) / total + sum(off.values()) / total * p(gram[1:])

    return p


def test_stored_model_equals_the_plain_one(spark, scratch):
    rng = random.Random(10)
    halves = [["".join(rng.choices("abcdé", weights=[9, 5, 3, 1, 1], k=rng.randint(1, 6))) for _ in range(400)] for _ in (0, 1)]
    rows = [(half, "xx", " ".join(words[i : i + 40])) for half, words in enumerate(halves) for i in range(0, 400, 40)]
    texts = spark.createDataFrame(rows, "half int, lang string, text string")
    parts = store_model(kneser_ney(ngram_counts(word_counts(texts)).checkpoint()), f"{scratch}/model")
    model = StoredModel(parts)
    for half in (0, 1):
        p = plain_model(halves[half], 4)
        assert sum(p("ab" + c) for c in "abcdé\x03\x02") == pytest.approx(1, abs=0.15)
        for word in ["a", "abc", "dddd", "zz", "éa", "aaaz"]:
            padded = "\x02" * 3 + word + "\x03"
            want = sum(math.log(p(padded[i - 3 : i + 1])) for i in range(3, len(padded)))
            assert model.word_scores([word, "b"], half, "xx")[0] == pytest.approx(max(want, -25), rel=1e-4)


def test_text_statistics():
    text = "a b c d e\n x y\n\n \n x y\nA% b c d e <b>\na b c d e a b c d e é"
    assert text_features(text) == (sum(map(len, text.split())), 3, 1)
    rng = random.Random(11)
    texts = [text.split(), *[rng.choices("abc", k=rng.randint(0, 40)) for _ in range(300)]]
    expected = []
    for words in texts:
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        expected.append(len({i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}))
    ids = np.array([hash(word) % 2**31 for words in texts for word in words])
    assert repeated_words(ids, np.array(list(map(len, texts)))).tolist() == expected and expected[0] == 15
    assert repeated_words(ids[:3], np.array([1, 0, 2])).tolist() == [0, 0, 0]


def test_texts_are_split_together_at_ascii_space():
    texts = ["", " \n", "a", " b\x0bé\x1c\u2003c  a\t", "\0 \x01\r\nd"]  # control characters are made up for the test
    expected = [text.encode().split() for text in texts]
    lengths, words = _split([text.encode() for text in texts])
    assert lengths.tolist() == list(map(len, expected))
    assert [w.encode() for w in words.to_pylist()] == [w for own in expected for w in own]


def test_runs_of_different_texts_are_not_repeats():
    ids = np.concatenate([[i, *range(50, 54)] for i in range(40)])
    assert not repeated_words(ids, np.full(40, 5)).any()


def test_control_characters_are_words_of_their_own(spark):
    text = "\0 b c d e \x01 b c d e f g"  # made up for the test
    found = quality_verdicts(spark.createDataFrame([(1, text, "xx")], "doc_id long, text string, lang string")).first()
    assert (found.n_words, found.word_chars, found.n_repeat_words, found.base_failed) == (12, 12, 0, False)


def test_noise_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(12)
    syllables = ["ba", "ne", "tor", "li", "sum", "ka"]

    def prose(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, prose(rng.randint(15, 200)), "xx", 1) for i in range(300)]
    noise = ["".join(rng.choices("qwxzjv#%0123456789", k=9)) for _ in range(400)]
    rows += [(1000 + i, " ".join(rng.choices(noise, k=60)), "xx", 1) for i in range(5)]
    rows += [(2000, None, "xx", 1), (2001, "", None, 1), (2002, "one two", "xx", 1), (2003, "a b c d e " * 9, "yy", 1), (None, prose(50), "xx", 1)]
    rows += [(2004, prose(50), "zz", 1), (2005, "nul \0 byte and twelve more words to make it long enough to count", None, 1)]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].kept for i in range(300)) >= 299
    assert not any(got[1000 + i].kept or got[1000 + i].base_failed for i in range(5))
    assert [got[i].base_failed for i in range(2000, 2005)] == [True, True, True, True, False]
    assert got[None].kept and got[2004].kept and got[2005].kept
    assert got[2000][1 : 1 + len(FEATURES)] == (0, 0, 0, 0, 0)
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


@pytest.mark.parametrize("near", [False, True])
def test_copies_of_one_text_do_not_push_out_others(spark, near):
    rng = random.Random(14)
    syllables = ["ba", "ne", "tor", "li", "sum", "ka"]
    texts = [["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(60, 200))] for _ in range(100)]
    copies = [list(texts[0]) for _ in range(400)]
    if near:
        for words in copies:
            words[rng.randrange(len(words))] = rng.choice(syllables)
    rows = [(i, " ".join(words), "xx") for i, words in enumerate(texts + copies)]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()
    assert sum(r.doc_id < 100 for r in got) >= 98


def test_tabular_filler_is_rejected(spark):
    rng = random.Random(15)
    syllables, common = ["ba", "ne", "tor", "li", "sum", "ka", "ro", "vi"], ["the", "of", "and", "to", "in", "is"]

    def word():
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    rows = [(i, " ".join(rng.choice(common) if rng.random() < 0.5 else word() for _ in range(rng.randint(80, 200))), "xx") for i in range(200)]
    rows += [(1000 + i, " | ".join(word() for _ in range(80)), "xx") for i in range(10)]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()
    assert sum(r.doc_id < 1000 for r in got) >= 198
    assert not any(r.doc_id >= 1000 for r in got)
