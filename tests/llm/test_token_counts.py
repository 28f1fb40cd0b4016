"""Token trees after random edits against encoding the whole text anew."""

from __future__ import annotations

import os
import random

import pytest

from basketry.llm.token_counts import TokenTree, apply_edits, recount_edited, with_token_trees
from basketry.llm.tokens import WordCache


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_those_of_the_edited_text(tokenizer):
    words, rng = WordCache(tokenizer), random.Random(14)
    parts = [" ", " ", " ", "  ", "\n", "a", "Word", "it's", "'", "re", ",", "12", "é", "word word"]
    for _ in range(150):
        text = "".join(rng.choices(parts, k=rng.choice([0, 3, 400, 1500])))
        tree = TokenTree.build(text, words)
        for _ in range(12):
            start = rng.randint(0, len(text))
            stop = min(len(text), start + rng.choice([0, 1, 2, 5, 700]))
            want = text[:start] + (new := "".join(rng.choices(parts, k=rng.randint(0, 3)))) + text[stop:]
            text, _ = tree.edit(text, start, stop, new, words)
            assert text == want
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(words._encode([text])[0]) // 4)


def test_only_touched_leaves_are_encoded(spark, tokenizer):
    long = "some words of text " * 2000
    edit = [{"start": 20_000, "stop": 20_004, "replacement": "new"}]
    rows = [(1, long, edit, 5), (2, None, None, 5), (3, "", [{"start": 0, "stop": 0, "replacement": "a b"}], 5), (None, "x", [], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,replacement:string>>, n_tokens int")
    counted = with_token_trees(docs, tokenizer)
    got = {r.doc_id: r for r in apply_edits(counted, tokenizer).collect()}
    assert 0 < got[1].n_encoded < 1000 and got[1].text == long[:20_000] + "new" + long[20_004:]
    assert got[1].n_tokens == len(WordCache(tokenizer).encode(got[1].text)) // 4
    assert (got[2].text, got[2].n_tokens, got[2].n_encoded) == (None, 0, 0)
    assert (got[3].n_tokens, got[None].n_tokens, got[None].n_encoded) == (2, 1, 0)
    assert apply_edits(with_token_trees(docs.limit(0), tokenizer), tokenizer).count() == 0


def test_one_pass_equals_trees_and_edits_in_turn(spark, tokenizer):
    def cut_digits(text):
        return [{"start": i, "stop": i + 1, "replacement": "<digit>"} for i, c in enumerate(text) if c.isdigit()]

    rows = [(1, "call 5 or 66 now " * 300, "x"), (1, "call 5 or 66 now " * 300, "x"), (2, None, None), (None, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    words = WordCache(tokenizer)
    want = []
    for doc_id, text, _ in rows:
        text = text or ""
        edited = "".join("<digit>" if c.isdigit() else c for c in text)
        want.append((doc_id, len(words.encode(text)) // 4, len(cut_digits(text)), len(words.encode(edited)) // 4))
    got = recount_edited(docs, tokenizer, cut_digits)
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.select("doc_id", "n_tokens", "n_edits", "n_tokens_edited").collect())
    assert recount_edited(docs.limit(0), tokenizer, cut_digits).count() == 0
