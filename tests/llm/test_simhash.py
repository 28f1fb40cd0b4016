"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from basketry.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= max_bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_equals_the_plain_form():
    texts = [None, "", " \n\t", "one", "Two Words", "É École\x85not a space É", "a b c", "a b c d " * 200]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_groups_equal_those_of_all_pairs(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    values = []
    for centre in rng.integers(0, 2**63, 12):  # each centre with a cloud of near values, and chains away from it
        value = int(centre)
        for _ in range(int(rng.integers(1, 30))):
            flips = rng.choice(64, int(rng.integers(0, max_bits + 3)), replace=False)
            values.append(value ^ sum(1 << int(b) for b in flips))
            if rng.random() < 0.3:
                value = values[-1]
    known = {i: v for i, v in enumerate(values)}
    rows = [(i, v - 2**64 if v >= 2**63 else v) for i, v in known.items()]
    frame = spark.createDataFrame(rows, "id long, fingerprint long")
    groups = simhash.near_duplicate_groups(frame, "id", max_bits)
    got = {r.id: r.component_id for r in frame.join(groups, "fingerprint").collect()}
    assert got == plain_groups(known, max_bits)


def test_odd_rows_each_get_a_result(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "x"), (3, text, "y"), (3, text, "y"), (9, None, "z"), (8, "", "z"), (None, text, None), (1, "lone", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 3), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "vw")
    docs = spark.createDataFrame([(3, one), (3, two), (3, two), (5, one), (7, two)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, one), (3, two)]
