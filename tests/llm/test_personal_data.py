"""Strict spans against the plain patterns; added spans on texts made up for the test."""

from __future__ import annotations

import random
import re

from basketry.llm.personal_data import _thresholds, find_personal_data, luhn, mask_edits, strict_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_check(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def card_number(rng):
    """A made-up number with a right check digit."""
    body = "".join(rng.choices("0123456789", k=15))
    return next(body + c for c in "0123456789" if luhn(body + c))


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(15)
    assert luhn("4539578763621486") and not luhn("4539578763621487")
    parts = ["a", "b.c", "@", "@", ".", "_", "1", "255", "256", " ", "-", "+", "+1", "(", ")", "é", "\n", "٣", "10.0.0.1", "0001"]
    for _ in range(20_000):
        text = "".join(rng.choices([*parts, card_number(rng)], k=rng.randint(0, 12)))
        want = {k: [m.span() for m in re.finditer(p, text) if plain_check(k, m[0])] for k, p in PLAIN.items()}
        assert strict_spans(text) == want, text
    assert strict_spans("1" * 300_000 + "a" * 300_000 + "@" * 50_000)["email"] == []


def test_other_spellings_are_added_and_plain_numbers_left_alone(spark):
    rng = random.Random(16)

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    rows = []
    for i in range(1500):  # phones, cards and addresses made up for the test, among years and amounts
        item = rng.choice([
            f"+1 ({digits(3)}) 555-{digits(4)}", f"{words(1)}.{digits(2)}@mail.example.com", card_number(rng),
            f"19{digits(2)}, 20{digits(2)}, 20{digits(2)}", f"{digits(3)},{digits(3)},{digits(3)}", words(2),
        ])
        rows.append((i, f"{words(12)} {item} {words(12)}", 1))
    rows += [(5000, f"{words(9)} (503) 555-0199 {words(9)}", 1), (5001, f"{words(9)} 123,456,789 {words(9)}", 1)]
    rows += [(5002, None, 1), (5003, "", 1), (None, "mail a@b.cd now", 1), (5003, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_email int")
    found = find_personal_data(docs).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r for r in found}
    assert re.fullmatch(r"phone:\d+:\d+", got[5000].spans) and got[5000].strict == "" and got[5000].n_phone == 0
    assert got[5001].spans == got[5002].spans == got[5003].spans == ""
    assert got[None].spans == "email:5:11" and got[None].n_email == 1
    assert all(set(filter(None, r.strict.split(","))) <= set(r.spans.split(",")) for r in found)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_thresholds_count_every_tested_proposal(spark):
    rng = random.Random(17)
    rows = [(kind, round(rng.random(), 4), float(rng.random() < 0.999), rng.randint(1, 9)) for kind in ("ip", "card") for _ in range(3000)]
    rows = [(k, s, y if s > 0.7 else 0.0, float(n)) for k, s, y, n in rows]
    want = {}
    for kind in ("ip", "card"):
        for least in {s for k, s, _, _ in rows if k == kind}:
            above = [(y, n) for k, s, y, n in rows if k == kind and s >= least]
            if sum(y * n for y, n in above) >= 0.95 * sum(n for _, n in above):
                want[kind] = min(least, want.get(kind, 1.0))
        below = max(s for k, s, _, _ in rows if k == kind and s < want[kind])
        want[kind] = (want[kind] + below) / 2
    assert _thresholds(spark.createDataFrame(rows, "kind string, score double, label double, n double")) == want


def test_masks_do_not_overlap():
    text = "write to a.b@c.de or +1 (503) 555-0199"
    for edit in reversed(mask_edits(text)):
        text = text[: edit["start"]] + edit["replacement"] + text[edit["stop"] :]
    assert text == "write to <email> or <phone>"
