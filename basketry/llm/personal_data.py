"""Find personal data: strict patterns first, boosted trees for what they miss.

Four strict patterns find e-mail and IP addresses, card numbers and phone
numbers. Loose generators then propose many more spans, overlapping ones too:
written-out addresses, numbers without a country code, cards broken up oddly.
Gradient-boosted trees judge each proposal by its format (digits, groups,
separators) and its surroundings. They learn from the proposals that the strict
patterns confirm or refuse, without seeing what those patterns insist on (the
@ and + signs and the check digit), so that they carry over to other spellings.
A threshold for each kind, set on held-out proposals, decides what is added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketry.session import shared_dir

KINDS = ["email", "ip", "card", "phone"]
HELD_OUT = 0.3  # share of the documents whose proposals set the thresholds
PRECISION = 0.95  # what a threshold must reach on held-out proposals

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive and anchored to the start of a number, which keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT = re.compile(r"@| ?[(\[{]at[)\]}] ?| at ", re.IGNORECASE)
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[{]dot[)\]}] ?| dot )[A-Za-z0-9-]{1,63}){1,8}", re.IGNORECASE)
NUMBER = re.compile(r"[0-9](?:[ ().,/-]{0,3}[0-9])+")
Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, sign = 0, text.find("@")
    while sign >= 0:
        local = text[end:sign]
        start = end + len(local.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else sign + 1
        sign = text.find("@", end)


def strict_spans(text: str) -> dict[str, list[Span]]:
    """The spans of each kind that its pattern and its check accept, in code points."""
    numbers = [(m.span(), re.sub("[^0-9]", "", m[0])) for m in CARD.finditer(text)]
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))],
        "card": [span for span, digits in numbers if 16 <= len(digits) <= 19 and luhn(digits)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15],
    }


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data, one for each kind they could be."""
    for sign in AT.finditer(text):
        domain = SPELLED_DOMAIN.match(text, sign.end())
        before = text[max(0, sign.start() - 64) : sign.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if domain and local:
            yield "email", sign.start() - local, domain.end()
    for number in NUMBER.finditer(text):
        a, b = number.span()
        yield from _number_kinds(text, a, b)
        # The same number without its first group, which may be a country code.
        code = re.match("[0-9]{1,3}[^0-9]+", number[0])
        if code:
            yield from _number_kinds(text, a + code.end(), b)


def _number_kinds(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    groups = re.findall("[0-9]+", text[start:end])
    digits = sum(map(len, groups))
    if 7 <= digits <= 15:
        yield "phone", start, end
    if 13 <= digits <= 19:
        yield "card", start, end
    if digits <= 12 and len(groups) == 4:
        yield "ip", start, end


def _features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a proposal, without the signs the strict patterns require."""
    span = text[start:end].replace("@", " at ")
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    before, after = text[max(0, start - 40) : start].rstrip("+( "), text[end : end + 40]
    around = before + after
    word = before.split()[-1] if before.split() else ""
    return [
        float(KINDS.index(kind)), float(min(sum(groups), 40)), float(len(groups)), float(min(groups[0], 20)), float(min(groups[-1], 20)), float(min(max(groups), 20)),
        float(span.count(" ")), float(span.count("-")), float(span.count(".")), float(span.count("(") + span.count(")")), float(span.count(",") + span.count("/")),
        float(min(len(re.findall("[A-Za-z]+", span)), 20)), float(min(len(span), 80)),
        float(sum(map(str.isdigit, around))), float(sum(map(str.isalpha, around))), float(around.count("\n")),
        float(word.endswith((":", "="))), float(len(word)), float(after[:1].isalnum()),
    ]


def _overlaps(start: int, end: int, taken: list[Span]) -> bool:
    """Whether a span meets one of ``taken``, which is sorted and does not overlap itself."""
    at = bisect_left(taken, (end, 0))
    return at > 0 and taken[at - 1][1] > start


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def _examine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            text = text or ""
            strict = strict_spans(text)
            everything: list[Span] = []  # all strict spans, merged where kinds overlap
            for a, b in sorted(span for spans in strict.values() for span in spans):
                if everything and a < everything[-1][1]:
                    everything[-1] = (everything[-1][0], max(b, everything[-1][1]))
                else:
                    everything.append((a, b))
            proposals = [
                {"kind": k, "start": a, "end": b, "confirmed": _overlaps(a, b, strict[k]), "covered": _overlaps(a, b, everything), "features": _features(text, k, a, b)}
                for k, a, b in _proposals(text)
            ]
            rows.append((_listed([(k, *s) for k in KINDS for s in strict[k]]), *[len(strict[k]) for k in KINDS], proposals))
        found = pd.DataFrame(rows, columns=["strict", *[f"n_{k}" for k in KINDS], "proposals"])
        yield pd.concat([frame[["id", "row"]].reset_index(drop=True), found], axis=1)


PROPOSAL = "struct<kind:string,start:int,end:int,confirmed:boolean,covered:boolean,features:array<double>>"
EXAMINED = f"id long, row long, strict string, {', '.join(f'n_{k} long' for k in KINDS)}, proposals array<{PROPOSAL}>"


def _score(proposals: DataFrame, model) -> DataFrame:
    scored = model.transform(proposals.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))


def _thresholds(tested: DataFrame) -> dict[str, float]:
    """For each kind a score from which on ``PRECISION`` of all tested proposals are right.

    It lies halfway between the lowest such score and the next lower one. ``tested`` has
    (kind, score, label, n). They are added up from the best score down, in ranges
    of scores of which each starts from the totals of those above.
    """
    scores = tested.groupBy("kind", "score").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("label")).alias("right"))
    scores = scores.withColumn("range", F.floor(F.col("score") * 1000)).checkpoint()
    ranges = scores.groupBy("kind", "range").agg(F.sum("all").alias("all_above"), F.sum("right").alias("right_above"))
    above = Window.partitionBy("kind").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("kind", "range", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("all_above", "right_above")])
    down = Window.partitionBy("kind", "range").orderBy(F.desc("score"))
    share = (F.col("right_above") + F.sum("right").over(down)) / (F.col("all_above") + F.sum("all").over(down))
    good = scores.join(starts, ["kind", "range"]).withColumn("share", share).where(F.col("share") >= PRECISION)
    least = good.groupBy("kind").agg(F.min("score").alias("least"))
    below = F.coalesce(F.max(F.when(F.col("score") < F.col("least"), F.col("score"))), F.col("least"))
    limits = scores.join(F.broadcast(least), "kind").groupBy("kind", "least").agg(below.alias("below"))  # one row a kind
    return {r.kind: max(0.5, (r.least + r.below) / 2) for r in limits.collect()}


def accepted_proposals(examined: DataFrame, seed: int) -> DataFrame | None:
    """(row, kind, start, end, score) of the proposals above their kind's threshold.

    The trees are fitted on the proposals of all documents but those held out,
    which set the thresholds. Proposals that look alike are one example with
    their number as its weight. None if there is no confirmed or no refused
    proposal to learn from.
    """
    proposals = examined.select("row", F.explode("proposals").alias("p")).select("row", "p.*")
    drawn = F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(1_000_000)) / 1_000_000
    examples = (
        proposals.groupBy("kind", "features", (drawn < HELD_OUT).alias("held_out"), F.col("confirmed").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
        .checkpoint()
    )
    training = examples.where(~F.col("held_out"))
    if training.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="vector", weightCol="n", maxIter=12, maxDepth=4, maxBins=32, seed=seed)
    model = trees.fit(training.withColumn("vector", array_to_vector("features")))
    # Above every score where no threshold is good enough: nothing is added.
    thresholds = dict.fromkeys(KINDS, 2.0) | _thresholds(_score(examples.where("held_out"), model))
    limit = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    open_ = proposals.where(~F.col("covered"))
    return _score(open_, model).where(F.col("score") >= F.element_at(limit, F.col("kind"))).select("row", "kind", "start", "end", "score")


@F.pandas_udf(StringType())
def _all_spans(strict: pd.Series, added: pd.Series) -> pd.Series:
    """Strict spans and, best first, the added ones that do not overlap one another."""
    result = []
    for known, more in zip(strict, added):
        spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in known.split(",") if s)]
        taken: list[Span] = []
        for p in sorted([] if more is None else more, key=lambda p: (-p["score"], p["start"], p["kind"])):
            if not _overlaps(p["start"], p["end"], taken):
                taken.insert(bisect_left(taken, (p["start"], p["end"])), (p["start"], p["end"]))
                spans.append((p["kind"], p["start"], p["end"]))
        result.append(_listed(spans))
    return pd.Series(result, dtype=object)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, strict, spans) for every row of ``documents``.

    ``strict`` lists the spans of the strict patterns as ``kind:start:end``, in
    code points, by kind and start; the counts are theirs. ``spans`` lists
    these and the ones the trees add. A null text has no spans. Repeated rows
    are each returned.
    """
    shared_dir(documents.sparkSession)
    numbered = documents.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    examined = numbered.mapInPandas(_examine, EXAMINED).checkpoint()
    accepted = accepted_proposals(examined, seed)
    columns = [F.col("id").alias(id_col), *[f"n_{k}" for k in KINDS], "strict"]
    if accepted is None:
        return examined.select(*columns, F.col("strict").alias("spans"))
    added = accepted.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "score")).alias("added"))
    return examined.drop("proposals").join(added, "row", "left").select(*columns, _all_spans("strict", "added").alias("spans"))


def mask_edits(text: str) -> list[dict]:
    """Edits that replace each strict span by its kind in angle brackets; the earlier of two overlapping ones wins."""
    edits, end = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, spans in strict_spans(text).items() for a, b in spans):
        if a >= end:
            edits.append({"start": a, "stop": b, "replacement": f"<{kind}>"})
            end = b
    return edits
