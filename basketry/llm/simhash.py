"""Near-duplicate documents by SimHash, with ring-of-segments filtering.

A document's fingerprint has 64 bits: a bit is 1 where over half of the
document's word shingles have it set in their 64-bit hash. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked.

Comparing all fingerprints is out of the question, so the 64 bits are cut
into ``max_bits + 1`` segments, seen as a ring. If two fingerprints differ in
at most ``max_bits`` bits, then from some segment on every chain of l
consecutive segments differs in at most l - 1 bits (its proportional share of
the budget, rounded down). So the first segment of that chain is equal and the
second differs in one bit at most. Each fingerprint is filed under its own two
segments and under the copies with one set bit of the second one cleared; two
fingerprints with such a chain always meet under a key. There the longer
chains are checked before the whole distance.

A key shared by many fingerprints never yields all their pairs: its task grows
groups outwards and returns one link per fingerprint. Equal fingerprints are
merged before all this, so exact copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.components import linked_components
from basketry.session import shared_dir

SHINGLE_SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once
NEIGHBOURS = 4  # distance at which members of a small group are compared directly


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and only A-Z are lower-cased. A
    text of fewer than ``shingle`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        part = words[start : min(start + BLOCK, count) + shingle - 1]
        runs = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.array([digest(run, SHINGLE_SEED) for run in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, text: str = "text", shingle: int = 3, column: str = "fingerprint") -> DataFrame:
    """``documents`` with the SimHash of each whole text in ``column`` (long)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return documents.withColumn(column, simhash(F.col(text)))


def _widths(segments: int) -> list[int]:
    """Bits of each segment; they add up to 64."""
    return [64 * (i + 1) // segments - 64 * i // segments for i in range(segments)]


def _rotated(values: np.ndarray, chain: int, segments: int) -> np.ndarray:
    """64-bit values turned so that the segment ``chain`` holds the lowest bits."""
    shift = 64 * chain // segments
    if not shift:
        return values
    return (values >> np.uint64(shift)) | (values << np.uint64(64 - shift))


def _ring_keys(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(chain, key, value): the keys under which each fingerprint is filed."""
    segments = max_bits + 1
    widths = _widths(segments)
    chains, keys, owners = [], [], []
    for chain in range(segments):
        first, second = widths[chain], widths[(chain + 1) % segments]
        own = _rotated(values, chain, segments) & np.uint64((1 << (first + second)) - 1 if first + second < 64 else 2**64 - 1)
        keys.append(own)
        owners.append(values)
        for bit in range(first, first + second):
            has = (own >> np.uint64(bit)) & np.uint64(1) == 1
            keys.append(own[has] ^ np.uint64(1 << bit))
            owners.append(values[has])
        chains.append(np.full(sum(map(len, keys)) - sum(map(len, chains)), chain, dtype=np.int32))
    return np.concatenate(chains), np.concatenate(keys), np.concatenate(owners)


def _linked(difference: np.ndarray, chain: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Which differences keep every chain from segment ``chain`` on, and the whole, in budget."""
    segments = max_bits + 1
    good = np.bitwise_count(difference) <= max_bits
    start = np.broadcast_to(chain, difference.shape)
    for c in np.unique(start[good]):
        at = np.flatnonzero(good & (start == c))
        turned, bits = _rotated(difference[at], int(c), segments), 0
        for length in range(1, segments):
            bits += _widths(segments)[(int(c) + length - 1) % segments]
            good[at] &= np.bitwise_count(turned & np.uint64((1 << bits) - 1)) <= length - 1
    return good


def _spanning_links(values: np.ndarray, chain: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among the fingerprints of one key, at most one each."""
    links, left = [], values
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            centre = front.pop()
            near = _linked(left ^ centre, chain, max_bits)
            if near.any():
                found, left = left[near], left[~near]
                links.append((np.full(len(found), centre), found))
                front.extend(found)
    return links


def _links(chains: np.ndarray, keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each key of rows sorted by (chain, key)."""
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (chains[1:] != chains[:-1])))
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(keys)))
    group = np.cumsum(new) - 1
    small = sizes[group] <= NEIGHBOURS
    for step in range(1, NEIGHBOURS):
        pair = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        pair = pair[_linked(values[pair] ^ values[pair + step], chains[pair], max_bits)]
        yield values[pair], values[pair + step]
    for at in np.flatnonzero(sizes > NEIGHBOURS):
        yield from _spanning_links(values[starts[at] : starts[at] + sizes[at]], int(chains[starts[at]]), max_bits)


def _frame(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a, b = (np.concatenate([p[i] for p in pairs] or [np.empty(0, np.uint64)]).astype(np.uint64) for i in (0, 1))
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def fingerprint_links(fingerprints: DataFrame, column: str = "fingerprint", max_bits: int = 3) -> DataFrame:
    """(a, b): links between distinct fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` holds each fingerprint once. The links connect exactly
    what all such pairs would connect, but are not all the pairs.
    ``max_bits`` may be 1 to 7.
    """
    if not 1 <= max_bits <= 7:
        raise ValueError("max_bits must be 1 to 7")

    def file_under_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame[column].to_numpy(np.int64).view(np.uint64)
            chains, keys, owners = _ring_keys(values, max_bits)
            yield pd.DataFrame({"chain": chains, "ring": keys.view(np.int64), "value": owners.view(np.int64)})

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the last key so far, which the next batch may continue
        for frame in frames:
            last = frame.iloc[-1] if len(frame) else None
            if last is None:
                continue
            same = ((frame["chain"] == last["chain"]) & (frame["ring"] == last["ring"])).to_numpy()
            cut = int(np.argmax(same))
            if cut == 0 and held and (held[-1].iloc[0][["chain", "ring"]] == last[["chain", "ring"]]).all():
                held.append(frame)
                continue
            ready = pd.concat([*held, frame.iloc[:cut]])
            held = [frame.iloc[cut:]]
            if len(ready):
                yield linked(ready)
        if held:
            yield linked(pd.concat(held))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        keys, values = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("ring", "value"))
        return _frame(list(_links(rows["chain"].to_numpy(), keys, values, max_bits)))

    filed = fingerprints.select(column).mapInPandas(file_under_keys, "chain int, ring long, value long")
    by_key = filed.repartition("chain", "ring").sortWithinPartitions("chain", "ring")
    return by_key.mapInPandas(link, "a long, b long")


def near_duplicate_groups(fingerprints: DataFrame, id_col: str, max_bits: int = 3, column: str = "fingerprint") -> DataFrame:
    """(fingerprint, component_id): the group of each distinct fingerprint.

    ``component_id`` is the smallest id whose document can be reached over
    links, itself included; null if none of them has an id.
    """
    shared_dir(fingerprints.sparkSession)
    distinct = fingerprints.groupBy(column).agg(F.min(id_col).alias("first_id")).checkpoint()
    labels = linked_components(fingerprint_links(distinct, column, max_bits))
    joined = distinct.join(labels.withColumnRenamed("node", column), column, "left").select(
        column, "first_id", F.coalesce("component", column).alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return joined.join(smallest, "component").select(column, "component_id")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``documents``.

    Null and empty texts, and texts of white space only, have fingerprint 0
    and are linked like any other. Repeated rows are each returned. A row
    without an id takes part, but names no group. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    known = with_fingerprints(documents.select(F.col(id_col).alias("id"), F.col(text).alias("_text")), "_text", shingle)
    known = known.select("id", "fingerprint").checkpoint()
    groups = near_duplicate_groups(known, "id", max_bits)
    return known.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``documents`` with one row of each group of near duplicates.

    The row with the smallest id stays. Repeated rows count as copies, so one
    of them stays; rows without an id stay only where no row of their group
    has one. Rows that share an id but not their text are told apart.
    """
    # A row without an id sorts after all others, by its text.
    stand_in = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(text), 2)
    key = F.struct(F.coalesce(F.col(id_col).cast("long"), stand_in).alias("id"), F.xxhash64(text).alias("version"))
    keyed = documents.withColumn("_key", key)
    found = near_duplicates(keyed, "_key", text, shingle, max_bits)
    kept = found.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(kept, "_key").dropDuplicates(["_key"]).select(*documents.columns)
