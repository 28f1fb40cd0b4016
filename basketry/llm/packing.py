"""Pack documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, and a length is
at most the capacity. So however many documents there are, the plan is made
from a table of at most ``capacity`` counts, in two steps:

* Reduction by dominance (Martello and Toth). For a piece, a set of up to two
  others is provably as good as any other filling of its sequence if whatever
  else could stand there can take the set's old places. Such sequences are
  fixed for good, many at once, and the instance shrinks.
* Best fit, longest pieces first, for the rest.

The plan says which ranks of each length go to which sequences. Spark ranks the
pieces of each length in blocks, and each piece works out its own place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.memory import frees_memory
from basketry.llm.tokens import word_cache
from basketry.session import shared_dir

BLOCK = 1 << 16  # pieces of one length that are ranked together
WORDS_KEPT = 100_000  # by a worker while the pieces are sorted beside it; most words beyond these occur once
TOKENS_HELD = 1 << 20  # that a worker cuts into pieces before it hands them on
Filling = tuple[list[tuple[int, int]], int]  # [(length, pieces of it in each sequence)], number of sequences


def _dominating(length: int, counts: dict[int, int], lengths: list[int], capacity: int) -> list[int] | None:
    """Others to put beside a piece of ``length`` that no other choice can beat; None if unclear."""
    room = capacity - length
    own = counts[length]

    def left(x: int) -> int:
        return counts[x] - (x == length)

    smallest: list[int] = []
    for x in lengths:
        smallest += [x] * min(3 - len(smallest), left(x))
        if len(smallest) == 3:
            break
    if not smallest or smallest[0] > room:
        return []
    at = bisect_right(lengths, room) - 1
    if lengths[at] == length and own == 1:
        at -= 1
    best = lengths[at]
    if best == room or len(smallest) == 1 or smallest[0] + smallest[1] > room:
        return [best]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None  # three others may fit
    # At most two others fit. The longest that does wins if no two reach its length,
    # and with the longest partner beside it if no two longer than that partner fit.
    usable = [x for x in lengths[: at + 1] if left(x)]
    low, high, pair = 0, len(usable) - 1, 0
    while low <= high:
        if usable[low] + usable[high] > room or low == high and left(usable[low]) < 2:
            high -= 1
        else:
            pair = max(pair, usable[low] + usable[high])
            low += 1
    if best >= pair:
        return [best]
    partners = [x for x in usable if x <= room - best and left(x) > (x == best)]
    if not partners:
        return None
    longer = [x for x in usable if x > partners[-1] for _ in range(min(2, left(x)))][:2]
    return [best, partners[-1]] if len(longer) < 2 or sum(longer) > room else None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[Filling], dict[int, int]]:
    """Sequences that can be fixed without losing the optimum, and the counts that remain."""
    counts = {x: n for x, n in counts.items() if n}
    fixed: list[Filling] = []
    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts.get(length):
                others = _dominating(length, counts, sorted(counts), capacity)
                if others is None:
                    break
                filling = [(x, [length, *others].count(x)) for x in sorted({length, *others}, reverse=True)]
                times = min(counts[x] // n for x, n in filling)
                fixed.append((filling, times))
                for x, n in filling:
                    counts[x] -= n * times
                    if not counts[x]:
                        del counts[x]
                changed = True
    return fixed, counts


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best fit with the longest pieces first; sequences filled alike are handled as one."""
    open_: dict[int, list[Filling]] = {}  # by room left
    for length in sorted(counts, reverse=True):
        pieces = counts[length]
        while pieces:
            room = min((r for r in open_ if r >= length), default=capacity)
            filling, free = open_[room].pop() if room in open_ else ([], pieces)
            each = min(room // length, pieces)
            used = min(free, pieces // each)
            open_.setdefault(room - each * length, []).append(([*filling, (length, each)], used))
            pieces -= each * used
            if filling and free > used:
                open_[room].append((filling, free - used))
            if not open_.get(room, True):
                del open_[room]
    return [f for fillings in open_.values() for f in fillings]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, pieces in each, offset) that place every piece."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    rows, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in [*fixed, *best_fit(rest, capacity)]:
        offset = 0
        for length, each in filling:
            rows.append((length, ranks[length], ranks[length] + each * times, sequence, each, offset))
            ranks[length] += each * times
            offset += each * length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int, order_by: list[str], length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (long): where each one lies.

    ``length`` is 1 to ``capacity``. Pieces of a sequence follow each other
    without gaps from offset 0. ``order_by`` names columns that tell pieces of
    one length apart; equal rows may trade places. The rows are checkpointed
    on the way, so leave out wide columns that are not needed.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    held = pieces.checkpoint()
    lengths = held.groupBy(length).agg(F.count(F.lit(1)).alias("n"))
    counts = {r[0]: r[1] for r in lengths.collect()}  # at most ``capacity`` rows
    if any(x is None or not 1 <= x <= capacity for x in counts):
        raise ValueError(f"lengths must be 1 to {capacity}")
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity), "_length long, _from long, _to long, _sequence long, _each long, _offset long"
    )
    # Blocks keep the ranking of a very common length in many tasks.
    per_length = [n for x in range(capacity + 1) for n in [-(-counts.get(x, 0) // BLOCK)]]
    blocks_of = F.split(F.lit(",".join(map(str, per_length))), ",").cast("array<long>")
    mixed = held.withColumn("_block", F.pmod(F.xxhash64(*order_by), F.greatest(F.get(blocks_of, F.col(length).cast("int")), F.lit(1))))
    earlier = Window.partitionBy(length).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = mixed.groupBy(length, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        length, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    rank = F.row_number().over(Window.partitionBy(length, "_block").orderBy(*order_by)) - 1
    ranked = mixed.join(before, [length, "_block"]).withColumn("_rank", rank + F.col("_before"))
    within = F.col("_rank") - F.col("_from")
    return (
        # The plan has a few rows for each length, however many pieces there are.
        ranked.join(F.broadcast(plan), (F.col(length) == F.col("_length")) & (within >= 0) & (F.col("_rank") < F.col("_to")))
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(within / F.col("_each"))).cast("long").alias("sequence_id"),
            (F.col("_offset") + within % F.col("_each") * F.col(length)).cast("long").alias("offset"),
        )
    )


def cut_documents(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text: str = "text", checksums: bool = False
) -> DataFrame:
    """(id, piece, start, length, ids): each document's token ids in pieces of at most ``capacity``.

    A document is its text's ids and then ``end_id``; a null text is empty. A
    longer one is cut into full pieces, except that the first may be shorter.
    ``ids`` are little-endian unsigned 32-bit numbers; with ``checksums`` there is
    their CRC-32 as ``ids_crc32`` instead. Rows that repeat are cut alike.
    ``tokenizer`` is the path of a tokenizers file that every executor has.
    """

    @frees_memory
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_cache(tokenizer, WORDS_KEPT), end_id.to_bytes(4, "little")

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["id", "piece", "start", "length", last.split()[0]]).astype({"id": "Int64"})

        for frame in frames:
            rows, held = [], 0
            for doc, ids in zip(frame["id"], words.encode_all(frame["text"])):
                ids += end
                total = len(ids) // 4
                ends = range(total % capacity or capacity, total + 1, capacity)
                for piece, (a, b) in enumerate(zip([0, *ends], ends if total > capacity else [total])):
                    own = ids[4 * a : 4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(own) if checksums else own))
                    held += b - a
                    if held >= TOKENS_HELD:
                        yield table(rows)
                        rows, held = [], 0
            yield table(rows)

    plain = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    last = "ids_crc32 long" if checksums else "ids binary"
    return plain.mapInPandas(cut, f"id long, piece int, start long, length long, {last}").withColumnRenamed("id", id_col)


def sequence_count(lengths: dict[int, int], capacity: int) -> int:
    """Sequences that the plan needs for pieces counted by length."""
    fixed, rest = reduce_by_dominance(lengths, capacity)
    return sum(times for _, times in [*fixed, *best_fit(rest, capacity)])
