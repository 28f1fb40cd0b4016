"""Phrases that stand out in each language: words that occur together far more often than apart.

The documents are cut into shards of a few million words. Each shard gets an
FM-index over word numbers: the Burrows-Wheeler transform of its word sequence,
sorted by the next ``DEPTH`` words. All occurrences of a phrase are one interval
of its rows. An interval is extended to the left by following the transform,
and its parts by next word are the extensions to the right. So all phrases of up
to ``DEPTH`` words are counted interval by interval, without listing a text's
phrases.

Spark adds up the shards' counts length by length. A phrase can only be frequent
if all parts of it are, so the shards first learn which words and which pairs are
frequent, and count longer phrases made of those alone. What they learn lies in
sorted arrays in the shared folder, which tasks map into memory.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketry.llm.files import create_folder, map_array, open_for_writing
from basketry.operators.dense_index import dense_index
from basketry.operators.topk import top_k_per_group
from basketry.session import run_folder

DEPTH = 4
SHARD_WORDS = 4_000_000
SLICE = 1 << 22  # bytes of a long text that are split into words at once
ROWS_AT_ONCE = 500_000
ENDS = b".,;:!?\n\x0b\x0c\r"  # characters between two pieces of text; no phrase reaches over them
PLAIN = bytes.maketrans(ENDS + bytes(range(65, 91)), b"." * len(ENDS) + bytes(range(97, 123)))
NO_LANGUAGE = "und"
LOW = (1 << 32) - 1  # two numbers below 2^31 share one long


# --- Shards ----------------------------------------------------------------------


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, A-Z in lower case, with a "." after each piece.

    A long text comes in several lists, each ending with a piece.
    """
    data, at = (text or "").encode("utf-8", "replace").translate(PLAIN), 0
    while at < len(data):
        end = data.find(b".", at + SLICE) + 1 or len(data)
        yield [*data[at:end].replace(b".", b" . ").split(), b"."]
        at = end


def transform(sequence: np.ndarray) -> np.ndarray:
    """The word before each position, the positions sorted by the ``DEPTH`` (4) words from there on."""
    ranks = sequence.astype(np.int64)
    for ahead in (1, 2):
        pairs = ranks * (ranks.max() + 1) + np.roll(ranks, -ahead)
        order = np.argsort(pairs, kind="stable")
        ordered = pairs[order]
        ranks = np.empty_like(pairs)
        ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return sequence[order - 1]


class Shard:
    """An index read back: ``words`` by number (0 ends a piece), and the rows of all positions.

    ``first`` is each row's word, and ``following`` the row of the position after it.
    """

    def __init__(self, file: str):
        before = map_array(f"{file}.transform", "<i4")
        self.words = map_array(f"{file}.words", "u1").tobytes().split(b"\n")
        self.following = np.argsort(before, kind="stable")
        self.first = before[self.following]


def _intervals(keys: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and size of each run of equal keys among the ``valid`` rows."""
    rows = np.flatnonzero(valid)
    own = keys[rows]
    starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else np.empty(0, np.int64)
    return rows[starts], np.diff(np.append(starts, len(own)))


def build_shards(documents: DataFrame, folder: str) -> DataFrame:
    """(lang, file, n): the indexes written to ``folder`` for (lang, text), and how many words each holds."""
    create_folder(folder)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers: dict[str, defaultdict] = {}
        sequences: dict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def write() -> Iterator[pd.DataFrame]:
            for lang, parts in sequences.items():
                file, sequence = f"{folder}/{uuid.uuid4().hex}", np.concatenate(parts)
                with open_for_writing(f"{file}.transform") as output:
                    output.write(transform(sequence).astype("<i4").tobytes())
                with open_for_writing(f"{file}.words") as output:
                    output.write(b"\n".join(numbers[lang]))
                yield pd.DataFrame({"lang": [lang], "file": [file], "n": [np.count_nonzero(sequence)]})
            numbers.clear()
            sequences.clear()

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                for words in word_lists(text):
                    if lang not in numbers:
                        numbers[lang] = defaultdict(count().__next__)
                        numbers[lang][b"."]
                    sequences[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
                    held += len(words)
                    if held >= SHARD_WORDS:
                        yield from write()
                        held = 0
        yield from write()

    return documents.select("lang", "text").mapInPandas(index, "lang string, file string, n long").checkpoint()


# --- What all shards know ----------------------------------------------------------


def store_keys(frame: DataFrame, key: str, folder: str) -> list[tuple[int, int, str]]:
    """Write the distinct longs of ``key`` to ``folder`` as sorted arrays: (smallest key, its rank, file) of each."""
    create_folder(folder)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, output, least, n = f"{folder}/{uuid.uuid4().hex}", None, 0, 0
        for frame in frames:
            if len(frame):
                if output is None:
                    output, least = open_for_writing(file), int(frame["key"].iloc[0])
                output.write(frame["key"].to_numpy("<i8").tobytes())
                n += len(frame)
        if output:
            output.close()
            yield pd.DataFrame({"least": [least], "n": [n], "file": [file]})

    keys = frame.select(F.col(key).alias("key")).repartitionByRange("key").sortWithinPartitions("key")
    parts, rank = [], 0
    for part in sorted(keys.mapInPandas(write, "least long, n long, file string").collect()):  # one row per task
        parts.append((part.least, rank, part.file))
        rank += part.n
    if rank > LOW >> 1:
        raise ValueError(f"{rank} frequent phrases of one length; at most 2^31 can be numbered")
    return parts


def ranks_of(keys: np.ndarray, parts: list[tuple[int, int, str]]) -> np.ndarray:
    """The rank of each key among those of :func:`store_keys`; -1 for others."""
    ranks = np.full(len(keys), -1, np.int64)
    part = np.searchsorted(np.array([least for least, _, _ in parts], np.int64), keys, side="right") - 1
    for i in np.unique(part[part >= 0]):
        at, stored = np.flatnonzero(part == i), map_array(parts[i][2], "<i8")
        place = np.minimum(np.searchsorted(stored, keys[at]), len(stored) - 1)
        ranks[at] = np.where(stored[place] == keys[at], parts[i][1] + place, -1)
    return ranks


def _word_numbers(shard: Shard, lang: str, vocabulary: list[tuple[int, int, str]]) -> np.ndarray:
    """The number of each row's word among the frequent words of all shards; -1 for others."""
    tail = b"\t" + lang.encode()
    hashes = np.array([xxh64_intdigest(word + tail, 42) for word in shard.words], np.uint64).view(np.int64)
    numbers = ranks_of(hashes, vocabulary)
    numbers[0] = -1
    return numbers[shard.first]


def _counted(shards: DataFrame, counts, keys: str) -> DataFrame:
    """The sums over all shards of what ``counts(lang, file)`` yields as (*keys, n)."""

    def count_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, file in zip(frame["lang"], frame["file"]):
                for table in counts(lang, file):
                    for at in range(0, len(table), ROWS_AT_ONCE):
                        yield table[at : at + ROWS_AT_ONCE]

    names = [column.split()[0] for column in keys.split(", ")]
    return shards.mapInPandas(count_all, f"{keys}, n long").groupBy(*names).agg(F.sum("n").alias("n"))


def count_phrases(documents: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """(lang, words, n) for each run of 1 to 4 words that occurs ``least`` times, and (lang, n) of all words.

    ``documents`` has (lang, text), and no lang is null. Runs are counted
    within pieces of text, overlaps included.
    """
    folder = run_folder(documents.sparkSession, "phrases")
    shards = build_shards(documents, f"{folder}/shards")

    def words(lang: str, file: str) -> Iterator[pd.DataFrame]:
        shard = Shard(file)
        own = pd.DataFrame({"lang": lang, "word": [w.decode() for w in shard.words], "n": np.bincount(shard.first, minlength=len(shard.words))})
        yield own[1:]

    frequent = _counted(shards, words, "lang string, word string").where(F.col("n") >= least)
    single, _ = dense_index(frequent.withColumn("key", F.xxhash64(F.concat_ws("\t", "word", "lang"))), "key", "id")
    vocabulary = store_keys(single, "key", f"{folder}/words")

    def pairs(lang: str, file: str) -> Iterator[pd.DataFrame]:
        shard = Shard(file)
        number = _word_numbers(shard, lang, vocabulary)
        after = number[shard.following]
        keys = number << 32 | after
        starts, sizes = _intervals(keys, (number >= 0) & (after >= 0))
        yield pd.DataFrame({"key": keys[starts], "n": sizes})

    double, _ = dense_index(_counted(shards, pairs, "key long").where(F.col("n") >= least), "key", "id")
    known_pairs = store_keys(double, "key", f"{folder}/pairs")

    def longer(lang: str, file: str) -> Iterator[pd.DataFrame]:
        shard = Shard(file)
        number, one = _word_numbers(shard, lang, vocabulary), shard.following
        keys = np.where((number >= 0) & (number[one] >= 0), number << 32 | number[one], -1)
        starts, sizes = _intervals(keys, keys >= 0)
        pair = np.full(len(keys), -1, np.int64)
        pair[keys >= 0] = np.repeat(ranks_of(keys[starts], known_pairs), sizes)
        # Three words are a known pair and the next one, which overlap; four are two pairs linked by a third.
        two = one[one]
        three = (pair >= 0) & (pair[one] >= 0)
        for length, last, valid in ((3, number[two], three), (4, pair[two], three & three[one])):
            keys = pair << 32 | last
            starts, sizes = _intervals(keys, valid)
            yield pd.DataFrame({"length": length, "key": keys[starts], "n": sizes})

    more = _counted(shards, longer, "length int, key long").where(F.col("n") >= least).checkpoint()

    def named(frame: DataFrame, high: DataFrame, low: DataFrame) -> DataFrame:
        """The words of a key's two halves, one after the other."""
        first = high.select(F.col("id").alias("first_id"), "lang", F.col("words").alias("first_words"))
        last = low.select(F.col("id").alias("last_id"), F.col("words").alias("last_words"))
        halves = frame.withColumn("first_id", F.shiftright("key", 32)).withColumn("last_id", F.col("key").bitwiseAND(LOW))
        return halves.join(first, "first_id").join(last, "last_id").withColumn("words", F.concat("first_words", "last_words"))

    single = single.withColumn("words", F.array("word"))
    double = named(double, single, single).select("id", "lang", "words", "n").checkpoint()
    triple, fourfold = named(more.where("length = 3"), double, single), named(more.where("length = 4"), double, double)
    every = [part.select("lang", "words", "n") for part in (single, double, triple, fourfold)]
    counts = every[0].unionByName(every[1]).unionByName(every[2]).unionByName(every[3])
    return counts.checkpoint(), shards.groupBy("lang").agg(F.sum("n").alias("n"))


# --- Phrases -------------------------------------------------------------------------


def _score(together: Column, left: Column, right: Column) -> Column:
    """2,000,000 * together / (left + right), rounded down; exact beyond 64 bits."""
    scaled = F.lit(2_000_000).cast("decimal(7,0)") * together.cast("decimal(19,0)")
    return F.call_function("div", scaled, (left + right).cast("decimal(19,0)")).cast("long")


def frequent_phrases(
    documents: DataFrame,
    lang: str = "lang",
    text: str = "text",
    least: int = 30,
    covered: int = 80,
    top: int = 2000,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of 2 to 4 words in each language.

    Words are runs without space or tab, A-Z in lower case, and phrases do not
    reach over ``.,;:!?`` or line ends. ``a`` counts the phrase, which occurs at
    least ``least`` times; ``l`` and ``r`` count its two parts, cut where the
    score 2,000,000 * a / (l + r) is lowest, the earliest such place if several;
    ``n`` counts all words of the language. Phrases inside a longer one that
    occurs at least ``covered`` percent as often are left out. Ties in score go
    to the more frequent phrase, then to the first in byte order. A null
    language is ``und``; a null text has no words. A piece of text without any
    of those marks is held in memory whole.
    """
    named = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counts, totals = count_phrases(named, least)
    candidates = counts.where(F.size("words") > 1)
    length = F.size("words")

    def part(name: str, words: str) -> DataFrame:
        return counts.select("lang", F.col("words").alias(words), F.col("n").alias(name))

    cuts = (
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
        .withColumn("left", F.slice("words", F.lit(1), F.col("cut")))
        .withColumn("right", F.slice("words", F.col("cut") + 1, length))
        .join(part("l", "left"), ["lang", "left"])
        .join(part("r", "right"), ["lang", "right"])
        .groupBy("lang", "words", F.col("n").alias("a"))
        .agg(F.min(F.struct(_score(F.col("n"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("lowest"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), length - 1),
            lambda size: F.transform(F.sequence(F.lit(1), length - size + 1), lambda at: F.slice("words", at, size)),
        )
    )
    longer = candidates.where(length > 2).select("lang", F.explode(inner).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("longer"))
    kept = cuts.join(longer, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    phrases = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "lowest.l", "lowest.r", "lowest.score")
    best = top_k_per_group(phrases, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "phrase")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
