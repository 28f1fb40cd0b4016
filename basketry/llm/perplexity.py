"""Quality rules: plain text checks, and the perplexity of an n-gram model.

Per language, a modified Kneser-Ney model predicts each character of a word
from the ones before it. Spark counts the n-grams of all documents and turns
them into interpolated probabilities and back-off weights. These are stored as
arrays of 64-bit hashes, sorted, with a value each, in files that tasks map
into memory; so the model may be larger than a task's memory.

Documents are split in two halves by a hash of their text, and each half is
scored with the model of the other. Otherwise a text full of rare strings
would find its own n-grams in the model and look ordinary.

A document's perplexity is that of its words: the exponential of the mean
negative log probability of a word. A second model of the same kind predicts
each word from the two before it, with all rare words as one class: it tells how
regular the order of words is.

Each language has limits for both, set from the median and the spread of its own
documents. Text below them is repetitive or tabular filler, which mostly shows in
the order of words; text above is noise or symbols. Near copies count as one text
in the models and in the limits, and the spread has a floor, so a text that was
copied many times does not push out all others.

The texts are read four times: for what near copies have in common, for one table
of words, for the order of the common ones, and for the verdicts. All else follows
from the table of words, and each distinct word is scored once.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketry.llm.files import create_folder, map_array, open_for_writing
from basketry.llm.memory import frees_memory
from basketry.session import run_folder, shared_dir

ORDER = 4
NO_ID = -(2**63)  # stands for a missing id
START, END = "\x02", "\x03"
SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\x0b\f\r"
WORDS_AT_ONCE = 200_000  # distinct words whose n-grams are counted or scored together
WORDS_HELD = 600_000  # distinct words that a task adds up before it hands them on
TEXT_AT_ONCE = 1 << 22  # bytes of text whose words are numbered together
GROUP = ["half", "lang"]
LOG_FLOOR = -20.0  # log probability of a character in a language without a model
WORD_ORDER = 3
COMMON = 1 / 1000  # share of a language's words from which a word is a class of its own
LEAST_COMMON = 5  # and how often it occurs at least
RARE = "\x01"  # stands for any other word
PIECE = 1000  # words whose order is scored as one string
LEAST_SPREAD = {"log_perplexity": 0.3, "log_order_perplexity": 0.15}  # near those of ordinary prose; few kinds of text would make them 0
PASSAGE = 32  # bytes of text that near copies have in common
WORST_WORD = -25.0  # a key or a hash counts as no more than this, so one of them cannot reject a text


# --- Hashed n-grams ------------------------------------------------------------


def _codes(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of padded words in a row, and where each word's n-grams end."""
    padded = START * (order - 1)
    joined = np.frombuffer("".join(f"{padded}{w}{END}" for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter((len(w) + order for w in words), np.int64, len(words))
    ends = np.ones(len(joined), bool)
    starts = np.cumsum(lengths) - lengths
    for i in range(order - 1):
        ends[starts + i] = False
    return joined, np.flatnonzero(ends)


def _hash(codes: np.ndarray, ends: np.ndarray, length: int, salt: int) -> np.ndarray:
    """64-bit hashes of the ``length`` characters up to each position."""
    value = np.full(len(ends), (salt * 0x9E3779B97F4A7C15 + length) % 2**64, np.uint64)
    for back in range(length - 1, -1, -1):
        value = (value ^ codes[ends - back].astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
    return value.view(np.int64)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value comes first, and for all values which distinct one they are."""
    which, values = pd.factorize(values)
    first = np.empty(len(values), np.int64)
    first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
    return first, which


@cache
def _salt(half: int, lang: str | None, kind: str) -> int:
    """Sets apart the n-grams of a half, a language, and probabilities from back-off weights."""
    parts = f"{half}|{'' if lang is None else '=' + lang}|{kind}".encode()
    value = 0xCBF29CE484222325
    for byte in parts:
        value = (value ^ byte) * 0x100000001B3 % 2**64
    return value >> 8


def _stored(frame: DataFrame) -> DataFrame:
    """``frame`` as a table in the shared folder, which takes far less room there than a checkpoint."""
    path = run_folder(frame.sparkSession, "language-model-tables")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


# --- The models, by Spark -------------------------------------------------------


def copy_keys(text: str | None, lang: str | None) -> list[int]:
    """Two hashes of passages of a text; near copies share at least one of them almost always.

    Each is the smallest hash of all passages of 32 bytes, by its own hash function.
    """
    data = (text or "").encode("utf-8", "replace").ljust(PASSAGE)
    least = [2**64 - 1] * 2
    for at in range(0, len(data) - PASSAGE + 1, 1 << 20):
        part = data[at : at + (1 << 20) + PASSAGE - 1]
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).copy()
        count = len(part) - PASSAGE + 1
        value, high = np.zeros(count, np.uint64), np.empty(count, np.uint64)
        for skip in range(0, PASSAGE, 8):
            value ^= eight[skip : skip + count]
            value *= np.uint64(0xD6E8FEB86659FD93)
            value ^= np.right_shift(value, np.uint64(32), out=high)
        first = int(value.min())
        value *= np.uint64(0x9E3779B97F4A7C15)
        least = [min(least[0], first), min(least[1], int(value.min()))]
    return [((key ^ _salt(i, lang, "copy")) + 2**63) % 2**64 - 2**63 for i, key in enumerate(least)]


class Chunk(NamedTuple):
    """Texts of one half and language in numbers.

    ``rows`` are their places in the frame they come from, ``lengths`` how many
    words each has, and ``ids`` the places in ``words`` of all their words in a row.
    ``words`` are spelled as the models have them: a NUL at the end of an n-gram would get lost.
    """

    half: int
    lang: str | None
    rows: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    words: pa.Array

    def spelled(self) -> np.ndarray:
        """The words as bytes."""
        return self.words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _split(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """How many words each text has, and all of them in a row."""
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    parts = lists.flatten()
    filled = pc.not_equal(parts, "")  # white space at either end leaves an empty part
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return np.diff(before[lists.offsets.to_numpy()]), parts.filter(filled)


def _chunks(frame: pd.DataFrame) -> Iterator[Chunk]:
    """All texts of a frame (half, lang, text), some at a time."""
    texts = frame["text"].to_numpy()
    for (half, lang), places in frame.groupby(["half", "lang"], dropna=False).indices.items():
        data, held, first = [], 0, 0
        for i, row in enumerate(places):
            data.append((texts[row] or "").encode("utf-8", "replace"))
            held += len(data[-1])
            if held >= TEXT_AT_ONCE or i == len(places) - 1:
                lengths, words = _split(data)
                numbered = words.dictionary_encode()
                own = lang if isinstance(lang, str) else None
                spelled = pc.replace_substring(numbered.dictionary, "\0", "\x01")
                yield Chunk(int(half), own, places[first : i + 1], lengths, numbered.indices.to_numpy(), spelled)
                data, held, first = [], 0, i + 1


def near_copies(texts: DataFrame) -> DataFrame:
    """(text_key, copy_key, copies): what each distinct text shares with its near copies, and how many there are.

    ``texts`` has (text_key, lang, text), and ``text_key`` tells texts and languages apart.
    """

    @frees_memory
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = np.array([copy_keys(text, lang) for text, lang in zip(frame["text"], frame["lang"])], np.int64).reshape(-1, 2)
            yield pd.DataFrame({"text_key": frame["text_key"], "first": keys[:, 0], "second": keys[:, 1]})

    found = texts.select("text_key", "lang", "text").mapInPandas(find, "text_key long, first long, second long")
    distinct = _stored(found.groupBy("text_key", "first", "second").agg(F.count(F.lit(1)).alias("n")))
    each = distinct.select("text_key", "n", F.explode(F.array("first", "second")).alias("copy_key"))
    shared = each.groupBy("copy_key").agg(F.sum("n").alias("copies"))
    most = each.join(shared, "copy_key").groupBy("text_key").agg(F.max(F.struct("copies", "copy_key")).alias("most"))
    return _stored(most.select("text_key", "most.copy_key", "most.copies"))


def _weights(frame: pd.DataFrame, copies: list[tuple[int, str]]) -> np.ndarray:
    """What each text counts, so that near copies count as one text together."""
    found, n = StoredModel(copies).find(frame["text_key"].to_numpy(np.int64)) if copies else (False, 1.0)
    return 1 / np.where(found, n, 1.0) * np.ones(len(frame))


def word_counts(texts: DataFrame, copies: list[tuple[int, str]] = ()) -> DataFrame:
    """(half, lang, word, n): how often each word occurs.

    ``texts`` has (half, lang, text) and, with stored numbers of ``copies``,
    ``text_key``. Each task adds up its own counts first.
    """

    @frees_memory
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, list[tuple[pa.Array, np.ndarray]]] = defaultdict(list)

        def held() -> int:
            return sum(len(n) for own in totals.values() for _, n in own)

        def merge() -> None:
            """Each word of a group once."""
            for own in totals.values():
                words = pa.concat_arrays([words for words, _ in own]).dictionary_encode()
                n = np.bincount(words.indices, weights=np.concatenate([n for _, n in own]), minlength=len(words.dictionary))
                own[:] = [(words.dictionary, n)]

        def rows() -> Iterator[pa.RecordBatch]:
            for (half, lang), ((words, n),) in totals.items():
                same = [pa.array([half] * len(n), pa.int32()), pa.array([lang] * len(n), pa.string())]
                yield pa.RecordBatch.from_arrays([*same, words.cast(pa.string()), pa.array(n, pa.float64())], ["half", "lang", "word", "n"])
            totals.clear()

        for batch in batches:
            frame = batch.to_pandas()
            weights = _weights(frame, copies)
            for chunk in _chunks(frame):
                n = np.bincount(chunk.ids, weights=np.repeat(weights[chunk.rows], chunk.lengths), minlength=len(chunk.words))
                totals[chunk.half, chunk.lang].append((chunk.words, n))
                if held() > 2 * WORDS_HELD:
                    merge()
                    if held() > WORDS_HELD:
                        yield from rows()
        merge()
        yield from rows()

    columns = ["half", "lang", "text", *["text_key"] * bool(copies)]
    counted = texts.select(columns).mapInArrow(add_up, "half int, lang string, word string, n double")
    return counted.groupBy(*GROUP, "word").agg(F.sum("n").alias("n"))


def _grams(half: int, lang: str | None, spelled: list[str], times: Iterable[float], order: int) -> pd.DataFrame:
    """(half, lang, gram, n) for the n-grams of strings that occur so many ``times`` each."""
    codes, ends = _codes(spelled, order)
    weights = np.repeat(np.fromiter(times, np.float64, len(spelled)), [len(w) + 1 for w in spelled])
    first, which = _distinct(_hash(codes, ends, order, 0))
    spread = np.stack([codes[ends[first] - back] for back in range(order - 1, -1, -1)], axis=1)
    gram = np.ascontiguousarray(spread).view(f"<U{order}").ravel().astype(object)
    return pd.DataFrame({"half": half, "lang": lang, "gram": gram, "n": np.bincount(which, weights=weights, minlength=len(first))})


def _added_up(counted: DataFrame) -> DataFrame:
    """Counts of all tasks together, in whole numbers again: near copies contribute parts."""
    return counted.groupBy(*GROUP, "gram").agg(F.greatest(F.round(F.sum("n")), F.lit(1)).cast("long").alias("n"))


def _by_group(frame: pd.DataFrame) -> Iterator[tuple[int, str | None, pd.DataFrame]]:
    """Some rows of one half and language at a time."""
    for (half, lang), places in frame.groupby(["half", "lang"], dropna=False).indices.items():
        for at in range(0, len(places), WORDS_AT_ONCE):
            yield int(half), lang if isinstance(lang, str) else None, frame.iloc[places[at : at + WORDS_AT_ONCE]]


def ngram_counts(words: DataFrame, order: int = ORDER) -> DataFrame:
    """(half, lang, gram, n): how often each n-gram of characters occurs inside the words of :func:`word_counts`."""

    @frees_memory
    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for half, lang, some in _by_group(frame):
                yield _grams(half, lang, some["word"].tolist(), some["n"], order)

    return _added_up(words.mapInPandas(spell, "half int, lang string, gram string, n double"))


def common_words(words: DataFrame) -> dict[str | None, dict[bytes, str]]:
    """A character for each word that makes up ``COMMON`` of its language or more: so at most 1 / ``COMMON`` words each."""
    totals = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    languages = words.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("all"))
    frequent = totals.join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("_lang"))).where(  # one row a language
        (F.col("n") >= LEAST_COMMON) & (F.col("n") >= COMMON * F.col("all"))
    )
    found: dict[str | None, dict[bytes, str]] = defaultdict(dict)
    for lang, word in frequent.select("lang", "word").sort("lang", "word").collect():
        found[lang][word.encode()] = chr(0x100 + len(found[lang]))  # two bytes each
    return dict(found)


def _spelled_order(chunk: Chunk, common: dict[str | None, dict[bytes, str]]) -> tuple[np.ndarray, list[str]]:
    """The texts' words as one character each, in pieces of ``PIECE`` words: (text, piece)."""
    own = common.get(chunk.lang, {})
    classes = np.array([ord(own.get(word, RARE)) for word in chunk.spelled()], "<u4")
    line = classes[chunk.ids].tobytes().decode("utf-32-le")
    ends = np.cumsum(chunk.lengths)
    pieces = [(i, line[at : min(at + PIECE, end)]) for i, (start, end) in enumerate(zip(ends - chunk.lengths, ends)) for at in range(start, end, PIECE)]
    return np.array([i for i, _ in pieces], np.int64), [piece for _, piece in pieces]


def word_order_counts(
    texts: DataFrame, common: dict[str | None, dict[bytes, str]], copies: list[tuple[int, str]] = ()
) -> DataFrame:
    """(half, lang, gram, n) for runs of ``WORD_ORDER`` words, a character each. Words that are not common make up one class."""

    @frees_memory
    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            weights = _weights(frame, copies)
            for chunk in _chunks(frame):
                which, pieces = _spelled_order(chunk, common)
                if pieces:
                    yield _grams(chunk.half, chunk.lang, pieces, weights[chunk.rows][which], WORD_ORDER)

    columns = ["half", "lang", "text", *["text_key"] * bool(copies)]
    return _added_up(texts.select(columns).mapInPandas(spell, "half int, lang string, gram string, n double"))


def _with_discounts(level: DataFrame) -> DataFrame:
    """``level`` with the part ``kept`` of each n-gram and the back-off ``weight`` of its context.

    The discounts of modified Kneser-Ney follow from how many n-grams occur
    once, twice, three and four times.
    """
    ones = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]
    counts = level.groupBy(*GROUP).agg(*ones)
    share = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))

    def discount(i: int) -> Column:
        """What an n-gram seen ``i`` times gives up; half of it where the counts are too few to tell."""
        estimate = i - (i + 1) * share * F.try_divide(f"n{i + 1}", f"n{i}")
        kept_in_range = F.greatest(F.lit(0.1), F.least(estimate, F.lit(i - 0.1)))
        return F.when(estimate.isNull(), i / 2).otherwise(kept_in_range).alias(f"d{i}")

    discounts = [discount(i) for i in (1, 2, 3)]
    table = counts.select(F.col("half").alias("_half"), F.col("lang").alias("_lang"), *discounts)
    same = (F.col("half") == F.col("_half")) & F.col("lang").eqNullSafe(F.col("_lang"))
    off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    context = Window.partitionBy(*GROUP, "context")
    return (
        level.join(table, same)
        .withColumn("off", off)
        .withColumn("total", F.sum("n").over(context))
        .withColumn("weight", F.sum("off").over(context) / F.col("total"))
        .select(*GROUP, "gram", "context", ((F.col("n") - F.col("off")) / F.col("total")).alias("kept"), "weight")
    )


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(half, lang, kind, gram, value): log probabilities ('p') and back-off weights ('b').

    Orders below the highest count in how many different contexts an n-gram
    occurs instead of how often.
    """
    levels = [counts]
    for _ in range(order - 1):
        shorter = levels[-1].select(*GROUP, F.expr("substring(gram, 2)").alias("gram"))
        levels.append(shorter.groupBy(*GROUP, "gram").agg(F.count(F.lit(1)).alias("n")))
    parts, lower = [], None
    for length, level in enumerate(reversed(levels), start=1):
        own = _with_discounts(level.withColumn("context", F.substring("gram", 1, length - 1)))
        if lower is None:
            # One more character than was seen stands for all others.
            characters = Window.partitionBy(*GROUP)
            p = own.withColumn("p", F.col("kept") + F.col("weight") / (F.count(F.lit(1)).over(characters) + 1))
            unseen = own.groupBy(*GROUP).agg((F.first("weight") / (F.count(F.lit(1)) + 1)).alias("value"))
            parts.append(unseen.select(*GROUP, F.lit("b").alias("kind"), F.lit("").alias("gram"), F.log("value").alias("value")))
        else:
            shorter = lower.select(F.col("half").alias("_half"), F.col("lang").alias("_lang"), F.col("gram").alias("_gram"), F.col("p").alias("_p"))
            same = (F.col("half") == F.col("_half")) & F.col("lang").eqNullSafe(F.col("_lang")) & (F.expr("substring(gram, 2)") == F.col("_gram"))
            p = own.join(shorter, same).withColumn("p", F.col("kept") + F.col("weight") * F.col("_p"))
            contexts = own.groupBy(*GROUP, "context").agg(F.first("weight").alias("weight"))
            parts.append(contexts.select(*GROUP, F.lit("b").alias("kind"), F.col("context").alias("gram"), F.log("weight").alias("value")))
        lower = _stored(p.select(*GROUP, "gram", "p"))
        parts.append(lower.select(*GROUP, F.lit("p").alias("kind"), "gram", F.log("p").alias("value")))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    return model


def store_values(keyed: DataFrame, folder: str) -> list[tuple[int, str]]:
    """Write (hash, value) to ``folder`` as sorted arrays; (smallest hash, file) of each part, in order."""
    create_folder(folder)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, outputs, least = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}", None, None
        for frame in frames:
            if len(frame):
                outputs = outputs or [open_for_writing(f"{file}.{kind}") for kind in ("hashes", "values")]
                least = int(frame["hash"].iloc[0]) if least is None else least
                outputs[0].write(frame["hash"].to_numpy("<i8").tobytes())
                outputs[1].write(frame["value"].to_numpy("<f4").tobytes())
        if outputs:
            for output in outputs:
                output.close()
            yield pd.DataFrame({"least": [least], "file": [file]})

    parts = keyed.repartitionByRange("hash").sortWithinPartitions("hash").mapInPandas(write, "least long, file string")
    return sorted((r.least, r.file) for r in parts.collect())


def store_model(model: DataFrame, folder: str) -> list[tuple[int, str]]:
    """Write the hashed n-grams to ``folder`` with their values, as :func:`store_values` does."""

    @frees_memory
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = np.empty(len(frame), np.int64)
            frame = frame.assign(lang=frame["lang"].astype(object).where(frame["lang"].notna(), None), length=frame["gram"].str.len())
            for (half, lang, kind, length), at in frame.groupby(["half", "lang", "kind", "length"], dropna=False).indices.items():
                codes = np.frombuffer("".join(frame["gram"].to_numpy()[at]).encode("utf-32-le", "surrogatepass"), "<u4")
                ends = np.arange(1, len(at) + 1) * length - 1
                keys[at] = _hash(codes, ends, int(length), _salt(half, lang if isinstance(lang, str) else None, kind))
            yield pd.DataFrame({"hash": keys, "value": frame["value"].astype("float32")})

    return store_values(_stored(model.mapInPandas(hashed, "hash long, value float")), folder)


class StoredModel:
    """Looks up hashes, and so n-grams, in the sorted arrays of :func:`store_values`."""

    def __init__(self, parts: list[tuple[int, str]], order: int = ORDER):
        self.order = order
        self.least = np.array([least for least, _ in parts], np.int64)
        self.arrays = [(map_array(f"{file}.hashes", "<i8"), map_array(f"{file}.values", "<f4")) for _, file in parts]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are stored, and their values (0 for the others)."""
        found, values = np.zeros(len(keys), bool), np.zeros(len(keys), np.float64)
        order = np.argsort(keys)  # neighbours are looked up one after the other
        bounds = np.append(np.searchsorted(keys, self.least, sorter=order), len(keys))
        for i in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[i] : bounds[i + 1]]
            hashes, stored = self.arrays[i]
            place = np.minimum(np.searchsorted(hashes, keys[at]), len(hashes) - 1)
            hit = hashes[place] == keys[at]
            found[at[hit]], values[at[hit]] = True, stored[place[hit]]
        return found, values

    def scores(self, words: list[str], half: int, lang: str | None) -> np.ndarray:
        """The log probability of each string, its end included."""
        codes, ends = _codes(words, self.order)
        bounds = np.cumsum([0, *[len(w) + 1 for w in words]])
        first, which = _distinct(_hash(codes, ends, self.order, 0))
        ends = ends[first]
        score, left = np.zeros(len(ends)), np.arange(len(ends))
        for length in range(self.order, 0, -1):
            found, p = self.find(_hash(codes, ends[left], length, _salt(half, lang, "p")))
            score[left[found]] += p[found]
            left = left[~found]
            if not len(left):
                break
            known, weight = self.find(_hash(codes, ends[left] - 1, length - 1, _salt(half, lang, "b")))
            score[left] += np.where(known, weight, LOG_FLOOR if length == 1 else 0.0)
        return np.add.reduceat(score[which], bounds[:-1])

    def word_scores(self, words: list[str], half: int, lang: str | None) -> np.ndarray:
        """The log probability of each word, its end included; at least ``WORST_WORD``."""
        return np.maximum(self.scores(words, half, lang), WORST_WORD)


# --- Documents -----------------------------------------------------------------


def repeated_words(ids: np.ndarray, lengths: np.ndarray, window: int = 5) -> np.ndarray:
    """Words of each text inside any run of ``window`` words that occurs more than once in it, all occurrences included."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero(text[: len(text) - window + 1] == text[window - 1 :]) if len(text) >= window else np.empty(0, np.int64)
    runs = text[starts].astype(np.uint64)
    for ahead in range(window):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + ids[starts + ahead].astype(np.uint64)
        runs ^= runs >> np.uint64(32)
    order = np.argsort(runs)
    equal = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
    again = starts[np.union1d(order[equal], order[equal + 1])]
    # Different runs may have equal hashes, so the few that seem to recur are compared by their words.
    _, same = _distinct(text[again])
    for ahead in range(window):
        _, word = _distinct(ids[again + ahead])
        _, same = _distinct(same.astype(np.int64) * (len(again) + 1) + word)
    again = again[np.bincount(same)[same] > 1] if len(again) else again
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=len(lengths))


def text_features(text: str) -> tuple[int, int, int]:
    """(word_chars, n_symbols, n_dup_lines) of a whole text."""
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)] if "\n" in text else []
    return len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines))


FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _word_hashes(words: Iterable[bytes], half: int, lang: str | None) -> np.ndarray:
    salt = _salt(half, lang, "word")
    return np.array([xxh64_intdigest(word, salt) for word in words], np.uint64).view(np.int64)


def score_words(words: DataFrame, parts: list[tuple[int, str]]) -> DataFrame:
    """(hash, value): the log probability of each word of :func:`word_counts` by the model of the other half."""

    @frees_memory
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = StoredModel(parts)
        for frame in frames:
            for half, lang, some in _by_group(frame):
                own = some["word"].tolist()
                scores = model.word_scores(own, 1 - half, lang)
                yield pd.DataFrame({"hash": _word_hashes([w.encode() for w in own], half, lang), "value": scores.astype(np.float32)})

    return words.mapInPandas(score, "hash long, value float")


def score_documents(
    documents: DataFrame, word_scores: list[tuple[int, str]], word_parts: list[tuple[int, str]], common: dict[str | None, dict[bytes, str]]
) -> DataFrame:
    """(id, version, text_key, lang, *FEATURES, log_perplexity, log_order_perplexity) of (id, version, text_key, half, lang, text).

    A text without words has no perplexity.
    """

    @frees_memory
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stored, word_model = StoredModel(word_scores), StoredModel(word_parts, WORD_ORDER)
        for frame in frames:
            for chunk in _chunks(frame):
                result = pd.DataFrame({c: frame[c].to_numpy()[chunk.rows] for c in ("id", "version", "text_key")}).assign(lang=chunk.lang)
                plain = [text_features(text or "") for text in frame["text"].to_numpy()[chunk.rows]]
                n, text = chunk.lengths, np.repeat(np.arange(len(chunk.rows)), chunk.lengths)
                result["n_words"] = n
                result[["word_chars", "n_symbols", "n_dup_lines"]] = np.array(plain, np.int64).reshape(-1, 3)
                result["n_repeat_words"] = repeated_words(chunk.ids, n)
                _, of_word = stored.find(_word_hashes(chunk.spelled(), chunk.half, chunk.lang))
                which, pieces = _spelled_order(chunk, common)
                of_piece = word_model.scores(pieces, 1 - chunk.half, chunk.lang) if pieces else np.empty(0)
                for name, at, values in (("log_perplexity", text, of_word[chunk.ids]), ("log_order_perplexity", which, of_piece)):
                    result[name] = -np.bincount(at, weights=values, minlength=len(n)) / np.where(n > 0, n, np.nan)
                yield result

    features = ", ".join(f"{f} long" for f in FEATURES)
    schema = f"id long, version long, text_key long, lang string, {features}, log_perplexity double, log_order_perplexity double"
    return documents.mapInPandas(score, schema)


def _verdicts(documents: DataFrame, id_col: str, text: str, lang: str, spreads: float, short_spreads: float) -> DataFrame:
    """What :func:`quality_verdicts` returns, with ``version``, a hash of the text."""
    spark = documents.sparkSession
    shared_dir(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    version = F.xxhash64(body)
    split = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),  # pandas would round numbers beside nulls
        version.alias("version"),
        F.xxhash64(version, F.col(lang).cast("string")).alias("text_key"),
        F.pmod(version, F.lit(2)).cast("int").alias("half"),
        F.col(lang).cast("string").alias("lang"),
        body.alias("text"),
    )
    folder = run_folder(spark, "language-models")
    near = near_copies(split)
    several = near.where("copies > 1").select(F.col("text_key").alias("hash"), F.col("copies").cast("float").alias("value"))
    copies = store_values(several, f"{folder}/copies")
    words = _stored(word_counts(split, copies))
    parts = store_model(kneser_ney(_stored(ngram_counts(words))), f"{folder}/characters")
    common = common_words(words)
    order_counts = _stored(word_order_counts(split, common, copies))
    word_parts = store_model(kneser_ney(order_counts, WORD_ORDER), f"{folder}/word-order")
    word_scores = store_values(_stored(score_words(words, parts)), f"{folder}/word-scores")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = _stored(score_documents(split, word_scores, word_parts, common).withColumn("base_failed", failed))
    scores = list(LEAST_SPREAD)

    def limits(score: str) -> list[Column]:
        """The median and the spread of a score."""
        q = F.percentile_approx(score, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000)
        return [F.get(q, F.lit(1)).alias(f"{score}_middle"), F.greatest(F.get(q, F.lit(2)) - F.get(q, F.lit(0)), F.lit(LEAST_SPREAD[score])).alias(f"{score}_spread")]

    bands = (
        scored.where(~failed)
        .join(near, "text_key")
        .groupBy(F.col("lang").alias("_lang"), "copy_key")
        .agg(*[F.avg(score).alias(score) for score in scores])
        .groupBy("_lang")
        .agg(*[limit for score in scores for limit in limits(score)])
    )
    widths = spreads + short_spreads / F.sqrt(F.greatest("n_words", F.lit(1)))
    above, above_order = ((F.col(score) - F.col(f"{score}_middle")) / F.col(f"{score}_spread") for score in scores)
    inside = (F.abs(above) <= widths) & (above_order >= -widths)
    return scored.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        F.nullif(F.col("id"), F.lit(NO_ID)).alias(id_col),
        "version",
        *FEATURES,
        *scores,
        "base_failed",
        F.coalesce(~F.col("base_failed") & inside, F.lit(False)).alias("kept"),
    )


def quality_verdicts(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    spreads: float = 3.0,
    short_spreads: float = 20.0,
) -> DataFrame:
    """(id, *FEATURES, log_perplexity, log_order_perplexity, base_failed, kept) for every row of ``documents``.

    The plain checks fail a text of fewer than 10 words, or with over 20% of
    its words in repeated runs of five. All others are kept if their log
    perplexity is within the band of their language: the median of those
    texts, near copies counted once, plus or minus ``spreads`` interquartile
    ranges (each at least ``LEAST_SPREAD``) and, as the mean of few words varies
    more, ``short_spreads`` more over the root of the number of words. The perplexity of
    their order has a lower limit of the same kind. A null language is a language of its own; a null text has no words.
    """
    return _verdicts(documents, id_col, text, lang, spreads, short_spreads).drop("version")


def drop_rejected(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    spreads: float = 3.0,
    short_spreads: float = 20.0,
) -> DataFrame:
    """The rows of ``documents`` that :func:`quality_verdicts` keeps, with all their columns."""
    verdicts = _verdicts(documents, id_col, text, lang, spreads, short_spreads)
    good = verdicts.where("kept").select(F.col(id_col).alias("_id"), F.col("version").alias("_version")).distinct()
    same = documents[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(documents[text], F.lit(""))) == F.col("_version"))
    return documents.join(good.hint("shuffle_hash"), same, "left_semi")
