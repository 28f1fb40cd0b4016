"""Remove lines that many documents share, with built-in Spark functions only.

A line's key is the line without outer white space and with A-Z lower-cased.
Keys are hashed to 128 bits, and the hashed lines are partitioned by ranges of
(hash, document) and sorted by document and position inside them. One scan of
each range marks where a document first holds a key. A key that a third of all
documents share lies in several ranges. What is gathered per key is only how many
documents hold it, which one keeps it, and in which ranges it lies; these small
rows then go back to each of the ranges, so no task handles a common line alone.

What comes back is a bitmap per document instead of text: which lines stay,
written as runs ``(first line, number of lines)``. ``drop_repeated_lines``
applies the bitmaps to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import shared_dir

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_ID = -(2**63)  # stands for a missing id: below every other id
RUNS = "array<struct<first:int,lines:int>>"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _identity(documents: DataFrame, id_col: str, text: str) -> list[Column]:
    """A document's id and a hash of its text: repeated ids with other texts stay apart."""
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_doc"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_version"),
    ]


def _kept_runs(dropped: Column, total: Column) -> Column:
    """Runs of lines that stay, from the sorted positions of those that go."""
    opens = F.filter(dropped, lambda x, i: (i == 0) | (F.get(dropped, i - 1) != x - 1))
    closes = F.filter(dropped, lambda x, i: (i == F.size(dropped) - 1) | (F.get(dropped, i + 1) != x + 1))
    starts = F.concat(F.array(F.lit(0)), F.transform(closes, lambda x: x + 1))
    ends = F.concat(opens, F.array(total))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), (b - a).alias("lines")))
    return F.filter(runs, lambda r: r["lines"] > 0).cast(RUNS)


def line_bitmaps(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    min_length: int = 20,
    min_documents: int = 3,
) -> DataFrame:
    """(_doc, _version, n_dropped, keep_runs) for each document that loses lines.

    A key of at least ``min_length`` code points found in at least
    ``min_documents`` documents loses all its lines, except those in the
    document with the largest id that holds it. ``_doc`` and ``_version`` are
    the document's id and text hash.
    """
    shared_dir(documents.sparkSession)
    keys = F.transform(
        _lines(F.translate(text, UPPER, LOWER)),
        lambda line, i: F.struct(i.alias("line"), F.btrim(line, F.lit(ASCII_SPACE)).alias("key")),
    )
    long_keys = F.filter(keys, lambda k: F.length(k["key"]) >= min_length)
    hashed = F.transform(
        long_keys,
        lambda k: F.struct(k["line"].alias("line"), F.xxhash64(k["key"]).alias("h1"), F.xxhash64(F.lit(1), k["key"]).alias("h2")),
    )
    n_lines = F.size(_lines(F.col(text))).alias("n_lines")
    lines = documents.select(*_identity(documents, id_col, text), n_lines, F.explode(hashed).alias("k")).select(
        "k.h1", "k.h2", "_doc", "_version", "k.line", "n_lines"
    )
    by_document = Window.partitionBy("h1", "h2", "_doc").orderBy("_version", "line")
    # The window needs no shuffle or sort of its own: the ranges have its order already.
    scanned = (
        lines.checkpoint()
        .repartitionByRange("h1", "h2", "_doc")
        .sortWithinPartitions("h1", "h2", "_doc", "_version", "line")
        .select("*", (F.row_number().over(by_document) == 1).alias("opens"), F.spark_partition_id().alias("range"))
        .checkpoint()
    )
    shared = (
        scanned.groupBy("h1", "h2")
        .agg(F.count_if("opens").alias("documents"), F.max("_doc").alias("keeper"), F.collect_set("range").alias("ranges"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper", F.explode("ranges").alias("range"))
    )
    gone = scanned.join(shared, ["h1", "h2", "range"]).where(F.col("_doc") != F.col("keeper"))
    per_document = gone.groupBy("_doc", "_version").agg(
        F.array_sort(F.collect_set("line")).alias("dropped"), F.first("n_lines").alias("n_lines")
    )
    return per_document.select(
        "_doc",
        "_version",
        F.size("dropped").cast("long").alias("n_dropped"),
        _kept_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def kept_text(text: Column, keep_runs: Column) -> Column:
    """The lines of ``text`` in ``keep_runs``, joined by newlines; '' if none stay."""
    lines = _lines(text)
    return F.array_join(F.flatten(F.transform(keep_runs, lambda r: F.slice(lines, r["first"] + 1, r["lines"]))), "\n")


def drop_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    min_length: int = 20,
    min_documents: int = 3,
) -> DataFrame:
    """``documents`` with shared lines removed, plus ``n_lines`` and ``n_dropped`` (long).

    ``n_lines`` counts the lines before dropping. A null or empty text is one
    empty line; a null text stays null. Rows without an id count together as
    one document below all others. Rows that repeat an id count as one
    document. Existing columns called ``n_lines`` or ``n_dropped`` are
    replaced; all others are kept.
    """
    bitmaps = line_bitmaps(documents, id_col, text, min_length, min_documents)
    # The row goes along as one column, so that none of its names can clash with those added here.
    whole = documents.select(F.struct("*").alias("row"), *_identity(documents, id_col, text))
    joined = whole.join(bitmaps.hint("shuffle_hash"), ["_doc", "_version"], "left")  # hash the small side, so texts need no sort
    before = F.col("row").getField(text)
    after = F.when(F.col("keep_runs").isNull(), before).otherwise(kept_text(before, F.col("keep_runs")))
    return joined.select(
        *[after.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")],
        F.size(_lines(before)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
