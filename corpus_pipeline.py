"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, in
the columns of the table; the last one returns token sequences. ``run`` writes
each result as Parquet and reads it back for the next stage, so a lost
executor costs no more than the stage that was running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import line_dedup, mixing, packing, perplexity, simhash
from basketry.llm.jobs import SEQUENCE_TOKENS, documents, tokenizer_file
from basketry.session import run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents as they are, with the character count that goes with their text."""
    return docs.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the plain checks and the perplexity band of their language."""
    return perplexity.drop_rejected(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; those left without text go."""
    kept = line_dedup.drop_repeated_lines(docs).drop("n_lines", "n_dropped")
    return _with_text(kept.where(F.length(F.btrim("text", F.lit(line_dedup.ASCII_SPACE))) > 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources by weight 5, 2, 1 with 150% of all words; documents may come twice."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 2048 tokens."""
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, results = documents(spark, folder), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
