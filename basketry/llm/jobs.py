"""The training-data jobs over one folder of tables: each takes (spark, folder).

Each job applies one operator of this package to its whole table and returns
checksums or places instead of texts, so that results can be compared. The
operators themselves return texts, spans, ids or files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    archives,
    graph_search,
    line_dedup,
    mixing,
    packing,
    perplexity,
    personal_data,
    phrases,
    sharding,
    simhash,
    token_counts,
    token_files,
)
from basketry.session import run_folder

SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, by source weight 5, 2, 1."""
    sized = documents(spark, folder).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because at least three documents hold them."""
    kept = line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of token ids with their places in sequences of 2048 tokens."""
    pieces = packing.cut_documents(
        documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0, checksums=True
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of near equal bytes, dealt out by virtual slot."""
    text = F.coalesce("text", F.lit(""))
    records = (
        documents(spark, folder)
        .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("virtual_slot", sharding.record_slot("doc_id", "text_crc32"))
        .checkpoint()
    )
    shard_of = sharding.balanced_map(sharding.bytes_per_slot(records, "virtual_slot", "size"), 8)
    slot_map = sharding.SlotMaps(spark, run_folder(spark, "slot-maps")).save(shard_of, version=1)
    placed = sharding.place_records(records, slot_map, "virtual_slot", ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as flat binary files; lengths and checksums read back from them."""
    parts = token_files.write_token_files(
        documents(spark, folder), tokenizer_file("word_bpe_49k.json"), run_folder(spark, "token-files"), end_id=2
    )
    return token_files.read_token_files(parts)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the smallest id it is linked to at three bits or fewer."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes the plain checks and the perplexity band."""
    return perplexity.quality_verdicts(documents(spark, folder)).select(
        "doc_id", *perplexity.FEATURES, "base_failed", "kept", "log_perplexity"
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in each document: those of strict patterns, and all."""
    found = personal_data.find_personal_data(documents(spark, folder))
    return found.withColumn("base_sha256", F.sha2("strict", 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )


def recount_masked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document before and after personal data is masked, encoding only what the masks touch."""
    counted = token_counts.recount_edited(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), personal_data.mask_edits)
    return counted.select("doc_id", "n_tokens", "n_edits", F.col("n_tokens_edited").alias("n_tokens_masked"), "n_encoded")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return graph_search.nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0, k=10)


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together far more often than apart."""
    return phrases.frequent_phrases(documents(spark, folder), least=30, covered=80, top=2000)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written as WARC records in ZIP packages, equal ones once; what the packages hold of each page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    packages = archives.write_packages(pages, run_folder(spark, "web-archives"))
    records = archives.read_records(packages, payload=False)
    return records.select(
        archives.page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        archives.page_number(F.col("refers_to")).alias("refers_to"),
    )
