"""Predefined corpus queries. Each takes ``(spark, folder)`` and applies one operator to a full table in that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    packing,
    simhash,
    tokens,
    warc,
)
from labelmill.llm.collocations import mine_collocations
from labelmill.llm.decontamination import BenchmarkIndex, find_leaks
from labelmill.llm.documents import one_row_per_id, null_to_empty
from labelmill.operators.partitioning import repartition_if_small
from labelmill.session import scratch_path

TRAINING_MIX = mixing.Recipe(weights=(5, 2, 1), budget=1.5, max_repeats=2)
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group, the group size and the text digest."""
    docs = _texts(spark, folder)
    digests = repartition_if_small(docs, "doc_id").select(
        "doc_id", exact_dedup.text_digest("text").alias("text_sha256")
    )
    return exact_dedup.exact_duplicate_groups(docs).join(digests, "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, rebuild their WARC records from the archive, and return each record's metadata."""
    archive = warc.archive_pages(
        read_table(spark, folder, "pages"), scratch_path(spark, "archive")
    )
    return warc.describe_captures(archive.records()).drop("url")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the number of lines duplicated from earlier documents and a digest of the retained text."""
    docs = _texts(spark, folder)
    digest = F.sha2(
        line_dedup.apply_keep_bitmap(null_to_empty("text"), "keep"), 256
    ).alias("kept_sha256")
    return docs.join(line_dedup.compute_keep_bitmaps(docs), "doc_id").select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that ``TRAINING_MIX`` samples from each document."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), TRAINING_MIX)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents"), keep_ids=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the number of words that overlap benchmark passages and a digest of the leaked items."""
    leaks = find_leaks(
        read_table(spark, folder, "documents"),
        BenchmarkIndex(read_table(spark, folder, "benchmark")),
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return leaks.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 highest-scoring two- or three-word collocations for each language."""
    return mine_collocations(read_table(spark, folder, "documents"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Tokenise and pack ``docs`` into sequences of ``SEQUENCE_TOKENS``, returning one row per piece with ``ids_crc32``.

    The tokenizer defaults to ``TOKENIZER_NAME`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    If ``keep_ids`` is false, checksums are shuffled instead of token ids, and the result has no ``token_ids`` column.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    piece_columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
    )
    if keep_ids:
        packed = packing.pack_texts(
            docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
        )
        return packed.select(*piece_columns, "sequence_id", "offset", "token_ids")
    checksummed_pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).select(*piece_columns)
    return packing.pack_pieces(
        checksummed_pieces,
        SEQUENCE_TOKENS,
        tokens.estimate_piece_count(docs, SEQUENCE_TOKENS),
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return one_row_per_id(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
