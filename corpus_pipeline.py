"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the input table directory. All stages but the last preserve the columns of ``docs``, including extra ones.
Empty input produces empty output. Texts are never truncated.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from labelmill.llm import language, line_dedup, mixing, simhash
from labelmill.llm.queries import TRAINING_MIX, pack_documents, read_table
from labelmill.session import build_session, passing_scratch, scratch_path
from labelmill.sources.stores import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the rows with a language label, and drop the rows that it rejects.

    Null texts and texts without letters are rejected. Each row is classified independently, regardless of its
    id, ``lang`` or source.
    """
    return language.drop_rejected(docs, language.train_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document only, and recompute ``n_chars``.

    Null texts stay null. Rows without an id are dropped; for duplicate ids, the row with the maximum text is kept.
    """
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates. Null and blank texts form a single cluster.

    Rows without an id are dropped; for duplicate ids, the row with the maximum text is used.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source, including null, matches its share of ``TRAINING_MIX``.

    Rows without an id or without words are dropped; for duplicate ids, the row with the maximum text is used.
    """
    return mixing.mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Every row is packed, including duplicates and rows without an id. A null text yields only the
    end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the packed chunks.

    Each stage is materialized as a Parquet table in ``output`` (a new scratch directory by default) for the next
    stage to read, and its scratch tables are then cleaned up. An interrupted run resumes after the last
    completed stage.
    """
    stage_store = Folder(spark, output or scratch_path(spark, "corpus"))
    stage_store.pin_parameters("corpus", tables=sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with passing_scratch(spark):
            docs = (
                stage_store.read(name)
                if stage_store.exists(name)
                else stage_store.create(name, stage(spark, docs, sf_dir))
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
