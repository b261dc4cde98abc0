"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.session import create_local_df

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "doc",
    "row",
    "count",
    "hash",
    "position",
    "keep",
    "n_dropped",
    "digest",
    "n_bytes",
    "keep_id",
    "fingerprint",
    "component_id",
    "id",
    "size",
    "taken",
    "copies",
    "col",
    "verdict",
    "score",
    "piece",
    "length",
    "sequence_id",
    "offset",
    "host",
    "path",
    "rule",
    "payload",
    "address",
    "part",
    "stretch",
    "tree",
    "_slice",
    "odd.name",
    "may_repeat",
    "group",
    "_word",
    "_BITS",
    "page",
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate sentences of random words with occasional line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=n_words)
    return "".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) + sep for sep in separators
    ).strip()


LONG_TEXT = random_text(0, 200_000)
# Covers a null id, a duplicate row, an id with conflicting texts, null/empty/blank texts and a duplicated long text.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (1, "a row that is repeated"),
    (1, "a row that is repeated"),
    (2, "an earlier version"),
    (2, "the version that counts"),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (-6, LONG_TEXT),
    (2**62, LONG_TEXT),
]
# The same rows as seen by operators keyed on doc_id: null ids dropped and one text per id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_local_df(
        spark,
        padded_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("unordered")
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def run_corpus_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
