"""Parse hOCR documents into words, pages and a per-file status.

Each document is parsed once and stays a single row until its words are exploded, so nothing here
shuffles words, and all operators also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from labelmill.functions.markup import HocrBatchBuilder
from labelmill.functions.markup_columns import parse_hocr_document
from labelmill.operators.partitioning import repartition_per_core, repartition_if_small
from labelmill.schemas import BOX_COLUMNS, BOX_EDGES, ELEMENT_IDS, HOCR_LEVELS, WORDS
from labelmill.session import limit_batch_size

WORD_FIELDS = (*ELEMENT_IDS, "text", *BOX_COLUMNS)
FILE_STATUS_COLUMNS = ("path", "status", "n_words", "n_bad", "n_skipped")

_PAGE_SCHEMA = StructType(
    [
        StructField("page_id", StringType()),
        *(StructField(edge, DoubleType()) for edge in BOX_EDGES),
    ]
)
_WORDS_FIELD = StructField(
    "words", ArrayType(StructType([WORDS[name] for name in WORD_FIELDS]))
)
_SUMMARY_FIELDS = (
    StructField("pages", ArrayType(_PAGE_SCHEMA)),
    *(StructField(name, LongType()) for name in ("n_skipped", "n_words", "n_bad")),
)

# A bounding box is null in all four edges or in none, so checking the first edge is enough.
_REQUIRED_FIELDS = (*ELEMENT_IDS, *(f"{level}_x0" for level in HOCR_LEVELS))

_STATUS_EXPR = "CASE WHEN n_words = 0 THEN 'no_words' WHEN n_bad > 0 THEN 'malformed' ELSE 'ok' END"

_DOCUMENTS_PER_OUTLINE = 256


def _outline(documents: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    builder = HocrBatchBuilder()
    for document in documents:
        builder.add(document.as_py() or "")
    columns = builder.columns()
    words = columns["words"].flatten()
    document_indices = pc.list_parent_indices(columns["words"]).to_numpy()
    is_incomplete = np.logical_or.reduce(
        [words.field(name).is_null().to_numpy(False) for name in _REQUIRED_FIELDS]
    )
    n_words, n_bad = (
        np.bincount(indices, minlength=len(documents))
        for indices in (document_indices, document_indices[is_incomplete])
    )
    return columns | {"n_words": n_words, "n_bad": n_bad}


def parse_documents(df: DataFrame, with_words: bool = True) -> DataFrame:
    """Replace the ``hocr`` column with its parsed contents. All other columns pass through.

    ``words`` lists every word nested in a line and an area, in document order; disable ``with_words`` if the counts
    are enough. ``pages`` lists every page. ``n_bad`` counts words missing an id or a bounding box, and ``n_skipped``
    those outside such a line. ``status`` is ``no_words``, ``malformed`` if any word is incomplete, or else ``ok``.
    """
    limit_batch_size(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != "hocr"]
    schema = StructType(
        [*passthrough_fields, *([_WORDS_FIELD] if with_words else []), *_SUMMARY_FIELDS]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_OUTLINE):
                chunk = batch.slice(start, _DOCUMENTS_PER_OUTLINE)
                columns = {
                    field.name: chunk[field.name] for field in passthrough_fields
                } | _outline(chunk["hocr"])
                yield pa.RecordBatch.from_pydict(
                    {name: columns[name] for name in schema.names}
                )

    return df.mapInArrow(parse_batches, schema).withColumn(
        "status", F.expr(_STATUS_EXPR)
    )


def parse_documents_in_jvm(df: DataFrame) -> DataFrame:
    """Parse like ``parse_documents`` using only SQL functions. Slower, but executors do not need Python."""
    parsed = df.select("*", F.inline(F.array(parse_hocr_document(F.col("hocr"))))).drop(
        "hocr"
    )
    is_incomplete = " OR ".join(f"word.{name} IS NULL" for name in _REQUIRED_FIELDS)
    count_exprs = (
        "bigint(size(words)) AS n_words",
        f"bigint(size(filter(words, word -> {is_incomplete}))) AS n_bad",
    )
    return parsed.selectExpr("*", *count_exprs).withColumn(
        "status", F.expr(_STATUS_EXPR)
    )


def parse_files(
    hocr_files: DataFrame, *kept: str, with_words: bool = True
) -> DataFrame:
    """Apply ``parse_documents`` to a table or stream of files, keeping ``path`` and the ``kept`` columns."""
    files = (
        repartition_per_core(hocr_files, "path")
        if hocr_files.isStreaming
        else repartition_if_small(hocr_files, "path")
    )
    return parse_documents(files.selectExpr("path", *kept, "hocr"), with_words)


def explode_words(documents: DataFrame, *kept: str) -> DataFrame:
    """Return one row per parsed word: the ``kept`` columns, its 1-based ``position`` and its fields."""
    exploded = documents.selectExpr(*kept, "posexplode(words) AS (place, word)")
    return exploded.selectExpr(*kept, "place + 1 AS position", "word.*")


def find_incomplete_words(words: DataFrame) -> DataFrame:
    """Return the words that are missing any of their three ids or bounding boxes."""
    return words.filter(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS))


def page_sizes(documents: DataFrame) -> DataFrame:
    """Return one row per parsed page, with the width and height of its bounding box."""
    return documents.selectExpr(
        "path", "posexplode(pages) AS (place, page)"
    ).selectExpr(
        "path",
        "place + 1 AS page_no",
        "page.page_id",
        "page.x1 - page.x0 AS width",
        "page.y1 - page.y0 AS height",
    )


def daily_ingestion_report(documents: DataFrame) -> DataFrame:
    """Count parsed files by status, and the words in ``ok`` files, per UTC day of ``modified``."""
    # Use whole days since the epoch so the result does not depend on the session time zone.
    day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(modified) / 86400))) AS day"
    )
    return documents.groupBy(day).agg(
        F.expr("count(*) AS n_files"),
        *(
            F.expr(f"count_if(status = '{status}') AS n_{status}")
            for status in ("ok", "malformed", "no_words")
        ),
        F.expr("sum(if(status = 'ok', n_words, 0)) AS n_words"),
    )
