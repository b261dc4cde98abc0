"""The name matching job, and the end-to-end pipeline from new scans to collector names."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.learning.svm import KernelClassifier, train_classifier
from labelmill.operators.collectors import best_string_per_record, fill_collectors
from labelmill.operators.extent import words_within_extent
from labelmill.operators.features import assign_train_test_split, filter_usable_rows
from labelmill.operators.labels import Fields
from labelmill.operators.lines import LINE_KEY, LINE_WORD_COLUMNS, collector_strings
from labelmill.operators.matching import DEFAULT_CUTOFF, NameMatcher
from labelmill.plans.digitise import Digitisation
from labelmill.schemas import CORNER_COLUMNS, LABEL_FIELDS, SCALED_COLUMNS, STATUS_WORD
from labelmill.session import run_concurrently
from labelmill.sources.stores import Folder, Store
from labelmill.sources.table import Table


def match_names(
    query_store: Store,
    name_store: Store,
    cutoff: int = DEFAULT_CUTOFF,
    scorer: str = "ratio",
) -> DataFrame:
    """Fuzzy-match ``name_queries`` against ``name_catalogue``. Both tables may be in the same store."""
    matcher, queries = run_concurrently(
        query_store.spark,
        lambda: NameMatcher(name_store.read("name_catalogue"), scorer, cutoff),
        lambda: query_store.read("name_queries"),
    )
    return matcher.match(queries)


def fill_in_collectors(
    records: Table,
    name_queries: DataFrame,
    name_catalogue: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Backfill missing collectors with matched names; return all records, with the match score of each new name."""
    records.recover()
    matches = NameMatcher(name_catalogue, cutoff=cutoff).match(name_queries)
    return records.rewrite(fill_collectors(records.read(), matches))


def find_collectors(
    source: Store,
    output: Folder,
    cutoff: int = DEFAULT_CUTOFF,
    model: KernelClassifier | None = None,
    fields: Fields = LABEL_FIELDS,
) -> DataFrame:
    """Digitise the pending scans and identify the collector of each, classifying words by position only.

    If ``model`` is not given, one is trained on the words labelled from the catalogue. Like the digitisation
    job, this job can be resumed after an interruption, but only with the same parameters.
    """
    model_hash = (
        None
        if model is None
        else hashlib.sha256(model.weights.astype(float).tobytes()).hexdigest()
    )
    output.pin_parameters("collectors", cutoff=cutoff, model=model_hash)
    name_catalogue = source.read("name_catalogue")
    job, matcher = run_concurrently(
        source.spark,
        Digitisation(source, output, fields).run,
        lambda: NameMatcher(name_catalogue, cutoff=cutoff),
    )
    words = job.flagged_words(
        "id", *LINE_KEY, "word_id", "processed", "text", *CORNER_COLUMNS
    )
    new_words = words.filter(f"is_new AND processed = {STATUS_WORD}")

    def predict() -> DataFrame:
        classifier = model or train_classifier(
            assign_train_test_split(filter_usable_rows(output.read("word_features")))
        )
        scaled_words = words_within_extent(new_words, output.read("text_extent"))
        return classifier.classify(
            scaled_words.selectExpr(*LINE_WORD_COLUMNS, *SCALED_COLUMNS)
        )

    predictions = output.create_once("word_predictions", predict)
    queries = output.create_once(
        "name_queries", lambda: collector_strings(predictions, "prediction")
    )
    scans = new_words.groupBy("occid", "filename").agg(F.expr("count(*) AS n_words"))
    return output.create_once(
        "collectors",
        lambda: scans.join(
            best_string_per_record(matcher.match(queries)), "occid", "left"
        ),
    )
