"""Queries that build, split and summarise the classifier's input features."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import audits, extent, features, label_reports, statistics
from labelmill.operators.collectors import fill_collectors
from labelmill.operators.matching import NameMatcher
from labelmill.operators.relational import find_changed_keys
from labelmill.plans.catalogue import read_catalogue
from labelmill.plans.colocated import ColocatedRecords
from labelmill.plans.derived import build_derived
from labelmill.plans.digitise import Digitisation
from labelmill.plans.refresh import refresh_features
from labelmill.queries.inputs import read_catalogue_and_words, materialize
from labelmill.schemas import LABEL_FIELDS, SCALED_COLUMNS
from labelmill.session import checkpoint, run_concurrently
from labelmill.sources.layouts import Partitioned
from labelmill.sources.stores import Folder, Warehouse

log = logging.getLogger(__name__)


def digitise_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """Run the digitisation job: ingest pending scans, add page sizes, label all words, and return the features."""
    return (
        Digitisation(Folder(spark, folder), Folder.scratch(spark, "digitise"))
        .run()
        .traced_features()
    )


def text_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounding box of each record's text at area, line and word level."""
    return materialize(
        "text_extent",
        extent.compute_text_extents(Folder(spark, folder).read("ocr_words")),
    )


def margin_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report per scan why words are excluded from the extent, to detect missing page sizes and bad cropping."""
    return extent.extent_exclusion_report(Folder(spark, folder).read("ocr_words"))


def scaled_word_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled word with its area, line and word corners scaled to its record's extent."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return materialize("word_features", features.word_features(words, catalogue))


def colocated_word_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``scaled_word_features`` from bucketed copies of the tables, so that only hot keys need a shuffle."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return ColocatedRecords.create(
        Warehouse.scratch(spark, "buckets"), words, catalogue.candidates()
    ).features()


def refresh_changed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write extents and features, ingest new scans and page sizes, and recompute only the affected records."""
    source = Folder(spark, folder)
    output = Folder.scratch(spark, "refresh")
    catalogue, words, *files = read_catalogue(
        source, "ocr_words", "hocr_files", "image_files"
    )
    layout = Partitioned.to_fit(words, "occid")

    def write_derived_tables() -> None:
        extents = output.create(
            "text_extent", extent.compute_text_extents(words), layout
        )
        output.create(
            "word_features",
            features.word_features(words, catalogue, extents=extents),
            layout,
        )

    run_concurrently(
        spark,
        write_derived_tables,
        lambda: output.copy_from(source, "ocr_words", layout),
    )
    return refresh_features(output, catalogue, *files, run="refresh")


def relabel_changed_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all derived tables, ingest matched collectors, new scans and page sizes, and recompute the affected records.

    Returns the before and after label counts per record and label, and whether the record was corrected or gained
    words. Rerunning with the same ``output`` resumes an interrupted run.
    """
    source = Folder(spark, folder)
    tables = Folder(spark, output) if output else Folder.scratch(spark, "relabel")
    catalogue, words, name_queries, name_catalogue, *files = read_catalogue(
        source,
        "ocr_words",
        "name_queries",
        "name_catalogue",
        "hocr_files",
        "image_files",
    )
    tables.pin_parameters("relabel", source=source.root)
    layout = Partitioned.to_fit(words, "occid")

    def write_derived_tables() -> DataFrame:
        candidates = tables.create_once(
            "candidate_records", catalogue.candidates, layout
        )
        build_derived(tables, words, candidates, layout=layout)
        return tables.create_once(
            "earlier_label_counts",
            lambda: audits.label_counts(tables.read("word_labels")),
        )

    def backfill_collectors() -> DataFrame:
        return fill_collectors(
            catalogue.records, NameMatcher(name_catalogue).match(name_queries)
        ).select(catalogue.records.columns)

    counts_before, corrected_records, _ = run_concurrently(
        spark,
        write_derived_tables,
        lambda: tables.create_once("occurrences", backfill_collectors),
        lambda: tables.copy_from(source, "ocr_words", layout),
    )
    affected = refresh_features(
        tables, replace(catalogue, records=corrected_records), *files, run="corrections"
    )
    collector_snapshots = (
        records.select("occid", "recordedby")
        for records in (catalogue.records, corrected_records)
    )
    return audits.label_changes(
        counts_before,
        *tables.read_all("word_labels", "word_features"),
        is_corrected=find_changed_keys(*collector_snapshots, "occid"),
        has_new_words=affected.filter("reason = 'new_words'"),
    )


def classifier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled words usable for training and testing: those whose scaled corners lie in the unit range."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return features.filter_usable_rows(features.word_features(words, catalogue))


def labelling_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per record, the stored words remaining after each stage of the feature pipeline."""
    catalogue, words = read_catalogue_and_words(spark, folder)
    return label_reports.funnel(
        words,
        catalogue.candidate_values(LABEL_FIELDS),
        extent.compute_text_extents(words),
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three nested feature sets of every usable word, as arrays suitable for any estimator."""
    return features.build_feature_arrays(classifier_rows(spark, folder))


def train_test_split(
    spark: SparkSession,
    folder: str,
    share: float = features.TRAIN_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random train/test split of the usable words, and log its sizes."""
    df = classifier_rows(spark, folder).select("id", "label", "occid")
    split_df = checkpoint(features.assign_train_test_split(df, share, seed))
    log.info(
        "split %d rows into %d for training and %d for testing",
        *split_df.agg(*features.split_size_aggregates()).first(),
    )
    return split_df


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and test set sizes per label, to spot classes with too few samples."""
    return (
        features.assign_train_test_split(classifier_rows(spark, folder))
        .groupBy("label")
        .agg(*features.split_size_aggregates())
    )


def independent_test_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a test sample as large as the training sample and independent of it, for faster scoring."""
    df = classifier_rows(spark, folder).select("id", "label")
    return features.assign_train_test_split(df, test_share=features.TRAIN_FRACTION)


def cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the usable words to four contiguous, unshuffled cross-validation folds of nearly equal size."""
    return features.assign_contiguous_folds(
        classifier_rows(spark, folder).select("id", "label")
    )


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics (count, mean, dispersion and quartiles) of the training features per label."""
    df = checkpoint(
        classifier_rows(spark, folder).select("label", *features.NUMERIC_COLUMNS)
    )
    return statistics.describe(df, "label", features.NUMERIC_COLUMNS)


def approx_feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each position feature per label in a single pass."""
    return statistics.estimate_quartiles(
        classifier_rows(spark, folder), "label", SCALED_COLUMNS
    )


def label_position_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each field's position on the specimen label, binned into a 10 x 10 grid."""
    return features.position_grid(classifier_rows(spark, folder))
