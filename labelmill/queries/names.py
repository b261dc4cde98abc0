"""Queries that reconcile collector names against the name catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import collectors, matching, minhash
from labelmill.operators.clusters import cluster_spellings
from labelmill.plans.collectors import fill_in_collectors, find_collectors, match_names
from labelmill.queries.inputs import create_working_copy
from labelmill.sources.stores import Folder


def match_collectors(
    spark: SparkSession, folder: str, cutoff: int = matching.DEFAULT_CUTOFF
) -> DataFrame:
    """Run the name matching job: clean each OCR string and match it to the most similar catalogue collector."""
    source = Folder(spark, folder)
    return match_names(source, source, cutoff)


def match_by_edit_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best matches by edit distance, which suits OCR character substitutions."""
    source = Folder(spark, folder)
    return match_names(source, source, scorer="edit").drop("clean_text")


def match_by_common_subsequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best matches by longest common subsequence, which tolerates deletions and insertions."""
    source = Folder(spark, folder)
    return match_names(source, source, scorer="subsequence").drop("clean_text")


def match_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three catalogue names for each distinct OCR string, for curators to choose from."""
    name_queries, name_catalogue = Folder(spark, folder).read_all(
        "name_queries", "name_catalogue"
    )
    return matching.NameMatcher(name_catalogue).shortlist(name_queries)


def approx_collector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each distinct OCR string using MinHash, which misses a few matches but scales to very large catalogues."""
    return minhash.approximate_matches(
        *Folder(spark, folder).read_all("name_queries", "name_catalogue")
    )


def unique_collectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue names that identify exactly one entry."""
    return matching.filter_unique_names(Folder(spark, folder).read("name_catalogue"))


def match_cutoff_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate name matches against transcribed collectors at several score cutoffs, to help choose a safe one."""
    records = Folder(spark, folder).read("occurrences")
    return collectors.cutoff_report(
        match_collectors(spark, folder, min(collectors.CUTOFFS)), records
    )


def fill_missing_collectors(
    spark: SparkSession, folder: str, cutoff: int = matching.DEFAULT_CUTOFF
) -> DataFrame:
    """Backfill missing collectors from the name matches, keeping each match score for later review."""
    source = Folder(spark, folder)
    name_queries, name_catalogue = source.read_all("name_queries", "name_catalogue")
    filled_records = fill_in_collectors(
        create_working_copy(source, "occurrences"), name_queries, name_catalogue, cutoff
    )
    return filled_records.select(
        "occid", "catalognumber", "recordedby", "collector_id", "score"
    )


def collector_catalogue_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find transcribed collectors that can never be matched, as their catalogue entry is missing or duplicated."""
    return collectors.find_catalogue_gaps(
        *Folder(spark, folder).read_all("occurrences", "name_catalogue")
    )


def spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster OCR spellings transitively linked by single OCR errors, so each collector is reviewed only once."""
    return cluster_spellings(Folder(spark, folder).read("name_queries"))


def collector_guess_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the five stored collector predictions against the transcribed name."""
    return collectors.guess_accuracy(Folder(spark, folder).read("occurrences"))


def scans_to_collectors(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest new scans, classify their words, and match a collector to each record."""
    return find_collectors(Folder(spark, folder), Folder.scratch(spark, "collectors"))
