"""Jobs that build and maintain the catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelmill.operators import catalogue
from labelmill.operators.catalogue import CATALOGUE_TABLES, Catalogue
from labelmill.operators.relational import max_across_tables
from labelmill.schemas import WORDS
from labelmill.session import run_concurrently, create_local_df
from labelmill.sources.stores import Store
from labelmill.sources.table import Table


class IntegrityError(RuntimeError):
    """Raised when a job's post-write validation fails."""


def read_catalogue(
    store: Store, *extra_tables: str
) -> tuple[Catalogue, *tuple[DataFrame, ...]]:
    """Return the catalogue in ``store`` followed by any ``extra_tables``, all validated against their schemas."""
    records_df, images_df, raw_labels_df, *extra_dfs = store.read_all(
        *CATALOGUE_TABLES, *extra_tables
    )
    return Catalogue(records_df, images_df, raw_labels_df), *extra_dfs


def set_up(source: Store, target: Store) -> Catalogue:
    """Load the initial delivery into an empty target and create an empty word table."""
    source_records_df, source_images_df = source.read_all(
        "source_records", "source_images"
    )
    target.require_absent(*CATALOGUE_TABLES, "ocr_words")
    images_df = catalogue.build_delivered_images(source_images_df)
    *catalogue_dfs, _ = target.create_all(
        occurrences=catalogue.conform_delivered_records(source_records_df),
        images=images_df,
        rawlabels=catalogue.build_blank_raw_labels(images_df),
        ocr_words=create_local_df(target.spark, [], WORDS.toDDL()),
    )
    return Catalogue(*catalogue_dfs)


def register_records(
    source_records_df: DataFrame, records: Table, delivery: str
) -> DataFrame:
    """Append a delivery's records and return them. Idempotent for a given delivery name."""
    records.recover()
    if not records.has(delivery):
        records.append(catalogue.conform_delivered_records(source_records_df), delivery)
    return records.appended_by(delivery)


def register_scans(
    source_images_df: DataFrame, images: Table, raw_labels: Table, delivery: str
) -> DataFrame:
    """Append a delivery's scans with the next available ids, add their blank raw labels, and return the two joined.

    If the job is interrupted between the two writes, rerunning it with the same delivery name completes the load.
    """
    images.recover()
    raw_labels.recover()
    if not images.has(delivery):
        max_id = max_across_tables("imgid", images.read(), raw_labels.read()) or 0
        images.append(
            catalogue.build_delivered_images(source_images_df, max_id + 1), delivery
        )
    new_images_df = images.appended_by(delivery)
    if not raw_labels.has(delivery):
        raw_labels.append(catalogue.build_blank_raw_labels(new_images_df), delivery)
    run_concurrently(
        images.spark,
        lambda: _require_unique_ids(images),
        lambda: _require_unique_ids(raw_labels),
    )
    registered_df = new_images_df.join(raw_labels.appended_by(delivery), "imgid")
    return registered_df.select("imgid", "occid", "originalurl", "url", "rawstr")


def _require_unique_ids(table: Table) -> None:
    if duplicate := table.read().groupBy("imgid").count().filter("count > 1").first():
        raise IntegrityError(
            f"imgid {duplicate.imgid} occurs {duplicate['count']} times in {table.path}"
        )


def hand_over(source: Store, target: Store) -> DataFrame:
    """Copy the word and candidate tables to another store, validate their row counts, and return the copied words."""
    source_catalogue, words_df = read_catalogue(source, "ocr_words")
    source_dfs = {
        "ocr_words": words_df,
        "candidate_records": source_catalogue.candidates(),
    }
    target_dfs = dict(zip(source_dfs, target.create_all(**source_dfs)))

    def validate_row_count(name: str) -> None:
        source_count, target_count = run_concurrently(
            source.spark, source_dfs[name].count, target_dfs[name].count
        )
        if source_count != target_count:
            raise IntegrityError(
                f"{name} has {source_count} rows, but its copy has {target_count}"
            )

    run_concurrently(
        source.spark,
        *(lambda name=name: validate_row_count(name) for name in source_dfs),
    )
    return target_dfs["ocr_words"]
