"""Command-line interface: ``python -m labelmill <job> ...``. Each job's ``--help`` lists its arguments."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelmill.commands import build_job_parser, run_job
from labelmill.functions.similarity import SCORERS
from labelmill.learning.evaluation import counts_by_label
from labelmill.learning.saved import load_results
from labelmill.learning.tuning import FULL_GRID, QUICK_GRID
from labelmill.operators.features import NUM_FOLDS, TRAIN_FRACTION, filter_usable_rows
from labelmill.operators.ingest import pending_queue
from labelmill.operators.matching import DEFAULT_CUTOFF
from labelmill.operators.versions import fill_from_versions
from labelmill.plans.acquire import fetch_and_ocr_scans
from labelmill.plans.catalogue import (
    hand_over,
    read_catalogue,
    register_records,
    register_scans,
    set_up,
)
from labelmill.plans.collection import COLLECTION_TABLES, CollectionUpdate
from labelmill.plans.collectors import find_collectors, match_names
from labelmill.plans.colocated import ColocatedRecords
from labelmill.plans.corrections import merge_records, replace_rescans
from labelmill.plans.digitise import STAGES, Digitisation
from labelmill.plans.ingest import retry_failed, store_in_batches
from labelmill.plans.publish import publish_classifier
from labelmill.plans.refresh import refresh_features
from labelmill.plans.train import train_and_save
from labelmill.queries import catalogue, features, labels, models, names, scans, streams
from labelmill.schemas import FIELD_VERSIONS, LABEL_FIELDS, VERSION_SUFFIXES
from labelmill.sources.layouts import MIN_PARTS, Partitioned
from labelmill.sources.live_folder import watch_hocr_folder
from labelmill.sources.stores import Folder, Warehouse, open_store
from labelmill.sources.summaries import summarize_scans
from labelmill.streaming.digitise import ScanWatch
from labelmill.streaming.jobs import classify_files, store_words
from labelmill.streaming.ledger import keep_scan_ledger

_FIELDS = {"typed": LABEL_FIELDS, "versions": FIELD_VERSIONS}
_GRIDS = {"full": FULL_GRID, "quick": QUICK_GRID}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``labelmill.queries``, keyed by name."""
    return {
        name: function
        for module in (catalogue, scans, labels, features, models, names, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _set_up(spark: SparkSession, source: str, target: str) -> None:
    """Load the initial delivery into a new catalogue."""
    set_up(open_store(spark, source), open_store(spark, target))


def _deliver(spark: SparkSession, source: str, folder: str, run: str) -> None:
    """Add the records and scans of an incremental delivery to a catalogue folder."""
    records, images = open_store(spark, source).read_all(
        "source_records", "source_images"
    )
    store = Folder(spark, folder)
    register_records(records, store.table("occurrences"), run)
    register_scans(images, store.table("images"), store.table("rawlabels"), run)


def _merge_delivery(
    spark: SparkSession, source: str, tables: str, output: str, run: str
) -> None:
    """Upsert a delivery's records into the catalogue by key, quarantining those with a missing key or a conflict."""
    (records,), reports = open_store(spark, tables).changeable("occurrences"), Folder(
        spark, output
    ).subfolder(run)
    merged = merge_records(
        open_store(spark, source).read("source_records"), records, reports, run
    )
    merged.groupBy("action").count().show()


def _replace_rescans(
    spark: SparkSession, scans: str, tables: str, output: str, run: str
) -> None:
    """Replace the stored OCR words of reprocessed scans."""
    (words,), reports = open_store(spark, tables).changeable("ocr_words"), Folder(
        spark, output
    ).subfolder(run)
    replace_rescans(
        words, *Folder(spark, scans).read_all("hocr_files", "image_files"), reports, run
    )
    reports.read("unused_files").groupBy("reason").count().show()


def _partition(
    spark: SparkSession,
    source: str,
    target: str,
    table: str,
    key: str,
    parts: int | None,
) -> None:
    """Copy a table into equal range partitions on a key, so that merges read and rewrite only affected partitions."""
    df = open_store(spark, source).read(table)
    open_store(spark, target).create(table, df, Partitioned.to_fit(df, key, parts))


def _colocate(
    spark: SparkSession, source: str, database: str, parts: int | None
) -> None:
    """Copy words and candidates into co-bucketed tables, so that computing labels and extents needs no shuffle."""
    catalogue_data, words = read_catalogue(open_store(spark, source), "ocr_words")
    ColocatedRecords.create(
        Warehouse(spark, database), words, catalogue_data.candidates(), parts
    )


def _label_colocated(
    spark: SparkSession, database: str, target: str, fields: str
) -> None:
    """Write labels, text extents and classifier features from the tables created by the colocate job."""
    records = ColocatedRecords(Warehouse(spark, database))
    match_fields = _FIELDS[fields]
    open_store(spark, target).create_all(
        word_labels=records.labels(match_fields),
        text_extent=records.extents(),
        word_features=records.features(match_fields),
    )


def _recover(spark: SparkSession, tables: str, table: str) -> None:
    """Finish the incomplete commit that an interrupted job left in a table. No other job may be writing to it."""
    open_store(spark, tables).table(table).recover()


def _fill_fields(spark: SparkSession, tables: str, order: list[str]) -> None:
    """Backfill the blank typed fields of all records in place from their stored versions."""
    (records,) = open_store(spark, tables).changeable("occurrences")
    filled = records.rewrite(fill_from_versions(records.read(), order))
    filled.selectExpr(
        "count(*) AS n_rows",
        "sum(n_filled) AS n_filled",
        "sum(n_disputed) AS n_disputed",
    ).show()


def _update_warehouse(
    spark: SparkSession,
    source: str,
    scans: str,
    database: str,
    run: str,
    table_names: list[str],
) -> None:
    """Load a delivery, the words of new scans and page sizes into named tables in the Spark catalog."""
    warehouse = Warehouse(spark, database, dict(zip(COLLECTION_TABLES, table_names)))
    CollectionUpdate(
        open_store(spark, source), Folder(spark, scans), warehouse, run
    ).run()


def _fetch(spark: SparkSession, folder: str) -> None:
    """Download pending scans into their catalogue folder and run OCR on them."""
    catalogue_data, words = read_catalogue(Folder(spark, folder), "ocr_words")
    fetch_and_ocr_scans(
        pending_queue(catalogue_data.scan_choices(), words), folder
    ).groupBy("outcome").count().show()


def _ingest(spark: SparkSession, folder: str, run: str, batches: int) -> None:
    """Ingest the words of a catalogue folder's pending scans in place, in resumable batches."""
    store = Folder(spark, folder)
    catalogue_data, hocr_files = read_catalogue(store, "hocr_files")
    progress_store = store.subfolder(f"ingest-{run}")
    store_in_batches(
        store.table("ocr_words"),
        catalogue_data.scan_choices(),
        hocr_files,
        progress_store,
        batches,
    )


def _retry(spark: SparkSession, folder: str) -> None:
    """Retry ingestion of the failed records in a catalogue folder."""
    store = Folder(spark, folder)
    catalogue_data, hocr_files = read_catalogue(store, "hocr_files")
    retry_failed(
        store.table("ocr_words"), catalogue_data.scan_choices(), hocr_files
    ).groupBy("outcome").count().show()


def _digitise(
    spark: SparkSession,
    source: str,
    output: str,
    until: str,
    fields: str,
    parts: int | None,
) -> None:
    """Ingest pending scans, label all words and write the classifier features."""
    store = open_store(spark, source)
    layout = Partitioned.to_fit(store.read("ocr_words"), "occid", parts)
    Digitisation(store, Folder(spark, output), _FIELDS[fields], layout).run(until)


def _refresh(
    spark: SparkSession, source: str, output: str, run: str, fields: str
) -> None:
    """Incrementally refresh the digitise output, recomputing only records affected by new scans or corrections."""
    inputs = read_catalogue(open_store(spark, source), "hocr_files", "image_files")
    refresh_features(Folder(spark, output), *inputs, run, _FIELDS[fields]).groupBy(
        "reason"
    ).count().show()


def _train(
    spark: SparkSession,
    source: str,
    output: str,
    share: float,
    folds: int,
    grid: str,
    seed: int,
    without: list[str],
) -> None:
    """Tune and save a classifier on the output of the digitise job."""
    features_df = filter_usable_rows(
        open_store(spark, source).read("word_features"), without
    )
    results = train_and_save(
        features_df, Folder(spark, output), share, folds, _GRIDS[grid], seed
    )
    results.tables.read("feature_set_report").show()
    counts_by_label(results.predictions()).orderBy("label").show(truncate=False)


def _publish(spark: SparkSession, model: str, published: str) -> None:
    """Refit the best model from the train job with hinge loss, and save it as a Spark ML pipeline."""
    results = load_results(Folder(spark, model))
    publish_classifier(results.predictions(), results.model.settings, published)


def _match(
    spark: SparkSession, source: str, names: str, target: str, cutoff: int, scorer: str
) -> None:
    """Fuzzy-match OCR strings against the collector catalogue, and write collector_matches."""
    matches = match_names(
        open_store(spark, source), open_store(spark, names), cutoff, scorer
    )
    open_store(spark, target).create("collector_matches", matches)


def _collectors(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: int,
    saved_model: str,
    fields: str,
) -> None:
    """Run the end-to-end pipeline that matches each pending scan to a collector."""
    model = load_results(Folder(spark, saved_model)).model if saved_model else None
    find_collectors(
        open_store(spark, source), Folder(spark, output), cutoff, model, _FIELDS[fields]
    )


def _watch(
    spark: SparkSession, files: str, model: str, output: str, every: float | None
) -> None:
    """Classify the words of hOCR files as they arrive, and append them to word_predictions."""
    classifier = load_results(Folder(spark, model)).model
    store = Folder(spark, output)
    hocr_stream = watch_hocr_folder(files, store, every)
    predictions = store.table("word_predictions")
    classify_files(
        hocr_stream, classifier, predictions, f"{output}/progress", every
    ).awaitTermination()


def _watch_ingest(
    spark: SparkSession, files: str, folder: str, run: str, every: float | None
) -> None:
    """Ingest the words of a catalogue folder's pending scans in place, as their hOCR files arrive."""
    store = Folder(spark, folder)
    (words,), (catalogue_data,) = store.changeable("ocr_words"), read_catalogue(store)
    run_store = store.subfolder(f"watch-{run}")
    queue = run_store.create_once(
        "queue",
        lambda: pending_queue(catalogue_data.scan_choices(), summarize_scans(words)),
    )
    store_words(
        watch_hocr_folder(files, run_store, every),
        queue,
        words,
        f"{run_store.root}/progress",
        every,
    ).awaitTermination()


def _watch_scans(
    spark: SparkSession,
    source: str,
    scans: str,
    output: str,
    every: float | None,
    fields: str,
) -> None:
    """Update words, labels and classifier features as hOCR files and images arrive, in either order."""
    watcher = ScanWatch(
        open_store(spark, source),
        Folder(spark, scans),
        Folder(spark, output),
        _FIELDS[fields],
    )
    watcher.run(every).awaitTermination()


def _track_scans(
    spark: SparkSession, scans: str, output: str, every: float | None, parts: int | None
) -> None:
    """Maintain the scan_ledger table, which pairs images with their hOCR files and tracks what each scan is missing."""
    keep_scan_ledger(
        Folder(spark, scans), Folder(spark, output), every, parts or MIN_PARTS
    ).awaitTermination()
    Folder(spark, output).read("scan_ledger").groupBy("state").count().show()


def _copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy the word and candidate tables to another store."""
    hand_over(open_store(spark, source), open_store(spark, target))


def _query(spark: SparkSession, query: str, folder: str, into: str | None) -> None:
    """Run a built-in query on a folder of tables, and show or store its result."""
    result = get_builtin_queries()[query](spark, folder)
    if into:
        open_store(spark, into).create(query, result)
    else:
        result.show(truncate=40)


_JOBS = (
    *(
        _set_up,
        _deliver,
        _fill_fields,
        _update_warehouse,
        _fetch,
        _ingest,
        _watch_ingest,
        _retry,
    ),
    *(
        _digitise,
        _refresh,
        _watch_scans,
        _train,
        _match,
        _collectors,
        _watch,
        _copy,
        _query,
    ),
    *(
        _merge_delivery,
        _replace_rescans,
        _track_scans,
        _publish,
        _partition,
        _colocate,
        _label_colocated,
        _recover,
    ),
)

_STORE = "a folder, catalog:<database> or jdbc:<url>[#<schema>]"

# argparse specs for all jobs, keyed by parameter name. Entries with a default become options.
_ARGUMENTS = {
    "source": {"help": f"where the input tables are: {_STORE}"},
    "names": {"help": f"where name_catalogue is: {_STORE}"},
    "target": {"help": f"where to create the tables: {_STORE}"},
    "tables": {
        "help": "where the tables to change are: a folder or catalog:<database>"
    },
    "database": {"help": "a database in Spark's catalog"},
    "folder": {"help": "a folder of tables"},
    "scans": {
        "help": "the folder that holds hocr/ and images/, or the tables hocr_files and image_files"
    },
    "output": {"help": "the folder for the job's tables and progress"},
    "files": {"help": "the folder in which hOCR files arrive"},
    "model": {"help": "the output folder of train"},
    "published": {"help": "a new folder for the Spark ML pipeline"},
    "table": {"help": "the name of a table, such as ocr_words"},
    "run": {"help": "a name for this run; repeat it to finish a run that was stopped"},
    "query": {
        "choices": sorted(get_builtin_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "into": {"default": None, "help": f"where to store the result: {_STORE}"},
    "saved_model": {
        "default": None,
        "help": "the output folder of train; without it a model is trained",
    },
    "every": {
        "default": None,
        "type": float,
        "help": "look for new files after so many seconds, instead of ending",
    },
    "key": {
        "default": "occid",
        "help": "the text or integer column by which rows will be merged",
    },
    "parts": {
        "default": None,
        "type": int,
        "help": "how many partitions or buckets; by default one per 128 MB",
    },
    "until": {
        "default": STAGES[-1],
        "choices": STAGES,
        "help": "the last stage to run",
    },
    "fields": {
        "default": "typed",
        "choices": _FIELDS,
        "help": "label by the 15 label fields or by all versions",
    },
    "order": {
        "default": VERSION_SUFFIXES,
        "nargs": "+",
        "choices": VERSION_SUFFIXES,
        "help": "the versions, most trusted first",
    },
    "table_names": {
        "default": (),
        "nargs": 4,
        "metavar": COLLECTION_TABLES,
        "help": "other names of the tables",
    },
    "batches": {
        "default": 3,
        "type": int,
        "help": "how many batches to cut the queue into",
    },
    "share": {
        "default": TRAIN_FRACTION,
        "type": float,
        "help": "the share of rows to train on",
    },
    "folds": {
        "default": NUM_FOLDS,
        "type": int,
        "help": "the number of cross-validation folds",
    },
    "grid": {
        "default": "full",
        "choices": _GRIDS,
        "help": "360 or 9 combinations of C and gamma",
    },
    "seed": {"default": 0, "type": int, "help": "the seed of the split"},
    "without": {
        "default": [],
        "nargs": "*",
        "metavar": "LABEL",
        "help": "labels to leave out",
    },
    "cutoff": {
        "default": DEFAULT_CUTOFF,
        "type": int,
        "help": "the lowest score that counts as a match",
    },
    "scorer": {
        "default": SCORERS[0],
        "choices": SCORERS,
        "help": "the measure of similarity",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        build_job_parser(
            "labelmill",
            "Spark jobs for the labels of scanned specimens.",
            _JOBS,
            _ARGUMENTS,
        ),
        argv,
    )
