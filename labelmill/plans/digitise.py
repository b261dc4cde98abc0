"""The digitisation job: ingests pending scans and builds the classifier's input features."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from labelmill.operators.catalogue import select_scan_per_record
from labelmill.operators.extent import compute_text_extents
from labelmill.operators.features import features_from_labels
from labelmill.operators.ingest import last_ids
from labelmill.operators.labels import Fields, field_matches, labels_from_matches
from labelmill.operators.partitioning import spread_in_runs
from labelmill.operators.relational import update_from
from labelmill.plans.catalogue import read_catalogue
from labelmill.plans.ingest import store_pending_scans
from labelmill.plans.inspect_files import measure_scans
from labelmill.schemas import CORNER_COLUMNS, LABEL_FIELDS, SCALED_COLUMNS
from labelmill.session import scratch_table, run_concurrently
from labelmill.sources.layouts import FLAT, Layout
from labelmill.sources.stores import Folder, Store

log = logging.getLogger(__name__)

STAGES = ("candidates", "page_sizes", "words", "matches", "labels", "features")


class Digitisation:
    """Ingests the pending scans of ``source`` into a copy of its word table, then labels and scales all words.

    Each stage writes its result to ``output`` atomically and skips results that already exist, so an interrupted
    run can be resumed by rerunning it with the same ``fields``. ``source`` is never modified.
    Use ``refresh_features`` to process later scans and corrected records incrementally.

    Words are matched against ``fields``. If the catalogue contains only delivered columns, the default label
    fields are empty, so pass ``FIELD_VERSIONS`` instead. Tables that will be refreshed should use a
    ``layout`` keyed by ``occid``.
    """

    def __init__(
        self,
        source: Store,
        output: Folder,
        fields: Fields = LABEL_FIELDS,
        layout: Layout = FLAT,
    ):
        self.output = output
        self.fields = fields
        self._store = partial(output.create_once, layout=layout)
        self.words = output.table("ocr_words")
        # Reading the inputs validates their schemas before anything is written.
        self._catalogue, self._hocr_files, self._image_files, self._stored_words = (
            read_catalogue(source, "hocr_files", "image_files", "ocr_words")
        )
        output.pin_parameters("labelling", fields=fields)

    def run(self, until: str = STAGES[-1]) -> Digitisation:
        """Run the stages in order, up to and including ``until``."""
        steps = {
            "candidates": self._store_candidates,
            "page_sizes": self._store_page_sizes,
            "words": self._store_words,
            "matches": self._store_matches,
            "labels": self._store_labels,
            "features": self._store_features,
        }
        for stage in STAGES[: STAGES.index(until) + 1]:
            steps[stage]()
            log.info("stage %s is done", stage)
        return self

    def flagged_words(self, *columns: str) -> DataFrame:
        """Return the word table's ``columns``, which must include ``id``, with ``is_new`` flagging rows this job added."""
        first_new_id = self.words.appended_by("ingest").selectExpr("min(id)").first()[0]
        is_new_expr = "false" if first_new_id is None else f"id >= {first_new_id}"
        return self.words.read(*columns).selectExpr("*", f"{is_new_expr} AS is_new")

    def traced_features(self) -> DataFrame:
        """Return the word features, identifying each word by its scan and ``word_id`` instead of its row id."""
        word_keys = self.flagged_words("id", "filename", "word_id")
        joined = self.output.read("word_features").join(word_keys, "id")
        return joined.selectExpr(
            "occid", "filename", "word_id", "text", "is_new", "label", *SCALED_COLUMNS
        )

    def _store_candidates(self) -> None:
        """Write the candidate records and concurrently measure the images, which depends only on the inputs."""
        run_concurrently(
            self.output.spark,
            lambda: self._store("candidate_records", self._catalogue.candidates),
            self._page_sizes,
        )

    def _page_sizes(self) -> DataFrame:
        return measure_scans(self._image_files, self.output)

    def _store_page_sizes(self) -> None:
        """Merge page sizes into the existing words while copying them, so that no word is written twice."""

        def apply_page_sizes() -> DataFrame:
            existing_words = spread_in_runs(self._stored_words)
            return update_from(existing_words, self._page_sizes(), "filename").drop(
                "matched", "changed"
            )

        self._store("ocr_words", apply_page_sizes)

    def _store_words(self) -> None:
        if not self.words.has("ingest"):
            candidates = self.output.read("candidate_records")
            selected_scans = select_scan_per_record(candidates, candidates)
            # Get the keys, file names and maximum id in a single pass. A full summary would read more columns.
            known_scans = scratch_table(last_ids(self.words.read()), "last_ids")
            store_pending_scans(
                self.words,
                selected_scans,
                self._hocr_files,
                "ingest",
                self._page_sizes(),
                known_scans,
            )

    def _store_matches(self) -> None:
        """Write the field matches and, concurrently, the text extents, which depend only on the words."""
        words = self.words.read("id", "occid", "text")
        candidates = self.output.read("candidate_records")
        find_matches = partial(field_matches, words, candidates, self.fields)
        run_concurrently(
            self.output.spark,
            lambda: self._store("word_field_matches", find_matches),
            lambda: self._store(
                "text_extent", lambda: compute_text_extents(self.words.read())
            ),
        )

    def _store_labels(self) -> None:
        matches = self.output.read("word_field_matches")
        self._store("word_labels", lambda: labels_from_matches(matches, self.fields))

    def _store_features(self) -> None:
        words = self.words.read("id", "occid", "text", *CORNER_COLUMNS)
        labels, extents = self.output.read_all("word_labels", "text_extent")
        self._store(
            "word_features", lambda: features_from_labels(labels, words, extents)
        )
