"""Incrementally loads a delivery and new scans into a collection's four tables, updating them in place."""

from __future__ import annotations

import logging

from labelmill.operators import images
from labelmill.operators.catalogue import (
    CATALOGUE_TABLES,
    Catalogue,
    get_delivered_urls,
)
from labelmill.plans.catalogue import register_records, register_scans
from labelmill.plans.ingest import store_page_sizes, store_pending_scans
from labelmill.session import scratch_table
from labelmill.sources.stores import Store

log = logging.getLogger(__name__)

COLLECTION_TABLES = (*CATALOGUE_TABLES, "ocr_words")
STAGES = ("records", "scans", "addresses", "words", "page_sizes")


class CollectionUpdate:
    """An incremental update of the ``COLLECTION_TABLES`` in ``target``, which is a warehouse or a folder.

    ``delivery`` contains ``source_records`` and ``source_images``; ``scans`` contains the hOCR and image files.
    Each stage builds on the previous ones, and its changes are visible to readers as soon as it completes.
    Existing ids never change, and new ids continue from the current maximum. Rerunning with the same ``run`` name
    resumes an interrupted update and is otherwise a no-op. Unreadable images are recorded in ``unreadable_images``.
    If the word table has a keyed layout, only the affected partitions and the files added since the last job are read.
    """

    def __init__(self, delivery: Store, scans: Store, target: Store, run: str):
        self.target, self.name = target, run
        # Opening the tables validates their schemas and checks that they are writable before anything is written.
        self._source_records, self._source_images = delivery.read_all(
            "source_records", "source_images"
        )
        self._hocr_files, self._image_files = scans.read_all(
            "hocr_files", "image_files"
        )
        self._records, self._images, self._raw_labels, self._words = target.changeable(
            *COLLECTION_TABLES
        )

    def run(self, until: str = STAGES[-1]) -> None:
        """Run the stages in order, up to and including ``until``."""
        stage_handlers = {
            "records": self._append_records,
            "scans": self._append_scans,
            "addresses": self._update_addresses,
            "words": self._append_words,
            "page_sizes": self._update_page_sizes,
        }
        for stage in STAGES[: STAGES.index(until) + 1]:
            stage_handlers[stage](f"{self.name}-{stage}")
            log.info("stage %s is done", stage)

    def _append_records(self, tag: str) -> None:
        register_records(self._source_records, self._records, tag)

    def _append_scans(self, tag: str) -> None:
        register_scans(self._source_images, self._images, self._raw_labels, tag)

    def _update_addresses(self, tag: str) -> None:
        if not self._images.has(tag):
            self._images.update(
                "occid",
                scratch_table(get_delivered_urls(self._source_images), "addresses"),
                tag,
            )

    def _append_words(self, tag: str) -> None:
        if not self._words.has(tag):
            catalogue = Catalogue(
                self._records.read(), self._images.read(), self._raw_labels.read()
            )
            store_pending_scans(
                self._words, catalogue.scan_choices(), self._hocr_files, tag
            )

    def _update_page_sizes(self, tag: str) -> None:
        if self._words.has(tag):
            return
        image_sizes_df = scratch_table(
            images.measure_images(self._image_files), "measured"
        )
        unreadable_df = images.unreadable_paths(image_sizes_df)
        if self.target.exists("unreadable_images"):
            self.target.table("unreadable_images").replace(
                "path", unreadable_df, deleting=image_sizes_df
            )
        else:
            self.target.create("unreadable_images", unreadable_df)
        store_page_sizes(self._words, images.readable_sizes(image_sizes_df), tag)
