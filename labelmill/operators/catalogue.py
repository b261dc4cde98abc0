"""Load deliveries into the catalogue of records and scans, and select candidate records for OCR."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import (
    conform_to_schema,
    add_row_numbers,
    update_from,
)
from labelmill.schemas import IMAGES, RAW_LABELS, RECORDS
from labelmill.session import scratch_table

CATALOGUE_TABLES = ("occurrences", "images", "rawlabels")

# Records with exactly this processing status are on hold and excluded from OCR.
ON_HOLD_STATUS = "unprocessed"

# Maps delivery column names to their catalogue names.
_DELIVERY_RENAMES = {"id_biodiversity_work": "occid", "specimen_id_wk": "catalognumber"}
_DELIVERED_OCCID = "CAST(id_biodiversity_work AS string) AS occid"


@dataclass(frozen=True)
class Catalogue:
    """Records, their scans, and the raw-label rows that release a scan for OCR.

    A record is a *candidate* if it is not on hold and has a released scan. Record keys are not unique,
    so the methods differ in how many rows they return per key; use the coarsest grain that is sufficient.
    """

    records: DataFrame
    images: DataFrame
    raw_labels: DataFrame

    def open_records(self) -> DataFrame:
        """Return the record rows that are not on hold."""
        return self.records.filter(
            f"processingstatus IS DISTINCT FROM '{ON_HOLD_STATUS}'"
        )

    def released_scans(self, use_web_copy: bool = False) -> DataFrame:
        """Return ``occid``, ``url`` and ``rawstr`` for every scan that has a raw-label row.

        ``url`` is the URL of the original image, or null if that equals the URL of the web copy.
        With ``use_web_copy``, it is the original URL, falling back to the web copy.
        """
        url_expr = (
            "coalesce(originalurl, url)" if use_web_copy else "nullif(originalurl, url)"
        )
        return self.images.join(self.raw_labels, "imgid").selectExpr(
            "occid", f"{url_expr} AS url", "rawstr"
        )

    def candidates(self, use_web_copy: bool = False) -> DataFrame:
        """Return ``url``, ``rawstr`` and all record columns, with one row per open record row and released scan."""
        scans = self.released_scans(use_web_copy)
        joined = salted_join(
            scans, self.open_records(), ["occid"], like=self.images, many_to_many=True
        )
        return joined.selectExpr("url", "rawstr", "* EXCEPT (url, rawstr)")

    def candidate_rows(self, columns: Sequence[str]) -> DataFrame:
        """Return ``occid`` and ``columns`` of all candidates, materialised to give the planner accurate size statistics.

        Spark overestimates the size of a join result, and would otherwise broadcast the words in a later join.
        """
        return scratch_table(
            self.candidates().selectExpr("occid", *columns), "candidates"
        )

    def candidate_values(self, columns: Sequence[str]) -> DataFrame:
        """Return the distinct combinations of ``occid`` and ``columns`` among the candidates."""
        values = self.open_records().selectExpr("occid", *columns)
        return salted_join(
            values, self._scan_counts().select("occid"), ["occid"], "left_semi"
        ).distinct()

    def counted_candidate_values(self, columns: Sequence[str]) -> DataFrame:
        """Return ``candidate_values`` with ``n_copies``, the number of candidate rows per combination."""
        values = self.open_records().selectExpr("occid", *columns)
        joined = salted_join(values, self._scan_counts(), ["occid"])
        return joined.groupBy("occid", *columns).agg(F.sum("count").alias("n_copies"))

    def scan_choices(self) -> DataFrame:
        """Return one row per candidate key, with the scan selected for OCR."""
        return select_scan_per_record(self.released_scans(), self.open_records())

    def _scan_counts(self) -> DataFrame:
        return self.released_scans().groupBy("occid").count()


def select_scan_per_record(scans: DataFrame, records: DataFrame) -> DataFrame:
    """Return the minimum ``catalognumber`` and ``url`` for each key present in both inputs; nulls sort last.

    A join would produce the cross product of each key's scans and record rows. Its minimum pair consists
    of the minimum from each side, so aggregating before the join avoids building that product.
    """
    catalogue_numbers = records.groupBy("occid").agg(
        F.expr("min(catalognumber) AS catalognumber")
    )
    return catalogue_numbers.join(
        scans.groupBy("occid").agg(F.expr("min(url) AS url")), "occid"
    )


def conform_delivered_records(source_records: DataFrame) -> DataFrame:
    """Conform delivered rows to the catalogue's record schema, filling missing columns with null."""
    return conform_to_schema(source_records, RECORDS, _DELIVERY_RENAMES)


def get_delivered_urls(source_images: DataFrame) -> DataFrame:
    """Return one ``originalurl`` per delivered key, using the minimum so the result is independent of row order."""
    keyed_urls = source_images.selectExpr(_DELIVERED_OCCID, "source_bkp").filter(
        "occid IS NOT NULL"
    )
    return keyed_urls.groupBy("occid").agg(F.expr("min(source_bkp) AS originalurl"))


def build_delivered_images(source_images: DataFrame, first_id: int = 1) -> DataFrame:
    """Build one image row per delivered row, with a consecutive id and the URL for its key."""
    keys = source_images.selectExpr(_DELIVERED_OCCID)
    with_urls = salted_join(keys, get_delivered_urls(source_images), ["occid"], "left")
    with_ids, _ = add_row_numbers(with_urls, "imgid", first_id)
    return conform_to_schema(with_ids, IMAGES)


def build_blank_raw_labels(images: DataFrame) -> DataFrame:
    """Build the raw-label rows, initially without text, that release ``images`` for OCR."""
    return conform_to_schema(images.select("imgid"), RAW_LABELS)


def refresh_addresses(images: DataFrame, source_images: DataFrame) -> DataFrame:
    """Update ``images`` with the URLs from a delivery, adding the ``matched`` and ``changed`` flags."""
    return update_from(images, get_delivered_urls(source_images), "occid")
