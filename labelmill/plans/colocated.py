"""Words and candidates bucketed identically by record key, so that per-record transforms need no shuffle.

Each bucket is read by a single task, so a hot key would cause a straggler. Hot keys are therefore excluded from the
bucketed scans and processed separately: their files are split across tasks, and their joins are salted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.extent import compute_text_extents
from labelmill.operators.features import features_from_candidates
from labelmill.operators.labels import Fields, weak_labels
from labelmill.operators.partitioning import (
    mark_colocated,
    estimate_size_bytes,
    find_heaviest_keys,
)
from labelmill.schemas import LABEL_FIELDS
from labelmill.session import run_concurrently, create_local_df
from labelmill.sources.layouts import Bucketed, num_parts_for_size
from labelmill.sources.stores import Warehouse
from labelmill.sources.table import LayoutError

_COLOCATED_TABLES = ("ocr_words", "candidate_records")

PerRecordTransform = Callable[[DataFrame, DataFrame], DataFrame]


class ColocatedRecords:
    """A warehouse's ``ocr_words`` and ``candidate_records`` tables. Appends and merges preserve their bucketing."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tables = [warehouse.table(name) for name in _COLOCATED_TABLES]
        layout, other_layout = (table.layout for table in self._tables)
        if not (
            isinstance(layout, Bucketed)
            and layout.key == "occid"
            and layout == other_layout
        ):
            raise LayoutError(
                f"{' and '.join(_COLOCATED_TABLES)} need equally many buckets by occid"
            )
        self.hot_keys = find_heaviest_keys(
            self._tables[0].read(), "occid", layout.buckets
        )

    @classmethod
    def create(
        cls,
        warehouse: Warehouse,
        words: DataFrame,
        candidates: DataFrame,
        buckets: int | None = None,
    ) -> ColocatedRecords:
        """Shuffle both inputs once into new bucketed tables. By default, each bucket holds about 128 MB of words."""
        layout = Bucketed(
            key="occid",
            buckets=buckets or num_parts_for_size(estimate_size_bytes(words)),
        )
        warehouse.require_absent(*_COLOCATED_TABLES)
        create_tasks = (
            partial(warehouse.create, *table, layout)
            for table in zip(_COLOCATED_TABLES, (words, candidates))
        )
        run_concurrently(warehouse.spark, *create_tasks)
        return cls(warehouse)

    def extents(self) -> DataFrame:
        return self.per_record(lambda words, _: compute_text_extents(words))

    def labels(self, fields: Fields = LABEL_FIELDS) -> DataFrame:
        return self.per_record(
            lambda words, candidates: weak_labels(words, candidates, fields)
        )

    def features(self, fields: Fields = LABEL_FIELDS) -> DataFrame:
        return self.per_record(
            lambda words, candidates: features_from_candidates(
                words, candidates, compute_text_extents(words), fields
            )
        )

    def per_record(self, transform: PerRecordTransform) -> DataFrame:
        """Apply ``transform(words, candidates)``. Each output row must have an ``occid`` and depend only on that record."""
        return self.of_ordinary_records(transform).union(self.of_hot_records(transform))

    def of_ordinary_records(self, transform: PerRecordTransform) -> DataFrame:
        is_not_hot = F.col("occid").isNotNull() & ~F.col("occid").isin(self.hot_keys)
        inputs = (
            mark_colocated(self._warehouse.read(name).filter(is_not_hot), "occid")
            for name in _COLOCATED_TABLES
        )
        return transform(*inputs).withMetadata("occid", {})

    def of_hot_records(self, transform: PerRecordTransform) -> DataFrame:
        """Apply ``transform`` to the hot keys and the null key, reading only their buckets, as plain files."""
        keys = create_local_df(
            self._warehouse.spark,
            [(key,) for key in (None, *self.hot_keys)],
            "occid string",
        )
        is_hot = F.col("occid").isNull() | F.col("occid").isin(self.hot_keys)
        return transform(*(table.near(keys).filter(is_hot) for table in self._tables))
