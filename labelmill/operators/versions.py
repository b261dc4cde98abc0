"""Backfills the transcribed values used for labelling from the four stored versions of a record's fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import is_blank, token
from labelmill.schemas import FIELD_VERSIONS, TRANSCRIBED_FIELDS, VERSION_SUFFIXES


def fill_from_versions(
    records_df: DataFrame, order: Sequence[str] = VERSION_SUFFIXES
) -> DataFrame:
    """Fill each blank transcribed field with its first non-blank version.

    ``order`` lists the versions to check, highest priority first. Values are copied verbatim, and a field with no
    non-blank version is left unchanged. Adds two counts: ``n_filled`` for the fields that were filled, and
    ``n_disputed`` for the fields, filled or not, whose versions conflict, ignoring case and surrounding spaces.
    Rows are processed independently, so no shuffle is needed.
    """
    if not order or not set(order) <= set(VERSION_SUFFIXES):
        raise ValueError(
            f"the order names one or more of {', '.join(VERSION_SUFFIXES)}, unlike {order!r}"
        )
    updates, filled_flags, conflict_flags = {}, [], []
    for field in TRANSCRIBED_FIELDS:
        version_cols = (
            FIELD_VERSIONS[field][VERSION_SUFFIXES.index(version)] for version in order
        )
        candidates = [
            F.when(~is_blank(column), F.col(column)) for column in version_cols
        ]
        fill_value = F.when(is_blank(field), F.coalesce(*candidates))
        normalised = F.array(*map(token, candidates))
        updates[field] = F.coalesce(fill_value, field)
        filled_flags.append(fill_value.isNotNull())
        conflict_flags.append(F.array_min(normalised) != F.array_max(normalised))
    return records_df.withColumns(
        {
            "n_filled": _count_true(filled_flags),
            "n_disputed": _count_true(conflict_flags),
        }
    ).withColumns(updates)


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum(F.when(condition, 1).otherwise(0) for condition in conditions)
