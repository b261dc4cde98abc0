"""Upsert a delivery into the catalogue by key, since appending it would duplicate existing records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelmill.operators.catalogue import conform_delivered_records
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import update_from
from labelmill.schemas import RECORDS, SOURCE_RECORDS

# The record columns that a delivery overwrites. All other columns are left unchanged.
DELIVERED_COLUMNS = (
    "occid",
    "catalognumber",
    *(name for name in RECORDS.names if name in SOURCE_RECORDS.names),
)


def validate_delivery(source_records: DataFrame) -> DataFrame:
    """Deduplicate delivered records and add a rejection ``reason``: ``null_key``, ``conflict``, or null if valid."""
    records = conform_delivered_records(source_records).select(*DELIVERED_COLUMNS)
    deduped = records.distinct()
    conflicts = deduped.groupBy("occid").count().filter("count > 1")
    reason = "CASE WHEN occid IS NULL THEN 'null_key' WHEN count > 1 THEN 'conflict' END AS reason"
    return salted_join(deduped, conflicts, ["occid"], "left", like=records).selectExpr(
        *DELIVERED_COLUMNS, reason
    )


def upsert_records(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the merged rows for the ``accepted`` keys, each marked ``inserted``, ``updated`` or ``unchanged``.

    Delivered values, including nulls, overwrite those in every existing row with the same key.
    """
    matched = update_from(existing, accepted, "occid").filter("matched")
    inserts = accepted.join(existing.select("occid").distinct(), "occid", "left_anti")
    updates = matched.selectExpr(
        "* EXCEPT (matched, changed)", "if(changed, 'updated', 'unchanged') AS action"
    )
    return updates.unionByName(
        inserts.selectExpr("*", "'inserted' AS action"), allowMissingColumns=True
    )


def with_merge_actions(
    records: DataFrame, validated: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return all ``records`` after a merge with their ``action``, which is ``conflict`` for rejected keys."""
    key_statuses = validated.selectExpr(
        "occid", "coalesce(reason, 'accepted') AS _verdict"
    ).distinct()
    unmerged = salted_join(records, key_statuses, ["occid"], "left").filter(
        "NOT _verdict <=> 'accepted'"
    )
    return unmerged.selectExpr(
        "* EXCEPT (_verdict)", "coalesce(_verdict, 'unchanged') AS action"
    ).unionByName(merged)
