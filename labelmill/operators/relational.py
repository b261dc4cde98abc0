"""Common relational database operations that Spark does not provide out of the box."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelmill.operators.partitioning import cpu_bound_partition_count, salted_join
from labelmill.session import checkpoint

# ``monotonically_increasing_id`` stores the row offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast columns to match ``schema``, filling missing columns with nulls."""
    source_cols = {
        (renames or {}).get(name, name).lower(): f"`{name}`" for name in df.columns
    }
    field_exprs = {
        field: source_cols.get(field.name.lower(), "NULL") for field in schema
    }
    return df.selectExpr(
        *(
            f"CAST({field_exprs[f]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def with_columns_evaluated_once(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns from SQL expressions so that downstream filters do not re-evaluate them.

    Spark inlines a plain expression into every filter that references it. With long expressions, the
    generated method soon becomes too large for the JVM to compile. Generator output is never inlined.
    """
    return df.selectExpr(
        "*", f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})"
    )


def max_across_tables(column: str, *tables: DataFrame) -> int | None:
    """Return the maximum of an integer column across tables, or None if they are all empty."""
    values_df = tables[0].select(column)
    for table in tables[1:]:
        values_df = values_df.union(table.select(column))
    return values_df.agg(F.max(column)).first()[0]


def add_row_numbers(
    df: DataFrame, output_col: str, start: int = 1, order_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from ``start`` as ``output_col``; return the result and its row count.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions. The
    input is checkpointed first so that a retried task assigns the same numbers.
    """
    if order_by:
        df = df.repartitionByRange(
            cpu_bound_partition_count(df), *order_by
        ).sortWithinPartitions(*order_by)
    checkpointed_df = checkpoint(
        df.selectExpr("*", "monotonically_increasing_id() AS _slot")
    )
    partition_expr = f"int(shiftright(_slot, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(
        checkpointed_df.groupBy(F.expr(partition_expr)).count().collect()
    )
    row_number = (
        _partition_offset(partition_expr, partition_sizes)
        + start
        + F.expr(f"_slot & {(1 << _ROW_OFFSET_BITS) - 1}")
    )
    return checkpointed_df.withColumn(output_col, row_number).drop("_slot"), sum(
        partition_sizes.values()
    )


def with_running_total(
    df: DataFrame, output_col: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum of the integer ``value_col``, computed per range partition and then offset."""
    partitioned_df = df.repartitionByRange(cpu_bound_partition_count(df), *order_by)
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    totals = dict(checkpointed_df.groupBy("_range").agg(F.sum(value_col)).collect())
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return checkpointed_df.withColumn(
        output_col, _partition_offset("_range", totals) + F.sum(value_col).over(window)
    ).drop("_range")


def _partition_offset(partition_expr: str, totals: Mapping[int, int]) -> Column:
    """Return the sum of ``totals`` over all partitions preceding the row's partition."""
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(
        f"CAST(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)[{partition_expr}]"
    )


def update_from(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Update the columns that ``target_df`` shares with ``source_df`` for rows that match on ``key``.

    ``source_df`` must have at most one row per key. Adds two flags: ``matched`` if a source row was
    found, and ``changed`` if any value differs under a null-safe comparison.
    """
    update_cols = [name for name in source_df.columns if name != key]
    updates_df = source_df.selectExpr(
        key, "true AS _matched", *(f"{name} AS _new_{name}" for name in update_cols)
    )
    is_unchanged = " AND ".join(f"{name} <=> _new_{name}" for name in update_cols)
    return salted_join(target_df, updates_df, [key], "left").selectExpr(
        *(
            (
                f"if(_matched, _new_{name}, {name}) AS {name}"
                if name in update_cols
                else f"`{name}`"
            )
            for name in target_df.columns
        ),
        "_matched IS NOT NULL AS matched",
        f"_matched IS NOT NULL AND NOT ({is_unchanged}) AS changed",
    )


def find_changed_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of rows whose counts differ between the tables. Shuffles row hashes, not full rows."""
    digest = "unhex(md5(to_json(struct(*)))) AS digest"
    signed_df = old_df.selectExpr(key, digest, "-1 AS sign").union(
        new_df.selectExpr(key, digest, "1")
    )
    diff_df = (
        signed_df.groupBy(key, "digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus <> 0")
    )
    return diff_df.select(key).distinct()


def keep_unique_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs exactly once, dropping all copies of duplicate keys. Null keys compare equal."""
    non_key_aggs = [F.any_value(name).alias(name) for name in df.columns if name != key]
    counts_df = df.groupBy(key).agg(F.count("*").alias("_copies"), *non_key_aggs)
    return counts_df.filter("_copies = 1").select(*df.columns)


def with_report_totals(report_df: DataFrame, **totals: Column) -> DataFrame:
    """Add report-wide aggregates as columns on every row.

    Only suitable for reports with a small, fixed number of rows, such as one per label.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    return report_df.agg(
        F.expr("collect_list(struct(*)) AS _rows"), *aggregates
    ).selectExpr("inline(_rows)", *totals)
