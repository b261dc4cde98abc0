"""Per-group counts, means, standard deviations and quartiles of numeric columns, without a full sort per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import with_running_total
from labelmill.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# At this accuracy the sketch's relative rank error is at most 1/10,000. Brackets three times as wide are
# guaranteed to contain the quartiles, provided the group is large enough for that margin to exceed a few rows.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY
_MIN_ROWS_FOR_BRACKETS = 2 * _SKETCH_ACCURACY

_MAX_BROADCAST_SUMMARIES = 100_000


def _aggregate_per_feature(
    df: DataFrame, group_col: str, columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate to one row per group and column. ``{0}`` in an aggregate is a placeholder for the column's value."""
    feature_exprs = (
        f"struct('{name}' AS feature, {', '.join(aggregates).format(f'double({name})')})"
        for name in columns
    )
    grouped_df = df.groupBy(group_col).agg(
        F.expr(f"array({', '.join(feature_exprs)}) AS features")
    )
    return grouped_df.selectExpr(group_col, "inline(features)")


def _approx_percentile_sql(quantiles: Sequence[float], accuracy: int) -> str:
    return f"percentile_approx({{0}}, array({', '.join(f'{quantile}D' for quantile in quantiles)}), {accuracy})"


def estimate_quartiles(
    df: DataFrame, group_col: str, columns: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Compute the exact count, min and max, and quartiles with rank error at most ``n / accuracy``, in one pass."""
    sketch = _approx_percentile_sql(list(QUARTILES.values()), accuracy)
    summary_df = _aggregate_per_feature(
        df,
        group_col,
        columns,
        "count({0}) AS n",
        "min({0}) AS min",
        "max({0}) AS max",
        f"{sketch} AS sketch",
    )
    quartile_exprs = (
        f"sketch[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return summary_df.selectExpr(
        group_col, "feature", "n", "min", *quartile_exprs, "max"
    )


def describe(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, mean, sample stddev, min, max and exact interpolated quartiles per non-null group and column.

    ``df`` is read twice. The first pass brackets each quartile using a sketch. The second only counts the values
    outside the brackets, and ranks those inside (under 0.3% of a large group) using range partitioning.
    """
    bounds = [
        quantile + offset
        for quantile in QUARTILES.values()
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    moments = "count({0}) AS n, avg({0}) AS mean, stddev_samp({0}) AS std, min({0}) AS min, max({0}) AS max"
    sketch = f"{_approx_percentile_sql(bounds, _SKETCH_ACCURACY)} AS edges"
    summary_df = checkpoint(
        _aggregate_per_feature(df, group_col, columns, moments, sketch)
    )

    key_cols = [group_col, "feature"]
    stack_args = ", ".join(f"'{name}', double({name})" for name in columns)
    values_df = df.selectExpr(
        group_col, f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    ).dropna()
    can_broadcast = summary_df.count() <= _MAX_BROADCAST_SUMMARIES

    def join_group_stats(detail_df: DataFrame, stats_df: DataFrame) -> DataFrame:
        return (
            detail_df.join(F.broadcast(stats_df), key_cols)
            if can_broadcast
            else salted_join(detail_df, stats_df, key_cols)
        )

    # Snap values between brackets to the next bracket's lower bound, which preserves the ranks inside each bracket.
    bracket_cases = " ".join(
        f"WHEN value <= edges[{i + 1}] THEN greatest(value, edges[{i}])"
        for i in (0, 2, 4)
    )
    snapped_value = F.expr(
        f"CASE WHEN n < {_MIN_ROWS_FOR_BRACKETS} THEN value {bracket_cases} ELSE max END AS value"
    )
    counts_df = (
        join_group_stats(values_df, summary_df)
        .groupBy(*key_cols, "n", snapped_value)
        .count()
    )
    cumulative_df = with_running_total(
        counts_df, "total", "count", [*key_cols, "value"]
    )
    offsets_df = cumulative_df.groupBy(*key_cols).agg(
        F.expr("min(total - count) AS start")
    )
    ranked_df = join_group_stats(cumulative_df, offsets_df).selectExpr(
        "*", "total - start AS rows_so_far"
    )
    quartiles_df = ranked_df.groupBy(*key_cols).agg(
        *(F.expr(_exact_quantile_sql(p)).alias(name) for name, p in QUARTILES.items())
    )
    return quartiles_df.join(summary_df, key_cols).selectExpr(
        *key_cols, "n", "mean", "std", "min", *QUARTILES, "max"
    )


def _exact_quantile_sql(share: float) -> str:
    """Return SQL for the linearly interpolated value at zero-based rank ``share * (n - 1)``."""
    rank = f"({share}D * (n - 1))"
    lower, upper = (
        f"min(if(rows_so_far > {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * min({rank} - floor({rank}))"
