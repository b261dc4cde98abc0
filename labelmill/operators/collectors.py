"""Evaluate collector matches against manually entered names, and fill in missing collectors on records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.text import is_blank, normalise_name
from labelmill.operators.matching import (
    MATCH_COLUMNS,
    top_matches_per_key,
    build_match_choices,
)
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import with_report_totals
from labelmill.schemas import PREDICTION_FIELDS

CUTOFFS = (40, 50, 60, 70, 80, 90, 100)


def cutoff_report(
    matches: DataFrame, records: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute precision and recall of ``matches`` at each cutoff, over records with a manually entered collector."""
    name = normalise_name("recordedby").alias("name")
    ground_truth = records.select("occid", name).filter("name <> ''").distinct()
    # Pre-aggregate to reduce a hot key to one row per name and score.
    predictions = matches.groupBy("occid", name, "score").count()
    labelled = predictions.join(ground_truth.select("occid").distinct(), "occid")
    evaluated = labelled.join(
        ground_truth.withColumn("is_right", F.lit(True)), ["occid", "name"], "left"
    )

    def count_where(condition: str) -> str:
        return f"coalesce(sum(if({condition}, count, 0)), 0)"

    row_exprs = (
        f"""struct({cutoff:d} AS cutoff, {count_where("true")} AS n_checked,
                   {count_where(f"score >= {cutoff}")} AS n_matched,
                   {count_where(f"score >= {cutoff} AND is_right")} AS n_right)"""
        for cutoff in cutoffs
    )
    report = evaluated.selectExpr(f"array({', '.join(row_exprs)}) AS lines").selectExpr(
        "inline(lines)"
    )
    return report.selectExpr(
        "*",
        "try_divide(n_right, n_matched) AS precision",
        "try_divide(n_right, n_checked) AS recall",
    )


def fill_collectors(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Fill blank ``recordedby`` values in ``records`` with the best match for their key.

    Filled rows also get that match's ``collector_id`` and ``score``; both are null in all other rows.
    """
    best_matches = top_matches_per_key(
        "occid", matches.dropna(subset=["occid", "score"])
    )
    proposals = best_matches.select("occid", F.struct(*MATCH_COLUMNS).alias("proposal"))
    joined = salted_join(records, proposals, ["occid"], "left")
    masked = joined.withColumn(
        "proposal", F.when(is_blank("recordedby"), F.col("proposal"))
    )
    filled = masked.withColumn(
        "recordedby", F.coalesce("proposal.recordedby", "recordedby")
    )
    return filled.selectExpr(
        "* EXCEPT (proposal)", "proposal.collector_id", "proposal.score"
    )


def find_catalogue_gaps(records: DataFrame, name_catalogue: DataFrame) -> DataFrame:
    """Find the manually entered collectors that matching can never return, by normalised ``name``.

    ``reason`` is ``absent`` if the catalogue has no entry with that name, and ``repeated`` if all its ``n_entries``
    were excluded as duplicates. ``n_records`` counts the distinct keys with the name, and
    ``usual_spelling`` is their most frequent spelling, with ties broken lexicographically.
    """
    name = normalise_name("recordedby").alias("name")
    collectors = records.select("occid", "recordedby", name).filter("name <> ''")
    # Aggregate before joining to avoid skew from collectors with very many records.
    n_records = F.count_distinct("occid").alias("n_records")
    spellings = collectors.groupBy("name", "recordedby").agg(n_records)
    modes = spellings.groupBy("name").agg(
        F.expr("min(struct(-n_records, recordedby)).recordedby AS usual_spelling")
    )
    gaps = (
        collectors.groupBy("name")
        .agg(n_records)
        .join(build_match_choices(name_catalogue), "name", "left_anti")
    )
    entry_counts = name_catalogue.groupBy(name).agg(F.count("*").alias("n_entries"))
    return (
        gaps.join(modes, "name")
        .join(entry_counts, "name", "left")
        .selectExpr(
            "name",
            "if(n_entries IS NULL, 'absent', 'repeated') AS reason",
            "coalesce(n_entries, 0) AS n_entries",
            "n_records",
            "usual_spelling",
        )
    )


def best_string_per_record(matches: DataFrame) -> DataFrame:
    """Return each record's highest-scoring string as ``collector_text``, with that string's match, if any."""
    window = Window.partitionBy("occid").orderBy(
        F.desc_nulls_last("score"), "array_to_string"
    )
    best_matches = matches.withColumn("place", F.row_number().over(window)).filter(
        "place = 1"
    )
    return best_matches.selectExpr(
        "occid", "array_to_string AS collector_text", *MATCH_COLUMNS
    )


def guess_accuracy(
    records: DataFrame, methods: Sequence[str] = PREDICTION_FIELDS
) -> DataFrame:
    """Compute each stored prediction's accuracy against the entered collector. Ties for best go to the first method."""
    comparisons = records.selectExpr(
        *(
            f"nullif(lower(trim({m})), '') = nullif(lower(trim(recordedby)), '') AS {m}"
            for m in methods
        )
    )
    row_exprs = (
        f"""struct({index} AS place, '{method}' AS method, count({method}) AS n_compared,
                   count_if({method}) AS n_correct, count_if(NOT {method}) AS n_incorrect)"""
        for index, method in enumerate(methods)
    )
    counts = comparisons.selectExpr(
        f"array({', '.join(row_exprs)}) AS lines"
    ).selectExpr("inline(lines)")
    scored = counts.withColumn("accuracy", F.try_divide("n_correct", "n_compared"))
    best = F.expr("max_by(place, struct(accuracy, -place)) FILTER (WHERE accuracy > 0)")
    return (
        with_report_totals(scored, best=best)
        .withColumn("is_best", F.expr("place <=> best"))
        .drop("place", "best")
    )
