"""Suggests values for blank record fields from the classified words of their scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import token
from labelmill.operators.lines import assemble_lines
from labelmill.operators.partitioning import salted_join
from labelmill.schemas import TRANSCRIBED_FIELDS

# A token is treated as preprinted form text if it is unlabelled at least this often where the field is transcribed.
MAX_FORM_SHARE = 0.5

# Frequency weighting: a token that is 16 times as frequent as another needs half the margin for the same score.
_RECURRENCE_POWER = 0.25


def suggest_values(
    predictions_df: DataFrame,
    records_df: DataFrame,
    fields: Sequence[str] = TRANSCRIBED_FIELDS,
    max_form_share: float = MAX_FORM_SHARE,
) -> DataFrame:
    """For each field that is blank in all rows of a record, suggest the words from one line predicted as that field.

    ``predictions_df`` contains words with their line, ``has_label``, ``prediction`` and ``margin``. Position alone
    cannot distinguish values from preprinted form text. However, a value is unlabelled only where its field is blank,
    whereas form text is unlabelled on every scan, giving it a *form share* of 1. A token's confidence score
    (``trust``) is its margin, discounted by its form share and weighted by its frequency in the field, since OCR
    errors rarely repeat. The line with the highest-scoring token is selected.
    """
    tokens_df = predictions_df.filter(
        F.col("prediction").isin(list(fields))
    ).withColumn("token", token("text"))
    flagged_df = salted_join(
        tokens_df, _blank_fields(records_df, fields), ["occid", "prediction"], "left"
    ).fillna(False, "is_blank")
    field_stats_df = flagged_df.groupBy("prediction").agg(
        F.expr("avg(int(NOT is_blank)) AS typed_in"), F.expr("count(*) AS n_all")
    )
    token_stats_df = flagged_df.groupBy("token", "prediction").agg(
        F.expr("avg(int(NOT (is_blank OR has_label))) AS unexplained"),
        F.expr("count(*) AS n"),
    )
    shares_df = token_stats_df.join(
        F.broadcast(field_stats_df), "prediction"
    ).selectExpr(
        "token",
        "prediction",
        "nvl(try_divide(unexplained, typed_in), 0) AS form_share",
        "n / n_all AS field_share",
    )
    value_tokens_df = shares_df.filter(F.col("form_share") < max_form_share)
    candidates_df = salted_join(
        flagged_df.filter("is_blank AND NOT has_label"),
        value_tokens_df,
        ["token", "prediction"],
        like=tokens_df,
    )
    scored_df = candidates_df.selectExpr(
        "*",
        f"margin * (1 - form_share) * pow(field_share, {_RECURRENCE_POWER}) AS trust",
    )
    lines_df = assemble_lines(scored_df, apart_by=["prediction"], highest=["trust"])
    rank_expr = "row_number() OVER (PARTITION BY occid, prediction ORDER BY trust DESC, n_words DESC, first_id)"
    top_lines_df = lines_df.selectExpr("*", f"{rank_expr} AS place").filter("place = 1")
    return top_lines_df.selectExpr(
        "occid",
        "prediction AS field",
        "line_text AS suggestion",
        "trust",
        "filename",
        "line_id",
    )


def _blank_fields(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per record key and blank field, with the field name in ``prediction``."""
    map_entries = ", ".join(
        f"'{field}', count_if(trim({field}) <> '') = 0" for field in fields
    )
    per_record_df = records_df.groupBy("occid").agg(
        F.expr(f"map({map_entries}) AS blank")
    )
    return per_record_df.selectExpr(
        "occid", "explode(blank) AS (prediction, is_blank)"
    ).filter("is_blank")
