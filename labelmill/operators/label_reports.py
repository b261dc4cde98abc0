"""Weak labelling reports: field coverage, conflicts between fields, and words dropped along the pipeline.

The reports count distinct words, so pass deduplicated candidate values as ``records``; duplicate
record rows would only add work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.operators.extent import ABOVE_ORIGIN, IN_UNIT_RANGE, with_scaled_corners
from labelmill.operators.grouping import with_group_aggregates
from labelmill.operators.labels import bitmask_sql, label_words
from labelmill.operators.partitioning import salted_join
from labelmill.schemas import CORNER_COLUMNS, LABEL_FIELDS
from labelmill.session import scratch_table

_FUNNEL_STAGES = ("compared", "matched", "labelled", "scaled", "usable")


def field_coverage(
    words: DataFrame, records: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """For each field, count the records where OCR recovers its value and the words it matches and labels."""
    labelled = label_words(
        words.select("id", "occid", "text"),
        _with_filled_mask(records, fields),
        fields,
        ["filled"],
    )
    # Unmatched words are not counted individually, so collapse them to one row per record before the shuffle.
    per_word = labelled.groupBy("occid", F.expr("if(matches = 0, NULL, id)")).agg(
        F.expr("bit_or(filled) AS filled"),
        F.expr("bit_or(matches) AS matches"),
        F.expr("bit_or(if(bit_count(matches) = 1, matches, 0L)) AS labels"),
    )
    # Aggregate by record and by word match bitmask in a single pass.
    subtotals = per_word.groupingSets(
        [["occid"], ["matches", "labels"]], "occid", "matches", "labels"
    ).agg(
        F.expr("bit_or(filled) AS filled"),
        F.expr("bit_or(matches) AS found"),
        F.expr("count(*) AS n_words"),
    )
    per_bitmask = subtotals.groupBy("filled", "found", "labels").agg(
        F.expr("count(occid) AS n_records"),
        F.expr("sum(if(occid IS NULL, n_words, 0)) AS n_words"),
    )

    def sum_per_field_sql(count_column: str, mask_column: str) -> str:
        return f"array({', '.join(f'ifnull(sum({count_column} * bit_get({mask_column}, {n})), 0)' for n in range(len(fields)))})"

    totals = per_bitmask.selectExpr(
        f"{sum_per_field_sql('n_records', 'filled')} AS n_records_filled",
        f"{sum_per_field_sql('n_records', 'found')} AS n_records_found",
        f"{sum_per_field_sql('n_words', 'found')} AS n_words_matched",
        f"{sum_per_field_sql('n_words', 'labels')} AS n_words_labelled",
    )
    field_names = _field_name_array(fields).alias("field")
    report = totals.select(F.inline(F.arrays_zip(field_names, *totals.columns)))
    return report.withColumn(
        "found_share", F.try_divide("n_records_found", "n_records_filled")
    )


def field_conflicts(
    words: DataFrame, records: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """For each pair of fields, count the words and records where both match, leaving the word unlabelled."""
    labelled = label_words(words.select("id", "occid", "text"), records, fields)
    conflicts = labelled.filter("bit_count(matches) > 1")
    for side in "ab":
        exploded_fields = F.posexplode(_field_name_array(fields)).alias(
            f"bit_{side}", f"field_{side}"
        )
        conflicts = conflicts.select("*", exploded_fields).filter(
            f"bit_get(matches, bit_{side}) = 1"
        )
    pair_columns = ("field_a", "field_b")
    only_pair = F.expr("any(bit_count(matches) = 2) AS only_pair")
    per_word = (
        conflicts.filter("field_a < field_b")
        .groupBy(*pair_columns, "occid", "id")
        .agg(only_pair)
    )
    return per_word.groupBy(*pair_columns).agg(
        F.expr("count(*) AS n_words"),
        F.expr("count(DISTINCT occid) AS n_records"),
        F.expr("count_if(only_pair) AS n_words_only_pair"),
    )


def top_unlabelled_tokens(
    words: DataFrame, records: DataFrame, top: int = 100
) -> DataFrame:
    """Return the ``top`` tokens that are unlabelled in the most records, ranked from 1."""
    labelled = label_words(words.select("id", "occid", "text"), records)
    per_word = labelled.groupBy("token", "occid", "id").agg(
        F.expr("count(label) AS n_labels")
    )
    per_token = (
        per_word.filter("n_labels = 0")
        .groupBy("token")
        .agg(
            F.expr("count(DISTINCT occid) AS n_records"), F.expr("count(*) AS n_words")
        )
    )
    top_tokens = per_token.orderBy(
        F.desc("n_records"), F.desc("n_words"), "token"
    ).limit(top)
    sorted_tokens_sql = "array_sort(collect_list(struct(-n_records, -n_words, token, n_records, n_words))) AS leaders"
    ranked = top_tokens.selectExpr(sorted_tokens_sql).selectExpr(
        "posexplode(leaders) AS (place, leader)"
    )
    return ranked.selectExpr(
        "leader.token", "place + 1 AS rank", "leader.n_records", "leader.n_words"
    )


def scan_agreement(
    words: DataFrame,
    records: DataFrame,
    min_words: int = 10,
    min_fields: int = 3,
    min_word_length: int = 4,
    min_agreement: float = 0.25,
) -> DataFrame:
    """For each scan, count the non-blank record fields its words match, with the weighted fraction as ``agreement``.

    Fields are weighted by the rarity of their value, since any scan may mention a common country. Short words
    such as ``de`` or ``12`` match by chance, so only words of at least ``min_word_length`` characters count.
    ``is_suspect`` flags scans with enough words and fields but agreement below ``min_agreement``.
    """
    long_words = words.select("id", "occid", "filename", "text").filter(
        F.char_length(F.trim("text")) >= min_word_length
    )
    labelled = label_words(
        long_words, _with_filled_mask(records, LABEL_FIELDS), carried=["filled"]
    )
    per_scan = labelled.groupBy("occid", "filename").agg(
        F.expr("count(DISTINCT id) AS n_words"),
        F.expr("bit_count(bit_or(filled)) AS n_fields_filled"),
        F.expr("bit_or(matches) AS found"),
    )
    weighted_sum_sql = (
        "aggregate(rarities, 0D, (total, field) -> total + field.rarity * {})"
    )
    scored = salted_join(
        per_scan,
        _field_rarities(records, LABEL_FIELDS),
        ["occid"],
        "left",
        like=long_words,
    ).selectExpr(
        *per_scan.columns[:-1],
        "bit_count(found) AS n_fields_found",
        f"try_divide({weighted_sum_sql.format('getbit(found, field.place)')}, {weighted_sum_sql.format(1)}) AS agreement",
    )
    has_enough_data = (
        f"n_words >= {min_words} AND n_fields_filled >= {max(min_fields, 1)}"
    )
    return scored.selectExpr(
        "*",
        f"{has_enough_data} AND round(agreement, 9) < {min_agreement} AS is_suspect",
    )


def _field_rarities(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the index (``place``) and ``rarity`` of each non-blank field, per record key.

    Rarity is 1 minus the fraction of other records with the same value.
    """
    normalised_sql = ", ".join(f"lower(trim({field}))" for field in fields)
    values = records.selectExpr(
        "occid", f"posexplode(array({normalised_sql})) AS (place, value)"
    ).filter("value <> ''")
    values = scratch_table(values.distinct(), "values")
    value_counts = with_group_aggregates(
        values, ["place", "value"], "occid", n_alike=(F.sum, F.lit(1))
    )
    with_field_counts = value_counts.join(
        F.broadcast(values.groupBy("place").count()), "place"
    )
    rarities = with_field_counts.groupBy("occid", "place").agg(
        F.expr("max(1 - (n_alike - 1) / count) AS rarity")
    )
    return rarities.groupBy("occid").agg(
        F.expr("sort_array(collect_list(struct(place, rarity))) AS rarities")
    )


def funnel(words: DataFrame, records: DataFrame, extents: DataFrame) -> DataFrame:
    """For each record key, count the stored words that reach each pipeline stage before the classifier."""
    labelled = label_words(
        words.select("id", "occid", "text", *CORNER_COLUMNS), records
    )
    scaled = with_scaled_corners(
        salted_join(labelled, extents, ["occid"], "left", like=words)
    )
    stage_sql = f"""CASE WHEN matches = 0 THEN 1
                     WHEN bit_count(matches) > 1 THEN 2
                     WHEN ({ABOVE_ORIGIN}) IS NOT TRUE THEN 3
                     WHEN ({IN_UNIT_RANGE}) IS NOT TRUE THEN 4
                     ELSE 5 END"""
    word_stages = (
        scaled.groupBy("occid", "id")
        .agg(F.expr(f"max({stage_sql}) AS stage"))
        .drop("id")
    )
    count_exprs = (
        f"count_if(stage >= {n}) AS n_{name}"
        for n, name in enumerate(_FUNNEL_STAGES, start=1)
    )
    return (
        word_stages.union(words.selectExpr("occid", "0 AS stage"))
        .groupBy("occid")
        .agg(F.expr("count_if(stage = 0) AS n_stored"), *map(F.expr, count_exprs))
    )


def estimate_vocabulary(words: DataFrame, counted_records: DataFrame) -> DataFrame:
    """Return each label's exact row count and HyperLogLog estimates of its distinct tokens and records.

    ``counted_records`` are distinct candidate values with ``n_copies``. The estimates have a standard
    error of about 0.5%, and only the sketches are shuffled.
    """
    labelled = label_words(
        words.select("occid", "text"), counted_records, carried=["n_copies"]
    )
    return labelled.groupBy("label").agg(
        F.expr("sum(n_copies) AS n_rows"),
        # Hash the values first, because the sketch would otherwise skip empty strings.
        F.expr("hll_sketch_estimate(hll_sketch_agg(xxhash64(token), 15)) AS n_tokens"),
        F.expr("hll_sketch_estimate(hll_sketch_agg(xxhash64(occid), 15)) AS n_records"),
    )


def _with_filled_mask(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``filled``, a bitmask of the non-blank fields."""
    return records.withColumn(
        "filled", F.expr(bitmask_sql(f"trim({field}) <> ''" for field in fields))
    )


def _field_name_array(fields: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(repr, fields))})")
