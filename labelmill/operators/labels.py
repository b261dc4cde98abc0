"""Weak labelling: a word is labelled with a record field if only that field's value contains it.

The fields that contain a word are stored in the integer bitmask ``matches``, in field list order.
This keeps rows narrow and lets reports combine a word's matches with ``bit_or``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import has_multiple_bytes, is_word, strip_accents, token
from labelmill.operators.partitioning import salted_join
from labelmill.operators.relational import with_columns_evaluated_once
from labelmill.schemas import LABEL_FIELDS

# Either a list of record columns, one per field, or a mapping from each field to its version columns.
Fields = Sequence[str] | Mapping[str, Sequence[str]]

# The bitmask of matching fields must fit in a signed long.
MAX_FIELDS = 63

# Tokens are lower-cased, so an upper-case separator prevents matches that span two versions.
_VERSION_SEPARATOR = "X"


def _version_columns(field: str, fields: Fields) -> Sequence[str]:
    return fields[field] if isinstance(fields, Mapping) else [field]


def field_columns(fields: Fields) -> list[str]:
    """Return the record columns required to label with ``fields``."""
    return [column for field in fields for column in _version_columns(field, fields)]


def bitmask_sql(conditions: Iterable[str]) -> str:
    """Build SQL for a bitmask whose n-th bit is set if the n-th condition is true."""
    bits = [
        f"if({condition}, {1 << index}L, 0L)"
        for index, condition in enumerate(conditions)
    ]
    if not 0 < len(bits) <= MAX_FIELDS:
        raise ValueError(
            f"between 1 and {MAX_FIELDS} fields are needed, not {len(bits)}"
        )
    return " | ".join(bits)


def single_matching_field(mask_sql: str, fields: Fields) -> Column:
    """Return the name of the only field set in the bitmask, or null if none or several are set."""
    map_entries = ", ".join(
        f"{1 << index}L, '{field}'" for index, field in enumerate(fields)
    )
    return F.expr(f"map({map_entries})[{mask_sql}]")


def _search_text_sql(field: str, fields: Fields) -> str:
    if not isinstance(fields, Mapping):
        return f"lower({field})"
    versions = f"array_distinct(array({', '.join(fields[field])}))"
    return f"array_join(transform({versions}, version -> lower(version)), '{_VERSION_SEPARATOR}')"


def _join_words_to_records(
    words: DataFrame,
    word_filter: Column,
    records: DataFrame,
    fields: Fields,
    carried: Sequence[str],
) -> DataFrame:
    """Join the filtered words to their record rows. Lower-casing runs before the join, once per input row."""
    values = records.selectExpr(
        "occid",
        *carried,
        *(f"{_search_text_sql(f, fields)} AS _in_{f}" for f in fields),
    )
    tokens = words.filter(word_filter).withColumn("token", token("text"))
    return salted_join(tokens, values, ["occid"], like=words, many_to_many=True)


def field_matches(
    words: DataFrame, records: DataFrame, fields: Fields = LABEL_FIELDS
) -> DataFrame:
    """Return ``in_<field>`` for each word and record row: the field's value if it contains the word, else null.

    A field with multiple versions matches if any version does, and reports its first non-null version.
    """
    texts = words.select("id", "occid", "text")
    value_exprs = [
        f"coalesce({', '.join(_version_columns(field, fields))}) AS {field}"
        for field in fields
    ]
    return _join_words_to_records(
        texts, has_multiple_bytes("text"), records, fields, value_exprs
    ).selectExpr(
        "id",
        "occid",
        "text",
        *(f"if(contains(_in_{f}, token), {f}, NULL) AS in_{f}" for f in fields),
    )


def labels_from_matches(matches: DataFrame, fields: Fields = LABEL_FIELDS) -> DataFrame:
    """Derive labels from a stored ``field_matches`` result."""
    label = single_matching_field(
        bitmask_sql(f"in_{field} IS NOT NULL" for field in fields), fields
    )
    return matches.filter(is_word("text")).select(
        "id", "occid", "text", label.alias("label")
    )


def label_words(
    words: DataFrame,
    records: DataFrame,
    fields: Fields = LABEL_FIELDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per word and record row, with the word's columns, ``token``, ``matches`` and ``label``.

    OCR noise and markers are filtered out. ``carried`` lists additional record columns to pass through.
    """
    joined = _join_words_to_records(words, is_word("text"), records, fields, carried)
    mask_sql = bitmask_sql(f"contains(_in_{field}, token)" for field in fields)
    with_matches = with_columns_evaluated_once(
        joined, {"matches": mask_sql}
    ).selectExpr(*words.columns, *carried, "token", "matches")
    return with_matches.withColumn("label", single_matching_field("matches", fields))


def weak_labels(
    words: DataFrame, records: DataFrame, fields: Fields = LABEL_FIELDS
) -> DataFrame:
    """Build the label table: ``id``, ``occid``, ``text`` and ``label`` per word and record row."""
    return label_words(words.select("id", "occid", "text"), records, fields).drop(
        "token", "matches"
    )


def accent_insensitive_labels(
    words: DataFrame, records: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Label words ignoring accents on both sides, and include the accent-sensitive label as ``strict_label``."""
    lowercase_sql = (
        f"array({', '.join(f'lower({field})' for field in fields)}) AS strict"
    )
    values = records.selectExpr("occid", lowercase_sql).withColumn(
        "blind", strip_accents("strict")
    )
    texts = words.filter(is_word("text")).select(
        "id", "occid", "text", token("text").alias("strict_token")
    )
    unaccented = texts.withColumn(
        "blind_token", strip_accents(F.array("strict_token"))[0]
    )

    def build_label(variant: str) -> Column:
        return single_matching_field(
            bitmask_sql(
                f"contains({variant}[{n}], {variant}_token)" for n in range(len(fields))
            ),
            fields,
        )

    return salted_join(
        unaccented, values, ["occid"], like=texts, many_to_many=True
    ).select(
        "id",
        "occid",
        "text",
        build_label("blind").alias("label"),
        build_label("strict").alias("strict_label"),
    )
