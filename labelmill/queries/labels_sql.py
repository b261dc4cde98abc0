"""DuckDB SQL equivalents of the labelling queries, run against views named after the tables."""

from collections.abc import Mapping

from labelmill.queries.catalogue_sql import CANDIDATE_RECORDS
from labelmill.schemas import FIELD_VERSIONS, LABEL_FIELDS

_WORD_RECORD_JOIN = f"ocr_words w JOIN ({CANDIDATE_RECORDS}) c USING (occid)"
_TOKEN = "lower(trim(text, ' '))"
IS_WORD = "length(trim(text, ' ')) > 1"


def _contains_word(column: str) -> str:
    return f"contains(lower(c.{column}), {_TOKEN})"


def _strip_accents(expr: str) -> str:
    """DuckDB lacks Unicode decomposition; ``strip_accents`` is equivalent for the Latin script used in the tests."""
    return f"strip_accents({expr})"


def _fields_where(conditions: Mapping[str, str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{field}' END"
        for field, condition in conditions.items()
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


def _single_field(list_column: str) -> str:
    return f"CASE WHEN len({list_column}) = 1 THEN {list_column}[1] END"


_MATCHING_FIELDS = _fields_where(
    {field: _contains_word(field) for field in LABEL_FIELDS}
)
_MATCHING_FIELDS_ANY_VERSION = _fields_where(
    {
        field: " OR ".join(map(_contains_word, versions))
        for field, versions in FIELD_VERSIONS.items()
    }
)
_MATCHING_FIELDS_WITHOUT_ACCENTS = _fields_where(
    {
        f: f"contains({_strip_accents(f'lower(c.{f})')}, {_strip_accents(_TOKEN)})"
        for f in LABEL_FIELDS
    }
)
_FILLED_FIELDS = _fields_where(
    {field: f"trim({field}, ' ') <> ''" for field in LABEL_FIELDS}
)

COMPARED_WORDS = f"""
SELECT id, occid, text, {_MATCHING_FIELDS} AS fields, {_single_field("fields")} AS label FROM {_WORD_RECORD_JOIN} WHERE {IS_WORD}
"""

FIELD_MATCHES_SQL = f"""
SELECT id, occid, text, {", ".join(f"CASE WHEN {_contains_word(f)} THEN c.{f} END AS in_{f}" for f in LABEL_FIELDS)}
FROM {_WORD_RECORD_JOIN} WHERE strlen(text) > 1
"""

WORD_LABELS = f"SELECT id, occid, text, label FROM ({COMPARED_WORDS})"

ACCENT_BLIND_LABELS = f"""
SELECT id, occid, text, {_single_field("blind")} AS label, {_single_field("fields")} AS strict_label
FROM (
    SELECT id, occid, text, {_MATCHING_FIELDS} AS fields, {_MATCHING_FIELDS_WITHOUT_ACCENTS} AS blind
    FROM {_WORD_RECORD_JOIN} WHERE {IS_WORD}
)
"""

ALL_VERSION_LABELS = f"""
SELECT id, occid, text, {_single_field("fields")} AS label, len(fields)::int AS n_fields
FROM (SELECT id, occid, text, {_MATCHING_FIELDS_ANY_VERSION} AS fields FROM {_WORD_RECORD_JOIN} WHERE {IS_WORD})
"""

FIELD_COVERAGE = f"""
WITH compared AS ({COMPARED_WORDS}),
     matched AS (SELECT id, occid, unnest(fields) AS field FROM compared),
     filled AS (
         SELECT occid, unnest({_FILLED_FIELDS}) AS field FROM ({CANDIDATE_RECORDS}) SEMI JOIN compared USING (occid)
     ),
     counted AS (
         SELECT field,
                (SELECT count(DISTINCT occid) FROM filled WHERE filled.field = f.field) AS n_records_filled,
                (SELECT count(DISTINCT occid) FROM matched WHERE matched.field = f.field) AS n_records_found,
                (SELECT count(DISTINCT id) FROM matched WHERE matched.field = f.field) AS n_words_matched,
                (SELECT count(DISTINCT id) FROM compared WHERE label = f.field) AS n_words_labelled
         FROM unnest({list(LABEL_FIELDS)}) f(field)
     )
SELECT *, n_records_found / nullif(n_records_filled, 0) AS found_share FROM counted
"""

FIELD_CONFLICTS = f"""
SELECT field_a, field_b, count(DISTINCT id) AS n_words, count(DISTINCT occid) AS n_records,
       count(DISTINCT id) FILTER (len(fields) = 2) AS n_words_only_pair
FROM (SELECT *, unnest(fields) AS field_b FROM (SELECT *, unnest(fields) AS field_a FROM ({COMPARED_WORDS})))
WHERE field_a < field_b GROUP BY ALL
"""

SCAN_AGREEMENT = f"""
WITH scans AS (
    SELECT occid, filename, count(DISTINCT id) AS n_words,
           len(list_distinct(flatten(list({_FILLED_FIELDS}))))::int AS n_fields_filled,
           list_distinct(flatten(list({_MATCHING_FIELDS}))) AS found
    FROM {_WORD_RECORD_JOIN} WHERE length(trim(text, ' ')) >= 4 GROUP BY occid, filename
), typed AS (
    SELECT DISTINCT occid, field, lower(trim(typed, ' ')) AS folded
    FROM (UNPIVOT ({CANDIDATE_RECORDS}) ON {", ".join(LABEL_FIELDS)} INTO NAME field VALUE typed) WHERE folded <> ''
), rated AS (
    SELECT *, 1 - (count(*) OVER (PARTITION BY field, folded) - 1) / count(*) OVER (PARTITION BY field) AS rarity
    FROM typed
), rarities AS (SELECT occid, field, max(rarity) AS rarity FROM rated GROUP BY ALL)
SELECT occid, filename, n_words, n_fields_filled, len(found)::int AS n_fields_found,
       sum(rarity * list_contains(found, field)::int) / sum(rarity) AS agreement,
       n_words >= 10 AND n_fields_filled >= 3 AND round(agreement, 9) < 0.25 AS is_suspect
FROM scans LEFT JOIN rarities USING (occid) GROUP BY occid, filename, n_words, n_fields_filled, found
"""

FREQUENT_UNLABELLED_TOKENS = f"""
WITH unlabelled AS (
    SELECT id, occid, {_TOKEN} AS token FROM ({WORD_LABELS}) GROUP BY ALL HAVING count(label) = 0
), counted AS (
    SELECT token, count(DISTINCT occid) AS n_records, count(*) AS n_words FROM unlabelled GROUP BY token
)
SELECT token, (row_number() OVER (ORDER BY n_records DESC, n_words DESC, token))::int AS rank,
       n_records, n_words
FROM counted QUALIFY rank <= 100
"""


def _line_texts_sql(words_relation: str) -> str:
    return f"""
    SELECT occid, filename, area_id, line_id,
           string_agg(trim(text, ' '), ' ' ORDER BY word_x0 NULLS LAST, id) AS line_text,
           count(*) AS n_words, min(id) AS first_id
    FROM (
        SELECT * FROM {words_relation} WHERE trim(text, ' ') <> ''
        QUALIFY id = min(id) OVER (PARTITION BY occid, filename, area_id, line_id, word_id)
    ) GROUP BY ALL
    """


LINE_TEXTS = _line_texts_sql("ocr_words")

_COLLECTOR_WORDS = f"(FROM ocr_words WHERE id IN (SELECT id FROM ({WORD_LABELS}) WHERE label = 'recordedby'))"

COLLECTOR_LINES = f"""
SELECT occid, filename, area_id, line_id, line_text AS array_to_string, n_words
FROM ({_line_texts_sql(_COLLECTOR_WORDS)})
"""

FILLED_RAW_LABELS = f"""
WITH texts AS (
    SELECT imgid, string_agg(line_text, chr(10) ORDER BY first_id) AS text
    FROM images i JOIN ({LINE_TEXTS}) l
      ON l.occid = i.occid AND l.filename = string_split(i.originalurl, '/')[-1]
    GROUP BY imgid
)
SELECT imgid, coalesce(r.rawstr, text) AS rawstr, r.rawstr IS NULL AND text IS NOT NULL AS filled
FROM rawlabels r LEFT JOIN texts USING (imgid)
"""
