"""DuckDB SQL equivalents of the text extent and feature queries, run against views named after the tables."""

from labelmill.queries.labels_sql import COMPARED_WORDS, IS_WORD, WORD_LABELS
from labelmill.schemas import HOCR_LEVELS, SCALED_COLUMNS

_LEVEL_AXES = [(f"{level}_{axis}", axis) for level in HOCR_LEVELS for axis in "xy"]
_HAS_PAGE_SIZE = "x > 100 AND y > 100"
_CLEAR_OF_MARGIN = " AND ".join(
    f"{prefix}0 > 10 AND {prefix}1 < {axis} - 10" for prefix, axis in _LEVEL_AXES
)
_BOUND_AGGREGATES = ", ".join(
    f"{agg}({level}_{edge}) AS {agg}_{level}_{edge}"
    for level in HOCR_LEVELS
    for agg, edge in (("min", "x0"), ("min", "y0"), ("max", "x1"), ("max", "y1"))
)
_SCALED_CORNERS = ", ".join(
    f"({prefix}0 - min_{prefix}0) / nullif(max_{prefix}1 - min_{prefix}0, 0) AS scaled_{prefix}0"
    for prefix, _ in _LEVEL_AXES
)
_IN_UNIT_RANGE = " AND ".join(f"{column} BETWEEN 0 AND 1" for column in SCALED_COLUMNS)

TEXT_EXTENTS = f"""
SELECT occid, {_BOUND_AGGREGATES} FROM ocr_words WHERE {_HAS_PAGE_SIZE} AND {_CLEAR_OF_MARGIN} AND {IS_WORD} GROUP BY occid
"""

MARGIN_EXCLUSIONS = f"""
WITH tested AS (
    SELECT occid, filename, ({_HAS_PAGE_SIZE}) IS TRUE AS has_page, ({_CLEAR_OF_MARGIN}) IS TRUE AS is_clear,
           ({IS_WORD}) IS TRUE AS is_word
    FROM ocr_words
)
SELECT occid, filename, count(*) AS n_rows,
       count(*) FILTER (NOT has_page) AS n_no_page,
       count(*) FILTER (has_page AND NOT is_clear) AS n_in_margin,
       count(*) FILTER (has_page AND is_clear AND NOT is_word) AS n_short,
       count(*) FILTER (has_page AND is_clear AND is_word) AS n_kept
FROM tested GROUP BY ALL
"""

SCALED_FEATURES = f"""
SELECT id, occid, text, label, {_SCALED_CORNERS}
FROM ocr_words
JOIN (SELECT DISTINCT id, label FROM ({WORD_LABELS}) WHERE label IS NOT NULL) USING (id)
JOIN ({TEXT_EXTENTS}) USING (occid)
WHERE {" AND ".join(f"{prefix}0 > min_{prefix}0" for prefix, _ in _LEVEL_AXES)}
"""

CLASSIFIER_ROWS = f"""
SELECT id, occid, strlen(trim(text, ' '))::int AS text_len, label, {", ".join(SCALED_COLUMNS)}, text
FROM ({SCALED_FEATURES}) WHERE {_IN_UNIT_RANGE}
"""

WORDS_WITHIN_EXTENT = f"""
SELECT * FROM (SELECT id, occid, text, {_SCALED_CORNERS} FROM ocr_words JOIN ({TEXT_EXTENTS}) USING (occid))
WHERE {IS_WORD} AND {_IN_UNIT_RANGE}
"""

LABELLING_FUNNEL = f"""
WITH compared AS ({COMPARED_WORDS})
SELECT occid, count(*) AS n_stored,
       count(*) FILTER (id IN (SELECT id FROM compared)) AS n_compared,
       count(*) FILTER (id IN (SELECT id FROM compared WHERE len(fields) > 0)) AS n_matched,
       count(*) FILTER (id IN (SELECT id FROM compared WHERE label IS NOT NULL)) AS n_labelled,
       count(*) FILTER (id IN (SELECT id FROM ({SCALED_FEATURES}))) AS n_scaled,
       count(*) FILTER (id IN (SELECT id FROM ({CLASSIFIER_ROWS}))) AS n_usable
FROM ocr_words GROUP BY occid
"""

FEATURE_VECTORS = f"""
WITH listed AS (
    SELECT id, label, unnest(['word', 'line', 'area']) AS feature_set, unnest([2, 4, 6]) AS size,
           [scaled_word_x0, scaled_word_y0, scaled_line_x0, scaled_line_y0, scaled_area_x0, scaled_area_y0] AS six
    FROM ({CLASSIFIER_ROWS})
)
SELECT id, label, feature_set, six[1:size] AS features FROM listed
"""

CONTIGUOUS_FOLDS = f"""
SELECT id, label, row_number() OVER in_order AS position, (ntile(4) OVER in_order - 1)::int AS fold
FROM ({CLASSIFIER_ROWS}) WINDOW in_order AS (ORDER BY id, label)
"""

FEATURE_SUMMARY = f"""
WITH measured AS (
    SELECT label, unnest({["text_len", *SCALED_COLUMNS]}) AS feature,
           unnest([text_len::double, {", ".join(SCALED_COLUMNS)}]) AS value
    FROM ({CLASSIFIER_ROWS})
)
SELECT label, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM measured GROUP BY ALL
"""

LABEL_POSITION_GRID = f"""
WITH counted AS (
    SELECT least(floor(10 * scaled_word_x0), 9)::int AS cell_x, least(floor(10 * scaled_word_y0), 9)::int AS cell_y,
           label, count(*) AS n_words
    FROM ({CLASSIFIER_ROWS}) GROUP BY ALL
)
SELECT *, n_words / sum(n_words) OVER (PARTITION BY cell_x, cell_y) AS share,
       row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY n_words DESC, label) = 1 AS is_top
FROM counted
"""
