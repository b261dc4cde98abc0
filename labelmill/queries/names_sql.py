"""DuckDB SQL equivalents of the name queries that do not need a similarity score."""

from labelmill.schemas import PREDICTION_FIELDS

UNIQUE_COLLECTORS = """
SELECT id, recordedby FROM name_catalogue QUALIFY count(*) OVER (PARTITION BY recordedby) = 1
"""

_NAME = r"trim(lower(regexp_replace(recordedby, '[^\p{L}\p{N}_]', ' ', 'g')), ' ')"

CATALOGUE_GAPS = f"""
WITH typed AS (SELECT occid, recordedby, {_NAME} AS name FROM occurrences),
entries AS (SELECT {_NAME} AS name, count(*) OVER (PARTITION BY recordedby) = 1 AS is_choice FROM name_catalogue),
usual AS (
    SELECT name, recordedby AS usual_spelling FROM typed GROUP BY name, recordedby
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(DISTINCT occid) DESC, recordedby) = 1
),
gaps AS (
    SELECT name, (SELECT count(*) FROM entries e WHERE e.name = t.name) AS n_entries, count(DISTINCT occid) AS n_records
    FROM typed t WHERE name <> '' AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.name = t.name AND is_choice)
    GROUP BY name
)
SELECT name, if(n_entries = 0, 'absent', 'repeated') AS reason, n_entries, n_records, usual_spelling
FROM gaps JOIN usual USING (name)
"""

_METHOD_COMPARISONS = " UNION ALL ".join(
    f"""SELECT {index} AS place, '{method}' AS method, count(*) AS n_compared,
               count(*) FILTER (lower(trim({method}, ' ')) = lower(trim(recordedby, ' '))) AS n_correct
        FROM occurrences WHERE trim({method}, ' ') <> '' AND trim(recordedby, ' ') <> ''"""
    for index, method in enumerate(PREDICTION_FIELDS)
)

GUESS_ACCURACY = f"""
WITH scored AS (SELECT *, n_correct / nullif(n_compared, 0) AS accuracy FROM ({_METHOD_COMPARISONS}))
SELECT method, n_compared, n_correct, n_compared - n_correct AS n_incorrect, accuracy,
       (accuracy > 0) IS TRUE AND row_number() OVER (ORDER BY accuracy DESC NULLS LAST, place) = 1 AS is_best
FROM scored
"""
