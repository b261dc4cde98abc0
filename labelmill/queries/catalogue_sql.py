"""DuckDB SQL reference implementations of the catalogue queries, over views named after the tables."""

from labelmill.schemas import (
    FIELD_VERSIONS,
    LABEL_FIELDS,
    RECORDS,
    SOURCE_RECORDS,
    TRANSCRIBED_FIELDS,
)

_DELIVERED_URLS = """
SELECT CAST(id_biodiversity_work AS varchar) AS occid, count(*) AS n_images,
       min(source_bkp) FILTER (id_biodiversity_work IS NOT NULL) AS originalurl
FROM source_images GROUP BY 1
"""

DELIVERY_INVENTORY = f"""
WITH records AS (
    SELECT CAST(id_biodiversity_work AS varchar) AS occid, count(*) AS n_records,
           min(specimen_id_wk) AS catalognumber
    FROM source_records GROUP BY 1
)
SELECT coalesce(r.occid, i.occid) AS occid, coalesce(n_records, 0) AS n_records,
       coalesce(i.n_images, 0) AS n_images, coalesce(i.n_images, 0) AS n_rawlabels, catalognumber, originalurl
FROM records r FULL JOIN ({_DELIVERED_URLS}) i ON r.occid IS NOT DISTINCT FROM i.occid
"""

_DELIVERED_VALUES = ", ".join(
    name if name in SOURCE_RECORDS.names else f"CAST(NULL AS varchar) AS {name}"
    for name in RECORDS.names[3:]
)

DELIVERED_RECORDS = f"""
SELECT CAST(id_biodiversity_work AS varchar) AS occid, CAST(NULL AS varchar) AS processingstatus,
       specimen_id_wk AS catalognumber, {_DELIVERED_VALUES}
FROM source_records
"""

_MERGE_COLUMNS = ["catalognumber", *SOURCE_RECORDS.names[2:]]

MERGED_RECORDS = f"""
WITH delivered AS (SELECT DISTINCT * FROM ({DELIVERED_RECORDS}) WHERE occid IS NOT NULL),
accepted AS (SELECT * FROM delivered QUALIFY count(*) OVER (PARTITION BY occid) = 1),
merged AS (
    SELECT o.* REPLACE ({", ".join(f"if(a.occid IS NULL, o.{name}, a.{name}) AS {name}" for name in _MERGE_COLUMNS)}),
           CASE WHEN a.occid IS NULL THEN if(o.occid IN (SELECT occid FROM delivered), 'conflict', 'unchanged')
                WHEN {" OR ".join(f"o.{name} IS DISTINCT FROM a.{name}" for name in _MERGE_COLUMNS)} THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM occurrences o LEFT JOIN accepted a ON o.occid = a.occid
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM accepted ANTI JOIN occurrences USING (occid)
)
SELECT occid, processingstatus, catalognumber, [{", ".join(map(", ".join, FIELD_VERSIONS.values()))}] AS versions,
       {", ".join(LABEL_FIELDS)}, action
FROM merged
"""

_NON_BLANK_VERSIONS = {
    f: f"list_filter([{', '.join(FIELD_VERSIONS[f])}], lambda v: trim(v, ' ') <> '')"
    for f in TRANSCRIBED_FIELDS
}
_FILL_CONDITIONS = {
    field: f"coalesce(trim({field}, ' '), '') = '' AND len({versions}) > 0"
    for field, versions in _NON_BLANK_VERSIONS.items()
}
_CONFLICT_CONDITIONS = [
    f"list_unique(list_transform({versions}, lambda v: lower(trim(v, ' ')))) > 1"
    for versions in _NON_BLANK_VERSIONS.values()
]

FILLED_LABEL_FIELDS = f"""
SELECT occid, catalognumber, {", ".join(f"if({_FILL_CONDITIONS[f]}, {_NON_BLANK_VERSIONS[f]}[1], {f}) AS {f}" for f in TRANSCRIBED_FIELDS)},
       {" + ".join(f"({condition})::int" for condition in _FILL_CONDITIONS.values())} AS n_filled,
       {" + ".join(f"({condition})::int" for condition in _CONFLICT_CONDITIONS)} AS n_disputed
FROM (SELECT * FROM occurrences UNION ALL BY NAME {DELIVERED_RECORDS})
"""

REFRESHED_IMAGE_URLS = f"""
SELECT i.imgid, CASE WHEN d.occid IS NULL THEN i.originalurl ELSE d.originalurl END AS originalurl,
       i.url, i.occid, d.occid IS NOT NULL AS matched,
       d.occid IS NOT NULL AND d.originalurl IS DISTINCT FROM i.originalurl AS changed
FROM images i LEFT JOIN ({_DELIVERED_URLS}) d ON i.occid = d.occid
"""

CANDIDATE_RECORDS = """
SELECT nullif(scan.originalurl, scan.url) AS url, rawlabels.rawstr, record.*
FROM occurrences record JOIN images scan USING (occid) JOIN rawlabels USING (imgid)
WHERE record.processingstatus IS DISTINCT FROM 'unprocessed'
"""

PENDING_RECORDS = f"""
WITH chosen AS (
    SELECT occid, catalognumber, url, string_split(url, '/')[-1] AS filename
    FROM ({CANDIDATE_RECORDS}) c
    WHERE NOT EXISTS (SELECT 1 FROM ocr_words w WHERE w.occid = c.occid)
    QUALIFY row_number() OVER (PARTITION BY occid ORDER BY url NULLS LAST, catalognumber NULLS LAST) = 1
)
SELECT *, 'hocr/' || string_split(filename, '.')[1] || '.hocr' AS hocr_path,
       EXISTS (SELECT 1 FROM ocr_words w WHERE w.filename = c.filename)
       OR EXISTS (SELECT 1 FROM chosen o WHERE o.filename = c.filename AND o.occid < c.occid) AS name_taken
FROM chosen c
"""

ALL_WORDS = "SELECT * FROM ocr_words"

RECORD_STAGES = f"""
WITH counted AS (
    SELECT occid, bool_and(processingstatus IS NOT DISTINCT FROM 'unprocessed') AS held,
           (SELECT count(*) FROM images i WHERE i.occid = o.occid) AS n_images,
           (SELECT count(*) FROM ocr_words w WHERE w.occid = o.occid AND processed = 2) AS n_words,
           (SELECT count(*) FROM ocr_words w WHERE w.occid = o.occid AND processed = 1) AS n_markers
    FROM occurrences o WHERE occid IS NOT NULL GROUP BY occid
)
SELECT occid,
       CASE WHEN n_words > 0 THEN 'read'
            WHEN occid IN (SELECT occid FROM ocr_words) THEN 'claimed'
            WHEN occid IN (SELECT occid FROM ({CANDIDATE_RECORDS})) THEN 'pending'
            WHEN held THEN 'held'
            WHEN n_images = 0 THEN 'no_image'
            ELSE 'no_rawlabel' END AS stage,
       n_images, n_words, n_markers
FROM counted
"""

BROKEN_LINKS = """
SELECT problem, key_value, count(*) AS n_rows FROM (
    SELECT 'repeated_record' AS problem, occid AS key_value FROM occurrences
    WHERE occid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY occid) > 1
    UNION ALL SELECT 'record_without_key', occid FROM occurrences WHERE occid IS NULL
    UNION ALL SELECT 'image_without_record', occid FROM images ANTI JOIN occurrences USING (occid)
    UNION ALL SELECT 'word_without_record', occid FROM ocr_words ANTI JOIN occurrences USING (occid)
    UNION ALL SELECT 'image_without_rawlabel', imgid::varchar FROM images ANTI JOIN rawlabels USING (imgid)
    UNION ALL SELECT 'rawlabel_without_image', imgid::varchar FROM rawlabels ANTI JOIN images USING (imgid)
) GROUP BY ALL
"""

FILE_NAME_COLLISIONS = f"""
WITH named AS (
    SELECT occid, url, string_split(url, '/')[-1] AS filename FROM ({CANDIDATE_RECORDS}) WHERE url IS NOT NULL
)
SELECT string_split(filename, '.')[1] AS stem, count(DISTINCT url) AS n_urls,
       count(DISTINCT filename) AS n_filenames, count(DISTINCT occid) AS n_records, min(url) AS first_url
FROM named GROUP BY 1 HAVING n_urls > 1
"""
