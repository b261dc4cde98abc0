"""DuckDB SQL equivalent of the word table deduplication. The file parsing queries cannot be expressed in SQL."""

from labelmill.schemas import WORDS

DEDUPLICATED_WORDS = f"""
SELECT min(id) AS id, occid, filename, processed, word_id, text, count(*) AS n_copies
FROM ocr_words w
WHERE processed IS DISTINCT FROM 1
   OR NOT EXISTS (SELECT 1 FROM ocr_words done WHERE done.occid = w.occid AND done.processed = 2)
GROUP BY {", ".join(WORDS.names[1:])}
"""
