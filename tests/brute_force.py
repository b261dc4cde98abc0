"""Brute-force reference implementations for logic that SQL cannot express. They share no logic with the library."""

from __future__ import annotations

import functools
import re
from collections import Counter
from difflib import SequenceMatcher
from fractions import Fraction
from html.parser import HTMLParser

from labelmill.queries.catalogue_sql import PENDING_RECORDS
from labelmill.schemas import BOX_COLUMNS, ELEMENT_IDS, WORDS
from tests.helpers import run_sql, stored_rows


class Element:
    def __init__(self, tag: str = "", attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def find(self, name: str) -> list[Element]:
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (
                    name in (child.attributes.get("class") or "").split()
                ) + child.find(name)
        return matches

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def box(self) -> list[float | None]:
        values = (
            (self.attributes.get("title") or "")
            .partition("bbox ")[2]
            .partition(";")[0]
            .split()[:4]
        )
        is_valid = len(values) == 4 and all(
            re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)", v) for v in values
        )
        return [float(value) for value in values] if is_valid else [None] * 4


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(element := Element(tag, attrs))
        if tag not in ("br", "meta", "img", "hr"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


@functools.cache
def tree(document: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(document)
    builder.close()
    return builder.open[0]


def _area_line_word_triples(document: str) -> list[tuple[Element, Element, Element]]:
    areas = tree(document).find("ocr_carea")
    return [
        (area, line, word)
        for area in areas
        for line in area.find("ocr_line")
        for word in line.find("ocrx_word")
    ]


def parse_words(document: str) -> list[dict]:
    return [
        dict(zip(ELEMENT_IDS, (element.attributes.get("id") for element in triple)))
        | {"text": triple[2].text()}
        | dict(zip(BOX_COLUMNS, (edge for element in triple for edge in element.box())))
        for triple in _area_line_word_triples(document)
    ]


def parse_pages(document: str) -> list[dict]:
    pages = []
    for page_no, page in enumerate(tree(document).find("ocr_page"), start=1):
        x0, y0, x1, y1 = page.box()
        width, height = (None, None) if x0 is None else (x1 - x0, y1 - y0)
        pages.append(
            {
                "page_no": page_no,
                "page_id": page.attributes.get("id"),
                "width": width,
                "height": height,
            }
        )
    return pages


def verdict(document: str) -> dict:
    words = parse_words(document)
    num_malformed = sum(None in word.values() for word in words)
    skipped_words = set(tree(document).find("ocrx_word")) - {
        triple[2] for triple in _area_line_word_triples(document)
    }
    status = "no_words" if not words else "malformed" if num_malformed else "ok"
    return {
        "status": status,
        "n_words": len(words),
        "n_bad": num_malformed,
        "n_skipped": len(skipped_words),
    }


def ingest_status(record: dict, documents: dict[str, str]) -> str:
    if record["url"] is None:
        return "no_url"
    if record["name_taken"]:
        return "name_taken"
    return (
        verdict(documents[record["hocr_path"]])["status"]
        if record["hocr_path"] in documents
        else "no_file"
    )


def load_documents(folder: str) -> dict[str, str]:
    return {file["path"]: file["hocr"] for file in stored_rows(folder, "hocr_files")}


def ingested_rows(folder: str, wait_for_files: bool = False) -> list[dict]:
    """Return the rows, without IDs, that ingesting all pending records adds to the word table."""
    documents = load_documents(folder)
    null_row = dict.fromkeys(WORDS.names[1:])
    rows = []
    for record in run_sql(folder, PENDING_RECORDS):
        if ingest_status(record, documents) == "ok":
            scan_fields = {
                name: record[name] for name in ("occid", "catalognumber", "filename")
            }
            rows += [
                null_row | scan_fields | {"processed": 2} | word
                for word in parse_words(documents[record["hocr_path"]])
            ]
        elif record["hocr_path"] in documents or not wait_for_files:
            rows.append(null_row | {"occid": record["occid"], "processed": 1})
    return rows


def image_sizes(folder: str) -> dict[str, tuple[int, int]]:
    """Return image sizes by file name.

    Blank scans have no JPEG markers in their pixel data, so the last frame header belongs to the main image.
    """
    sizes = {}
    for file in stored_rows(folder, "image_files"):
        name = file["path"].removeprefix("images/")
        content = file["content"]
        frames = re.findall(
            rb"\xff[\xc0\xc2]\x00[\x0b\x11]\x08(..)(..)", content, re.DOTALL
        )
        if content.startswith(b"\x89PNG") and len(content) >= 33:
            sizes[name] = int.from_bytes(content[16:20]), int.from_bytes(content[20:24])
        elif content.startswith(b"\xff\xd8") and frames:
            sizes[name] = int.from_bytes(frames[-1][1]), int.from_bytes(frames[-1][0])
    return sizes


def with_page_sizes(words: list[dict], folder: str) -> list[dict]:
    sizes = image_sizes(folder)
    return [row | dict(zip("xy", sizes.get(row["filename"], ()))) for row in words]


def digitised_words(folder: str) -> list[dict]:
    """Return the expected word table after ingestion and page size updates. New rows have negative IDs."""
    new_rows = [
        {"id": -n} | row for n, row in enumerate(ingested_rows(folder), start=1)
    ]
    return with_page_sizes(stored_rows(folder, "ocr_words") + new_rows, folder)


def clean_text(text: str | None) -> str | None:
    return text and "".join(
        character for character in text if character not in "®©_=~}¥-<>§|*¢+)"
    )


def normalise_text(text: str | None) -> str:
    return (
        "".join(c if c.isalnum() or c == "_" else " " for c in text or "")
        .lower()
        .strip(" ")
    )


def block_ratio(text: str, name: str) -> int:
    matched_chars = sum(
        block.size
        for block in SequenceMatcher(
            None, text, name, autojunk=False
        ).get_matching_blocks()
    )
    return (
        round(Fraction(200 * matched_chars, len(text) + len(name)))
        if text and name
        else 0
    )


def lcs_length(text: str, name: str) -> int:
    row = [0] * (len(name) + 1)
    for text_char in text:
        prev_row, row = row, [0]
        for j, name_char in enumerate(name):
            row.append(
                prev_row[j] + 1
                if text_char == name_char
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def edit_distance(text: str, name: str) -> int:
    row = list(range(len(name) + 1))
    for i, text_char in enumerate(text, start=1):
        prev_row, row = row, [i]
        for j, name_char in enumerate(name):
            row.append(
                min(
                    prev_row[j] + (text_char != name_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@functools.cache
def score(scorer: str, text: str, name: str) -> int:
    if not text or not name:
        return 0
    if scorer == "subsequence":
        return round(Fraction(200 * lcs_length(text, name), len(text) + len(name)))
    if scorer == "edit":
        return round(
            100 * (1 - Fraction(edit_distance(text, name), max(len(text), len(name))))
        )
    return block_ratio(text, name)


def build_choices(entries: list[dict]) -> list[dict]:
    counts = Counter(entry["recordedby"] for entry in entries)
    unique_entries = [
        entry
        for entry in entries
        if entry["recordedby"] is not None and counts[entry["recordedby"]] == 1
    ]
    return [
        entry | {"name": normalise_text(entry["recordedby"])}
        for entry in unique_entries
    ]


def best_first(match: dict) -> tuple:
    return (
        -match["score"],
        match["collector_id"] is None,
        match["collector_id"],
        match["recordedby"],
    )


def ranked_matches(
    text: str | None, choices: list[dict], scorer: str = "ratio", cutoff: int = 40
) -> list[dict]:
    """Return all choices that score at least ``cutoff``, sorted by descending score."""
    normalised_text = normalise_text(clean_text(text))
    matches = [
        {
            "collector_id": choice["id"],
            "recordedby": choice["recordedby"],
            "score": similarity,
        }
        for choice in choices
        if (similarity := score(scorer, normalised_text, choice["name"])) >= cutoff
    ]
    return sorted(matches, key=best_first)


def best_match(
    text: str | None, choices: list[dict], scorer: str = "ratio", cutoff: int = 40
) -> dict:
    no_match = dict.fromkeys(("collector_id", "recordedby", "score"))
    return next(iter(ranked_matches(text, choices, scorer, cutoff)), no_match)


def spelling_clusters(texts: list[str | None]) -> list[dict]:
    counts = Counter(filter(None, (normalise_text(clean_text(text)) for text in texts)))
    cluster_by_spelling = {spelling: {spelling} for spelling in counts}
    candidates = [spelling for spelling in counts if len(spelling) >= 6]
    for left in candidates:
        for right in candidates:
            if (
                left < right
                and abs(len(left) - len(right)) <= 1
                and edit_distance(left, right) == 1
            ):
                merged = cluster_by_spelling[left] | cluster_by_spelling[right]
                cluster_by_spelling.update(dict.fromkeys(merged, merged))
    return [
        {
            "spelling": spelling,
            "n_rows": counts[spelling],
            "usual_spelling": min(
                cluster, key=lambda member: (-counts[member], member)
            ),
            "cluster_size": len(cluster),
            "cluster_rows": sum(counts[member] for member in cluster),
        }
        for spelling, cluster in cluster_by_spelling.items()
    ]
