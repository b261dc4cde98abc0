"""Declared schemas of the tables that the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of a catalogue record. Each is stored in four versions.
CATALOGUE_FIELDS = (
    "recordedby",
    "verbatimeventdate",
    "identifiedby",
    "dateidentified",
    "family",
    "scientificname",
    "recordnumber",
    "country",
    "stateprovince",
    "county",
    "locality",
    "verbatimlatitude",
    "verbatimlongitude",
    "lifestage",
    "habitat",
    "individualcount",
)

# Column name suffix of each version, in the same order as ``FIELD_VERSIONS``.
VERSION_SUFFIXES = ("wk", "wk_o", "bkp", "pda")

# Fields whose fourth version is not named <field>_pda.
_PDA_COLUMN_OVERRIDES = {
    "recordedby": "recorded_by_pda",
    "verbatimeventdate": "verbatim_event_date_pda",
    "recordnumber": "record_number_pda",
    "stateprovince": "state_province_pda",
    "verbatimlatitude": "verbatim_latitude_pda",
    "verbatimlongitude": "verbatim_longitude_pda",
    "lifestage": "life_stage_pda",
}

FIELD_VERSIONS = {
    field: (
        f"{field}_wk",
        f"{field}_wk_o",
        f"{field}_bkp",
        _PDA_COLUMN_OVERRIDES.get(field, f"{field}_pda"),
    )
    for field in CATALOGUE_FIELDS
}

# Catalogue fields that are not included in the source records.
_FIELDS_NOT_IN_SOURCE = ("recordnumber", "stateprovince", "county")

# Fields manually transcribed from the specimen label.
TRANSCRIBED_FIELDS = (
    "family",
    "recordedby",
    "verbatimeventdate",
    "recordnumber",
    "country",
    "stateprovince",
    "county",
    "verbatimlatitude",
    "verbatimlongitude",
    "lifestage",
)

# Collector predictions produced by external systems.
PREDICTION_FIELDS = ("rcby_rf", "rcby_svm", "rcby_nn", "rcby_knn", "rcby_log")

# The record columns that words are matched against by default.
LABEL_FIELDS = (*TRANSCRIBED_FIELDS, *PREDICTION_FIELDS)

HOCR_LEVELS = ("area", "line", "word")
BOX_EDGES = ("x0", "y0", "x1", "y1")
ELEMENT_IDS = tuple(f"{level}_id" for level in HOCR_LEVELS)
BOX_COLUMNS = tuple(f"{level}_{edge}" for level in HOCR_LEVELS for edge in BOX_EDGES)
CORNER_COLUMNS = tuple(
    f"{level}_{edge}" for level in HOCR_LEVELS for edge in ("x0", "y0")
)
SCALED_COLUMNS = tuple(f"scaled_{corner}" for corner in CORNER_COLUMNS)

# Values of ``processed`` in the word table.
STATUS_MARKER = 1
STATUS_WORD = 2

# Maximum widths of the word table's string columns in relational databases, in characters.
WORD_COLUMN_WIDTHS = {
    "occid": 22,
    "catalognumber": 9,
    "filename": 40,
    "area_id": 12,
    "line_id": 12,
    "word_id": 12,
    "text": 107,
}


def _columns(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _texts(*names: str) -> list[StructField]:
    return _columns(StringType(), *names)


def _version_columns(without: tuple[str, ...] = ()) -> list[str]:
    return [
        name
        for field in CATALOGUE_FIELDS
        if field not in without
        for name in FIELD_VERSIONS[field]
    ]


SOURCE_RECORDS = StructType(
    _columns(LongType(), "id_biodiversity_work")
    + _texts("specimen_id_wk", *_version_columns(without=_FIELDS_NOT_IN_SOURCE))
)
SOURCE_IMAGES = StructType(
    _columns(LongType(), "id_biodiversity_work") + _texts("source_bkp")
)
RECORDS = StructType(
    _texts(
        "occid", "processingstatus", "catalognumber", *_version_columns(), *LABEL_FIELDS
    )
)
IMAGES = StructType(
    _columns(LongType(), "imgid") + _texts("originalurl", "url", "occid")
)
RAW_LABELS = StructType(_columns(LongType(), "imgid") + _texts("rawstr"))
WORDS = StructType(
    _columns(LongType(), "id")
    + _texts("occid", "catalognumber", "filename")
    + _columns(IntegerType(), "processed", "x", "y")
    + _texts(*ELEMENT_IDS, "text")
    + _columns(DoubleType(), *BOX_COLUMNS)
)
HOCR_FILES = StructType(
    _texts("path") + _columns(TimestampType(), "modified") + _texts("hocr")
)
IMAGE_FILES = StructType(
    _texts("path")
    + _columns(TimestampType(), "modified")
    + _columns(BinaryType(), "content")
)
NAME_CATALOGUE = StructType(_columns(LongType(), "id") + _texts("recordedby"))
NAME_QUERIES = StructType(_texts("occid", "array_to_string"))

TABLES = {
    "source_records": SOURCE_RECORDS,
    "source_images": SOURCE_IMAGES,
    "occurrences": RECORDS,
    "images": IMAGES,
    "rawlabels": RAW_LABELS,
    "ocr_words": WORDS,
    "hocr_files": HOCR_FILES,
    "image_files": IMAGE_FILES,
    "name_catalogue": NAME_CATALOGUE,
    "name_queries": NAME_QUERIES,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_type}"
        for field in expected
        if (actual_type := actual_types.get(field.name.lower(), "missing"))
        != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{table_name} does not fit its declared schema: {'; '.join(mismatches)}"
        )
