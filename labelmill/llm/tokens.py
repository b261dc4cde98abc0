"""Tokenises documents and splits them into pieces that fit a training sequence."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelmill.llm.batches import Batches, map_batches, lengths_to_offsets
from labelmill.llm.documents import sanitise_utf8
from labelmill.llm.word_cache import WordCache
from labelmill.operators.partitioning import repartition_if_small

TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_LATIN_CODE_POINTS = range(0x250)
_TRAILING_PUNCTUATION = ".,;:!?"
# Per-word tokenisation is enabled only if it produces the same ids for this text as whole-text tokenisation.
_PROBE_TEXT = (
    " It's  New York,\tin 20 26!\r\n\n( ok )\v- \f'd McÉlan?! STRAßE... a; b: c. d! e? "
    + "long" * 40
)
_ESTIMATED_BYTES_PER_TOKEN = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_type: np.dtype = TOKEN_DTYPE,
) -> DataFrame:
    """Tokenise each row (``doc_id``, ``text``), append ``end_id``, and split into pieces of up to ``max_tokens`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids``, packed as ``id_type`` (little-endian uint32 by default). ``tokenizer_file`` is a JSON file for
    the ``tokenizers`` library, and only needs to exist on the driver.

    A null or empty text produces only ``end_id``, and texts are never truncated. Rows are processed independently,
    including duplicates and rows with a null id. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Batches) -> Batches:
        # Workers reuse their copy of a broadcast value across tasks, so the tokenizer's word cache persists too.
        worker_state = broadcast.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _CachingTokenizer(worker_state["definition"])
        for batch in batches:
            # A data mix puts repeated documents in adjacent rows; dictionary-encode so each is tokenised once.
            dict_encoded = batch["text"].cast(pa.string()).dictionary_encode()
            ids, offsets = worker_state["tokenizer"].encode(dict_encoded.dictionary)
            row_ids = pa.LargeListArray.from_arrays(
                offsets, ids.astype(id_type, copy=False)
            ).take(dict_encoded.indices)
            ids = row_ids.values.to_numpy()
            offsets = row_ids.offsets.to_numpy()
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    return map_batches(
        repartition_if_small(texts, "doc_id"), tokenize_batches, _PIECE_SCHEMA
    )


def smallest_token_dtype(tokenizer_file: str, end_id: int) -> np.dtype:
    """Return the smallest ``id_type`` that can hold ``end_id`` and every id in the tokenizer's vocabulary."""
    max_id = max(
        end_id,
        *Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True).values(),
    )
    return np.min_scalar_type(max_id)


def widened(pieces: pa.RecordBatch, id_type: np.dtype) -> pa.RecordBatch:
    """Upcast ``token_ids`` in rows from ``tokenize_into_pieces`` from ``id_type`` to ``TOKEN_DTYPE``."""
    ids = np.frombuffer(b"".join(pieces["token_ids"].to_pylist()), id_type).astype(
        TOKEN_DTYPE
    )
    token_ids = _to_binary_array(ids, pieces["length"].to_numpy())
    return pieces.set_column(
        pieces.schema.get_field_index("token_ids"), "token_ids", token_ids
    )


def estimate_piece_count(docs: DataFrame, max_tokens: int) -> int:
    """Estimate how many rows ``tokenize_into_pieces`` will return, without tokenising."""
    n_rows, total_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return n_rows + (total_bytes or 0) // (_ESTIMATED_BYTES_PER_TOKEN * max_tokens)


class _CachingTokenizer:
    """Produces the same ids as the wrapped tokenizer several times faster by caching the ids of each word.

    On a cache miss, a word of Latin letters is passed directly to the tokenizer's model, using the precomputed
    normalised and pre-tokenised form of each letter. If these optimisations would change the ids, as with a
    tokenizer that encodes whitespace, it falls back to tokenising whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._forms = self._tokenizer.model, _normalized_letter_map(
            self._tokenizer
        )
        self._marks = {
            mark: self._text_ids(mark) for mark in ("", *_TRAILING_PUNCTUATION)
        }
        self._cache = None
        if self._forms:
            self._plain_word = re.compile(
                f"([{''.join(map(chr, self._forms))}]+)([{_TRAILING_PUNCTUATION}]?)"
            )
            added_tokens = (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            probe = " ".join([_PROBE_TEXT, *added_tokens, *map(chr, self._forms)])
            if [
                token_id for word in probe.split() for token_id in self._word_ids(word)
            ] == self._text_ids(probe):
                self._cache = WordCache()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text within them."""
        if self._cache is None:
            ids = pa.array(
                map(self._text_ids, texts.to_pylist()), pa.large_list(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        ids, offsets = self._cache.encode(words.values, self._word_ids)
        return ids, offsets[words.offsets.to_numpy()]

    def _word_ids(self, word: str) -> list[int]:
        if match := self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(match[1].translate(self._forms))
            ] + self._marks[match[2]]
        return self._text_ids(word)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its normalised, pre-tokenised form, skipping letters that cause a word to be split."""
    letter_map = {}
    if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
        for letter in filter(str.isalpha, map(chr, _LATIN_CODE_POINTS)):
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(f"a{letter}a")
            )
            if len(parts) == 1:
                letter_map[ord(letter)] = parts[0][0][1:-1]
    return letter_map


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_ids)), n_pieces)
    piece_index = np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
    start = piece_index * max_tokens
    length = np.minimum(doc_lengths[doc_index] - start, max_tokens)
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        length,
        _to_binary_array(ids, length),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    buffers = [lengths_to_offsets(lengths) * ids.itemsize, ids]
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())
