"""Tokenising and packing. The texts are made up for the tests."""

import math
import os
import random
import zlib
from itertools import combinations, groupby, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labelmill.llm import packing, queries, tokens, word_cache
from labelmill.session import create_local_df
from tests.helpers import (
    assert_same_rows,
    select_columns,
    collect_rows,
    settings,
    stored_rows,
)
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows, tokenizer_file: str) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            pieces.append(
                dict(
                    zip(
                        PIECE_COLUMNS,
                        (
                            doc_id,
                            piece,
                            start,
                            len(piece_tokens),
                            zlib.crc32(piece_tokens),
                        ),
                    )
                )
            )
    return pieces


def count_valid_sequences(pieces: list[dict], capacity: int = 4096) -> int:
    ordered = sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))
    sequences = [
        list(group) for _, group in groupby(ordered, lambda piece: piece["sequence_id"])
    ]
    for sequence in sequences:
        ends = [piece["offset"] + piece["length"] for piece in sequence]
        assert [piece["offset"] for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


def test_query_matches_tokenizer_and_uses_minimum_sequence_count(
    spark, tables, tokenizer_file
):
    actual = collect_rows(queries.packed_sequences(spark, tables))
    input_rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(tables, "documents")
    ]
    assert_same_rows(
        select_columns(actual, *PIECE_COLUMNS),
        expected_pieces(input_rows, tokenizer_file),
    )
    assert count_valid_sequences(actual) == math.ceil(
        sum(piece["length"] for piece in actual) / 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_uncached_tokenizer_with_tiny_cache(
    tokenizer_file, monkeypatch, name
):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 6)
    monkeypatch.setattr(word_cache, "MAX_IDS", 300)
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_file), name))
    caching_tokenizer = tokens._CachingTokenizer(tokenizer.to_str())
    rng = random.Random(4)
    fragments = [
        *" \t\n\r\v\f\x1c\x85\xa0\u0301'sΣİe1.漢🌵\0",
        "  ",
        "<|endoftext|>",
        "'ll",
        " fourteenletter",
    ]
    latin_chars = [*map(chr, range(0x250)), *" .,!" * 30]
    assert (caching_tokenizer._cache is None) == name.startswith("byte")
    for _ in range(400):
        alphabet = rng.choice([fragments, latin_chars])
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 12)))
            for _ in range(rng.choice([1, 5, 50]))
        ]
        ids, offsets = caching_tokenizer.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_tokens.tolist() for text_tokens in np.split(ids, offsets[1:-1])
        ] == expected


@given(st.lists(st.integers(1, 20), min_size=1, max_size=25))
def test_local_search_stops_at_lower_bound_or_local_optimum(sizes):
    lengths = np.array(sizes)
    bins = packing.refine_packing([[piece] for piece in range(len(sizes))], lengths, 20)
    assert (
        sorted(sum(bins, [])) == list(range(len(sizes)))
        and max(lengths[pieces].sum() for pieces in bins) <= 20
    )
    for target_bin, source_bin in (
        permutations(bins, 2) if len(bins) > math.ceil(sum(sizes) / 20) else ()
    ):
        target_load = lengths[target_bin].sum()
        source_load = lengths[source_bin].sum()
        outgoing_sizes = [
            sum(subset)
            for count in range(3)
            for subset in combinations(lengths[target_bin], count)
        ]
        for delta in (
            incoming - outgoing
            for incoming in lengths[source_bin]
            for outgoing in outgoing_sizes
        ):
            new_loads = np.array([target_load + delta, source_load - delta])
            assert (
                new_loads.max() > 20
                or new_loads @ new_loads <= target_load**2 + source_load**2
            )


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    assert (
        len(packing.best_fit_decreasing(lengths, 10)) == 3
        and len(packing.pack(lengths, 10)) == 2
    )
    lengths = np.random.default_rng(5).integers(900, 1900, 1500)
    assert len(packing.pack(lengths, 4096)) < 0.96 * len(
        packing.best_fit_decreasing(lengths, 4096)
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="length"):
        packing.pack(np.array([11]), 10)


def test_packs_duplicate_pieces_across_many_pools(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(packing, "PIECES_PER_POOL", 200)
    pieces = spark.range(6000).selectExpr(
        "id % 2 * id AS doc_id", "0 AS piece", "id % 2 * id % 97 + 1 AS length"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        packed = collect_rows(
            packing.pack_pieces(pieces.selectExpr("*", "'stale' AS offset"), 100)
        )
    assert_same_rows(select_columns(packed, *pieces.columns), pieces)
    assert (
        count_valid_sequences(packed, 100)
        < 1.03 * sum(piece["length"] for piece in packed) / 100
    )


def test_assembled_sequences_preserve_token_ids(spark, tokenizer_file):
    texts = [random_text(n, 20 * n) for n in range(40)]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences = packing.assemble_sequences(
        queries.pack_documents(documents(spark, enumerate(texts)))
    ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(40)
    )
    for row in sequences:
        expected = [
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
            for doc_id in row.doc_ids
        ]
        assert [
            ids.tolist()
            for ids in np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        ] == expected


def test_handles_edge_case_rows_column_name_collisions_and_pieces_at_capacity(
    spark, tokenizer_file
):
    boundary_rows = [(10, "a " * 4095), (11, "a " * 4096)]
    actual = collect_rows(
        queries.pack_documents(
            edge_case_documents(spark).unionByName(
                documents(spark, boundary_rows), True
            )
        )
    )
    assert_same_rows(
        select_columns(actual, *PIECE_COLUMNS),
        expected_pieces(EDGE_CASE_ROWS + boundary_rows, tokenizer_file),
    )
    assert count_valid_sequences(actual)


def test_handles_empty_input(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()


def test_assembles_sequences_from_edge_case_pieces(spark):
    rows = [(7, 2, None, 1, b"cccc"), (7, 0, 1, 1, b"aaaa"), (7, 1, 1, 1, b"aaaa")]
    packed = create_local_df(
        spark,
        rows,
        "sequence_id long, offset long, doc_id long, length long, token_ids binary",
    )
    extra_columns_df = with_clashing_columns(
        spark.range(1).selectExpr("id AS members")
    ).drop(*packed.columns)
    assert [
        tuple(row)
        for row in packing.assemble_sequences(packed.join(extra_columns_df)).collect()
    ] == [(7, 3, b"aaaaaaaacccc", [1, 1, None], [0, 1, 2])]
    assert packing.assemble_sequences(packed.limit(0)).isEmpty()
