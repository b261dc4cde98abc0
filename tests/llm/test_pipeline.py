"""The corpus pipeline from end to end. The planted documents are made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from labelmill.llm.mixing import plan_mix
from labelmill.llm.queries import TRAINING_MIX
from labelmill.sources.stores import Folder
from tests.helpers import (
    Crash,
    assert_same_rows,
    crash_before_publishing,
    lookup,
    select_columns,
    collect_rows,
    stored_rows,
)
from tests.llm import test_line_dedup, test_packing, test_simhash
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    random_text,
)


def test_each_stage_acts_on_what_the_one_before_kept_also_after_a_stop(
    spark, tiny_tables, tmp_path, tokenizer_file
):
    rows = [tuple(row.values())[:4] for row in stored_rows(tiny_tables, "documents")]
    _, longest, lang, source = max(rows, key=lambda row: len(row[1]))
    rewrapped = " ".join(longest.split())
    rows += [
        (-2, rewrapped, lang, source),
        (-1, rewrapped.replace(" ", "  ", 1), lang, source),
    ]
    rows += [
        (9001, "1234 5678", "en", source),
        (9002, random_text(1, 300, "αβγδεζηθικλμνξοπρστυ"), None, source),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    stored = Folder(spark, f"{tmp_path}/stages")
    with pytest.raises(Crash), crash_before_publishing("source_mixing"):
        corpus_pipeline.run(spark, str(tmp_path), stored.root)
    packed = collect_rows(corpus_pipeline.run(spark, str(tmp_path), stored.root))
    known, cleaned, distinct, mixed = (
        collect_rows(stored.read(name)) for name, _ in corpus_pipeline.STAGES[:-1]
    )

    texts = lookup(known, "doc_id", "text")
    assert not {9001, 9002} & set(texts) and len(texts) >= 0.98 * (len(rows) - 2)
    texts = test_line_dedup.brute_force(texts)
    assert lookup(cleaned, "doc_id", "text") == texts
    firsts = test_simhash.brute_force(
        {doc_id: test_simhash.simhash(text) for doc_id, text in texts.items()}
    )
    assert firsts[-1] == -2 and lookup(distinct, "doc_id", "text") == {
        n: texts[n] for n in firsts.values()
    }

    words_before, words_after = (
        sum(len(row["text"].split()) for row in stage) for stage in (distinct, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05) and all(
        row in distinct for row in mixed
    )
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    expected = test_packing.expected_pieces(
        [(row["doc_id"], row["text"]) for row in mixed], tokenizer_file
    )
    assert_same_rows(select_columns(packed, *test_packing.PIECE_COLUMNS), expected)
    assert test_packing.count_valid_sequences(packed)


def test_bytes_that_are_not_utf8_stop_no_stage(spark, tmp_path):
    corrupted = "concat(string(id), ' made up, corrupted for this test: ', string(X'FFC328')) AS text"
    docs = spark.range(3).selectExpr(
        "id AS doc_id", corrupted, "'en' AS lang", "'web' AS source"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 3


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES],
    ids=lambda stage: stage.__name__,
)
def test_every_stage_takes_odd_rows_and_no_rows(
    spark, tiny_tables, output, tokenizer_file, stage
):
    docs = edge_case_documents(spark)
    some = output.create("some", stage(spark, docs, tiny_tables))
    none = output.create("none", stage(spark, docs.limit(0), tiny_tables))
    assert none.count() == 0
    if stage is corpus_pipeline.pack_sequences:
        pieces = test_packing.expected_pieces(EDGE_CASE_ROWS, tokenizer_file)
        assert_same_rows(some.select(*test_packing.PIECE_COLUMNS), pieces)
        return

    def mixed() -> list[tuple]:
        planned = plan_mix(docs, TRAINING_MIX).filter("size > 0").collect()
        return [
            (row.doc_id, EDGE_CASE_TEXTS[row.doc_id])
            for row in planned
            for _ in range(int(row.taken / row.size + 0.5))
        ]

    expected = {
        corpus_pipeline.keep_known_languages: lambda: [
            row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
        ],
        corpus_pipeline.drop_repeated_lines: lambda: (
            test_line_dedup.brute_force(EDGE_CASE_TEXTS) | {3: None}
        ).items(),
        corpus_pipeline.drop_near_duplicates: lambda: [
            (doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in (-6, 1, 2, 3)
        ],
        corpus_pipeline.mix_sources: mixed,
    }
    assert Counter(map(tuple, some.select("doc_id", "text").collect())) == Counter(
        list(expected[stage]())
    )
    assert some.dtypes == none.dtypes == docs.dtypes
