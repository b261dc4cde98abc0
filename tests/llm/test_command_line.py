"""Running corpus jobs from the command line. Texts, chat turns and addresses are made up for the tests."""

import gzip

import numpy as np
import pytest
from tokenizers import Tokenizer

from labelmill.llm import queries_sql
from labelmill.llm.cli import main
from labelmill.llm.tokens import TOKEN_DTYPE
from labelmill.llm.warc import describe_captures
from labelmill.llm.warc_files import read_warc_files
from labelmill.session import create_local_df
from labelmill.sources.stores import Folder
from tests.helpers import assert_same_rows, lookup, drop_columns
from tests.llm.helpers import run_corpus_sql, documents, random_text


def run(job: str, source: Folder, *args: str) -> Folder:
    """Run a CLI job on ``source`` and return its output folder."""
    target = source.subfolder(job)
    main([job, source.root, target.root, *args])
    return target


def test_writes_result_under_query_name(spark, tiny_tables, output):
    main(["query", "exact_duplicates", tiny_tables, output.root])
    assert_same_rows(
        output.read("exact_duplicates"),
        run_corpus_sql(tiny_tables, queries_sql.EXACT_DUPLICATE_GROUPS),
    )


def test_chained_jobs_turn_documents_into_packed_sequences(
    spark, output, tokenizer_file
):
    text_a, text_b, spam_text = (
        random_text(seed, 60).replace("\n", " ") for seed in range(3)
    )
    texts = [
        f"{text_a}\nA SHARED FOOTER",
        f"{text_a}\na shared footer",
        f"{text_b}\na shared footer",
        text_b.replace(" ", "  "),
    ]
    rows = [(doc_id, text, "aa", "books") for doc_id, text in enumerate(texts)] + [
        (4, spam_text, "aa", "spam")
    ]
    output.create("documents", documents(spark, rows))

    deduplicated = run(
        "drop-near-copies", run("drop-repeated-lines", run("drop-copies", output))
    )
    assert lookup(deduplicated.read("documents"), "doc_id", "text") == {
        1: texts[1],
        2: text_b,
        4: spam_text,
    }
    mixed = run("mix", deduplicated, "books=1", "--budget", "2")
    (sequence,) = run("pack", mixed, tokenizer_file, "7").read("sequences").collect()
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch(
        [texts[1], text_b], add_special_tokens=False
    )
    expected = [
        token for doc_id in sequence.doc_ids for token in [*encoded[doc_id - 1].ids, 7]
    ]
    assert sorted(sequence.doc_ids) == [1, 1, 2, 2]
    assert np.frombuffer(sequence.token_ids, TOKEN_DTYPE).tolist() == expected
    with pytest.raises(SystemExit, match="already holds documents"):
        run("drop-copies", output)


def test_saved_language_model_filters_unseen_documents(spark, output):
    training_folder = output.subfolder("labelled")
    model_path = f"{output.root}/model"
    rows = [
        (n, random_text(n, 40, alphabet), alphabet)
        for n in range(100)
        for alphabet in ("abcdef", "uvwxyz")
    ]
    training_folder.create("documents", documents(spark, rows))
    main(
        ["learn-languages", training_folder.root, model_path, "--max-passages", "3000"]
    )
    output.create(
        "documents",
        documents(
            spark,
            enumerate(
                [random_text(900, 40, "uvwxyz"), random_text(901, 40, "αβγ"), "42"]
            ),
        ),
    )
    assert [
        row.doc_id
        for row in run("keep-languages", output, model_path).read("documents").collect()
    ] == [0]


def test_loss_mask_covers_specified_roles(spark, output):
    turns = [(1, 0, "user", "Hello"), (1, 1, "bot", "Good day")]
    output.create(
        "conversations",
        create_local_df(
            spark, turns, "conv_id long, turn long, role string, text string"
        ),
    )
    (formatted,) = run("format-chats", output, "--roles", "bot").read("chats").collect()
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "Good day"
    ]


def test_detects_changes_between_stored_fingerprints(spark, output):
    fingerprint_paths = []
    for name, texts in {
        "old": ["Same.", "Before."],
        "new": ["Same.", "After.", "More."],
    }.items():
        output.subfolder(name).create("documents", documents(spark, enumerate(texts)))
        fingerprint_paths.append(run("fingerprint", output.subfolder(name)).root)
    main(["find-changes", *fingerprint_paths, output.root])
    assert lookup(output.read("changes"), "doc_id", "change") == {1: "edited", 2: "new"}


def test_filters_pages_by_url_rules_and_labels(spark, output):
    urls = [
        "http://casino.example/",
        "http://casino.example/help/",
        "http://museum.example/",
        "http://museum.test/",
    ]
    output.create(
        "pages", create_local_df(spark, enumerate(urls), "page_id long, url string")
    )
    labelled_urls = [(urls[0], True), (urls[2], False)]
    output.create(
        "labelled_urls",
        create_local_df(spark, labelled_urls, "url string, blocked boolean"),
    )
    filtered_df = run(
        "filter-urls", output, "--allow", "casino.example/help/", "--block", "test"
    ).read("pages")
    assert sorted(row.page_id for row in filtered_df.collect()) == [1, 2]


def test_warc_export_import_round_trip_preserves_pages(spark, tiny_tables, tmp_path):
    main(["archive-pages", tiny_tables, f"{tmp_path}/first"])
    main(["export-warc", f"{tmp_path}/first", f"{tmp_path}/sent"])
    main(["import-warc", f"{tmp_path}/sent", f"{tmp_path}/second"])
    main(["export-warc", f"{tmp_path}/second", f"{tmp_path}/returned"])
    exported, reexported = (
        [gzip.decompress(file.read_bytes()) for file in (tmp_path / name).iterdir()]
        for name in ("sent", "returned")
    )
    assert all(content in b"".join(reexported) for content in exported)
    captures_df = describe_captures(read_warc_files(spark, f"{tmp_path}/returned"))
    assert_same_rows(
        drop_columns(captures_df, "url"),
        run_corpus_sql(tiny_tables, queries_sql.PAGE_CAPTURES),
    )


def test_seal_decontaminate_audit_and_mine_phrases_end_to_end(spark, output, capsys):
    benchmark_text = random_text(1, 15)
    texts = [f"Santa Marta. {random_text(n, 40)}" for n in range(2, 6)]
    output.create(
        "documents",
        documents(
            spark,
            enumerate([benchmark_text, f"{texts[0]} {benchmark_text}", *texts[1:]]),
        ),
    )
    output.create(
        "benchmark",
        create_local_df(spark, [(1, benchmark_text)], "item_id long, text string"),
    )
    manifest = run("seal", output)
    decontaminated = run("decontaminate", output, output.root)
    audit_df = run("audit", decontaminated, manifest.root).read("audit")
    assert lookup(audit_df, "doc_id", "finding") == {
        0: "missing",
        1: "changed",
        2: "intact",
        3: "intact",
        4: "intact",
    }
    assert audit_df.first().root in capsys.readouterr().out
    collocations_df = run("mine-phrases", decontaminated, "--min-count", "3").read(
        "collocations"
    )
    assert lookup(collocations_df, "phrase", "a") == {"santa marta": 4}
    main(
        ["compare-seals", manifest.root, run("seal", decontaminated).root, output.root]
    )
    assert lookup(output.read("changes"), "doc_id", "change") == {
        0: "removed",
        1: "changed",
    }
