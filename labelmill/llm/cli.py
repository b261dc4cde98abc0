"""CLI for corpus jobs. Filtering jobs write their output under the input table's name, so jobs can be chained."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labelmill.commands import build_job_parser, run_job
from labelmill.llm import (
    chat,
    exact_dedup,
    language,
    line_dedup,
    merkle,
    queries,
    simhash,
    url_filter,
    warc,
)
from labelmill.llm.archive import Archive
from labelmill.llm.collocations import CollocationRules, mine_collocations
from labelmill.llm.decontamination import (
    MAX_HIT_SHARE,
    BenchmarkIndex,
    MatchLimits,
    remove_leaks,
)
from labelmill.llm.manifest import Manifest
from labelmill.llm.mixing import Recipe, mix_documents
from labelmill.llm.packing import assemble_sequences, pack_texts
from labelmill.llm.warc_files import read_warc_files, write_warc_files
from labelmill.session import create_local_df
from labelmill.sources.stores import Folder, open_store

log = logging.getLogger(__name__)

_QUERIES = {
    query.__name__: query
    for query in (
        *(
            queries.exact_duplicates,
            queries.near_duplicates,
            queries.repeated_lines,
            queries.document_languages,
        ),
        *(queries.source_mix, queries.packed_sequences, queries.archived_pages),
        *(queries.benchmark_leaks, queries.collocations),
    )
}


def _rewrite_documents(
    spark: SparkSession,
    source: str,
    target: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    _derive_table(spark, source, "documents", target, "documents", transform)


def _derive_table(
    spark: SparkSession,
    source: str,
    in_table: str,
    target: str,
    out_table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform a table and write the result. Most operators run eagerly, so fail fast if the output exists."""
    target_store = open_store(spark, target)
    target_store.require_absent(out_table)
    target_store.create(out_table, transform(open_store(spark, source).read(in_table)))


def _drop_copies(spark: SparkSession, source: str, target: str) -> None:
    """Deduplicate documents by exact text match."""
    _rewrite_documents(spark, source, target, exact_dedup.drop_exact_duplicates)


def _drop_near_copies(
    spark: SparkSession, source: str, target: str, shingle_words: int, bits: int
) -> None:
    """Keep one document from each group of SimHash near-duplicates."""
    _rewrite_documents(
        spark,
        source,
        target,
        lambda docs: simhash.drop_near_duplicates(docs, shingle_words, bits),
    )


def _drop_repeated_lines(
    spark: SparkSession, source: str, target: str, min_chars: int
) -> None:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    _rewrite_documents(
        spark,
        source,
        target,
        lambda docs: line_dedup.drop_repeated_lines(docs, min_chars),
    )


def _decontaminate(
    spark: SparkSession,
    source: str,
    target: str,
    tests: str,
    leak_words: int,
    coverage: float,
    max_hit_share: float,
) -> None:
    """Remove benchmark passages from documents and drop heavily contaminated documents."""

    def remove_benchmark_leaks(docs: DataFrame) -> DataFrame:
        index = BenchmarkIndex(
            open_store(spark, tests).read("benchmark"),
            MatchLimits(leak_words, coverage),
        )
        return remove_leaks(docs, index, max_hit_share)

    _rewrite_documents(spark, source, target, remove_benchmark_leaks)


def _mine_phrases(
    spark: SparkSession,
    source: str,
    target: str,
    max_words: int,
    min_count: int,
    top: int,
) -> None:
    """Write the top-scoring phrases for each language to the collocations table."""
    rules = CollocationRules(max_words, min_count, top=top)
    _derive_table(
        spark,
        source,
        "documents",
        target,
        "collocations",
        lambda docs: mine_collocations(docs, rules),
    )


def _seal(spark: SparkSession, source: str, manifest: str) -> None:
    """Create a Merkle manifest of the documents and print its root hash."""
    print(Manifest.create(open_store(spark, source).read("documents"), manifest).root)


def _audit(spark: SparkSession, source: str, target: str, manifest: str) -> None:
    """Verify documents against a manifest and write each document's proof and finding to the audit table."""
    _derive_table(
        spark, source, "documents", target, "audit", Manifest(spark, manifest).audit
    )
    open_store(spark, target).read("audit").groupBy("finding").count().show()


def _learn_languages(
    spark: SparkSession, source: str, model: str, max_passages: int, seed: int
) -> None:
    """Train and save a language identifier using the documents that have a language label."""
    settings = language.TrainingSettings(max_passages=max_passages, seed=seed)
    language.train_language_model(
        open_store(spark, source).read("documents"), settings
    ).save(spark, model)


def _keep_languages(spark: SparkSession, source: str, target: str, model: str) -> None:
    """Drop the documents rejected by a saved language identifier."""
    language_model = language.LanguageModel.load(spark, model)
    _rewrite_documents(
        spark, source, target, lambda docs: language.drop_rejected(docs, language_model)
    )


def _mix(
    spark: SparkSession,
    source: str,
    target: str,
    weights: Sequence[tuple[str, float]],
    budget: float,
    max_repeats: int,
    seed: int,
) -> None:
    """Downsample or upsample documents to match the source weights. Unlisted sources are dropped."""
    config = Recipe(dict(weights), budget, max_repeats, seed=seed)
    _rewrite_documents(spark, source, target, lambda docs: mix_documents(docs, config))


def _pack(
    spark: SparkSession,
    source: str,
    target: str,
    tokenizer: str,
    end_id: int,
    tokens: int,
) -> None:
    """Tokenise documents and pack them into the sequences table."""

    def build_sequences(docs: DataFrame) -> DataFrame:
        return assemble_sequences(pack_texts(docs, tokenizer, tokens, end_id))

    _derive_table(spark, source, "documents", target, "sequences", build_sequences)


def _format_chats(
    spark: SparkSession,
    source: str,
    target: str,
    roles: Sequence[str],
    turns: int | None,
) -> None:
    """Format conversations as training text with loss mask spans and write them to the chats table."""
    formatter = partial(chat.format_chats, trained_roles=roles, turns_per_part=turns)
    _derive_table(spark, source, "conversations", target, "chats", formatter)


def _fingerprint(spark: SparkSession, source: str, target: str) -> None:
    """Write each document's Merkle tree to the fingerprints table."""
    _derive_table(
        spark, source, "documents", target, "fingerprints", merkle.fingerprint_documents
    )


def _find_changes(spark: SparkSession, earlier: str, source: str, target: str) -> None:
    """Diff two fingerprints tables and write the added, removed and modified documents to the changes table."""
    old = open_store(spark, earlier).read("fingerprints")
    _derive_table(
        spark,
        source,
        "fingerprints",
        target,
        "changes",
        lambda new: merkle.find_changed_documents(old, new),
    )


def _filter_urls(
    spark: SparkSession,
    source: str,
    target: str,
    allow: Sequence[str],
    block: Sequence[str],
    threshold: float,
) -> None:
    """Filter pages by URL rules, falling back to a model trained on the labelled_urls table (url, blocked).

    Rules come from the command-line options and from the url_rules table (rule, verdict), if it exists.
    """
    store = open_store(spark, source)
    names_by_verdict = {url_filter.ALLOW: allow, url_filter.BLOCK: block}
    rules = [
        url_filter.UrlRule.named(verdict, name)
        for verdict, names in names_by_verdict.items()
        for name in names
    ]
    if store.exists("url_rules"):
        cli_rules = create_local_df(
            spark,
            [(rule.name, rule.verdict) for rule in rules],
            "rule string, verdict string",
        )
        rules = store.read("url_rules").select(cli_rules.columns).union(cli_rules)

    def filter_pages(pages: DataFrame) -> DataFrame:
        model = url_filter.train_url_model(store.read("labelled_urls"))
        return url_filter.drop_blocked_urls(pages, rules, model, threshold)

    _derive_table(spark, source, "pages", target, "pages", filter_pages)


def _score_url_model(spark: SparkSession, source: str, threshold: float) -> None:
    """Cross-validate the URL model on the labelled_urls table and print its accuracy on held-out hosts."""
    print(
        url_filter.cross_validate_by_host(
            open_store(spark, source).read("labelled_urls"), threshold=threshold
        )
    )


def _archive_pages(spark: SparkSession, source: str, archive: str) -> None:
    """Write each row of the pages table to a new archive as a WARC record."""
    warc.archive_pages(open_store(spark, source).read("pages"), archive)


def _import_warc(spark: SparkSession, files: str, archive: str) -> None:
    """Import WARC files into a new archive, recording corrupt byte ranges in its damage table."""
    warc.archive_records(read_warc_files(spark, files), archive)
    if n_corrupt := Folder(spark, archive).read("damage").count():
        log.warning(
            "%d stretches of the files could not be read; see the table damage in %s",
            n_corrupt,
            archive,
        )


def _export_warc(spark: SparkSession, archive: str, files: str) -> None:
    """Export an archive as WARC files. Records imported from the same file stay together and in order."""
    records = Archive(spark, archive).records()
    if "file" in records.columns:
        records = records.repartition("file").sortWithinPartitions("file", "position")
    log.info("wrote %d records", write_warc_files(records, files))


def _compare_seals(
    spark: SparkSession, old_manifest: str, manifest: str, target: str
) -> None:
    """Diff the manifests of two releases and write the added, removed and changed ids to the changes table."""
    target_store = open_store(spark, target)
    target_store.require_absent("changes")
    target_store.create(
        "changes",
        Manifest(spark, manifest).changes_since(Manifest(spark, old_manifest)),
    )


def _query(spark: SparkSession, query: str, folder: str, target: str) -> None:
    """Run a predefined query that reports an operator's decisions, and write the result under the query's name."""
    open_store(spark, target).create(query, _QUERIES[query](spark, folder))


def source_weight(argument: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument such as ``books=3``."""
    name, weight = argument.rsplit("=", 1)
    return name, float(weight)


_JOBS = (
    *(
        _drop_copies,
        _drop_near_copies,
        _drop_repeated_lines,
        _learn_languages,
        _keep_languages,
        _mix,
        _pack,
    ),
    *(
        _format_chats,
        _fingerprint,
        _find_changes,
        _filter_urls,
        _archive_pages,
        _import_warc,
        _export_warc,
    ),
    *(
        _score_url_model,
        _decontaminate,
        _mine_phrases,
        _seal,
        _audit,
        _compare_seals,
        _query,
    ),
)

_STORE = "a folder or catalog:<database>"

# Argument specs for all jobs, keyed by parameter name. Entries with a default become options.
_ARGUMENTS = {
    "source": {"help": f"where the input tables are: {_STORE}"},
    "earlier": {"help": f"where the earlier fingerprints are: {_STORE}"},
    "target": {"help": f"where to create the result: {_STORE}"},
    "folder": {"help": "a folder that holds documents.parquet or pages.parquet"},
    "model": {"help": "the folder of the language identifier"},
    "tests": {"help": f"where the table benchmark (item_id, text) is: {_STORE}"},
    "manifest": {"help": "the folder of the manifest"},
    "old_manifest": {"help": "the folder of the earlier release's manifest"},
    "archive": {"help": "the folder of the archive"},
    "files": {"help": "the folder of .warc and .warc.gz files"},
    "query": {"choices": _QUERIES, "metavar": "query", "help": "one of %(choices)s"},
    "weights": {
        "nargs": "+",
        "type": source_weight,
        "metavar": "SOURCE=WEIGHT",
        "help": "such as books=3 web=1",
    },
    "tokenizer": {"help": "a local JSON file of the tokenizers library"},
    "end_id": {"type": int, "help": "the token id that closes every document"},
    "tokens": {
        "default": queries.SEQUENCE_TOKENS,
        "type": int,
        "help": "the most tokens in a sequence",
    },
    "shingle_words": {
        "default": simhash.SHINGLE_WORDS,
        "type": int,
        "help": "the words in a shingle",
    },
    "bits": {
        "default": simhash.MAX_BIT_DISTANCE,
        "type": int,
        "help": "in how many bits near copies may differ",
    },
    "min_chars": {
        "default": line_dedup.MIN_LINE_CHARS,
        "type": int,
        "help": "shorter lines always stay",
    },
    "max_passages": {
        "default": language.TrainingSettings.max_passages,
        "type": int,
        "help": "the most to learn from",
    },
    "budget": {
        "default": Recipe.budget,
        "type": float,
        "help": "the size of the mix, as a multiple of the corpus",
    },
    "max_repeats": {
        "default": Recipe.max_repeats,
        "type": int,
        "help": "how often a document may be taken",
    },
    "seed": {"default": 0, "type": int, "help": "the seed of all random choices"},
    "roles": {
        "default": ("assistant",),
        "nargs": "+",
        "metavar": "ROLE",
        "help": "whose texts the loss mask covers",
    },
    "turns": {
        "default": None,
        "type": int,
        "help": "cut conversations into parts of so many turns",
    },
    "leak_words": {
        "default": MatchLimits.words,
        "type": int,
        "help": "so many words of an item in a row are a leak",
    },
    "coverage": {
        "default": MatchLimits.coverage,
        "type": float,
        "help": "and so is this share of an item in a row",
    },
    "max_hit_share": {
        "default": MAX_HIT_SHARE,
        "type": float,
        "help": "drop documents with more leaked words",
    },
    "max_words": {
        "default": CollocationRules.max_words,
        "type": int,
        "help": "the most words in a phrase",
    },
    "min_count": {
        "default": CollocationRules.min_count,
        "type": int,
        "help": "how often a phrase has to occur",
    },
    "top": {
        "default": CollocationRules.top,
        "type": int,
        "help": "how many phrases to list per language",
    },
    "allow": {
        "default": (),
        "nargs": "+",
        "metavar": "RULE",
        "help": "hosts and paths to keep, like example.com/en/",
    },
    "block": {
        "default": (),
        "nargs": "+",
        "metavar": "RULE",
        "help": "hosts and paths to drop; the longest rule wins",
    },
    "threshold": {
        "default": url_filter.BLOCK_THRESHOLD,
        "type": float,
        "help": "the model blocks above this score",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        build_job_parser(
            "python -m labelmill.llm",
            "Spark jobs for training corpora.",
            _JOBS,
            _ARGUMENTS,
        ),
        argv,
    )
