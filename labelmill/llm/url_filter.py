"""Classifies URLs using host and path rules, falling back to a character n-gram model when no rule matches."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.documents import ascii_lower, evaluate_once, null_to_empty
from labelmill.operators.partitioning import salted_join
from labelmill.session import scratch_table

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
FEATURE_BUCKETS = 1 << 16
BLOCK_THRESHOLD = 0.5

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Log-odds used when the training data contains only one class.
_SATURATED_LOGIT = 20.0


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` (lowercase) or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @classmethod
    def named(cls, verdict: str, name: str) -> UrlRule:
        """The rule for a name such as ``example.com/en/``, or ``example.com`` for all its paths."""
        host, _, path = name.partition("/")
        return cls(verdict, host.encode().lower().decode(), f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


# A short list, compiled to expressions, or a table of any size with ``rule`` (see ``UrlRule.named``) and ``verdict``.
Rules = Sequence[UrlRule] | DataFrame


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed character n-grams; its size is fixed by the number of buckets."""

    weights: tuple[float, ...]
    bias: float

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that the URL should be blocked. The weights are one literal in the query plan."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")

        def add_weight(acc: Column, ngram: Column) -> Column:
            return acc + F.get(weights, F.pmod(F.hash(ngram), len(self.weights)))

        return 1 / (
            1
            + F.exp(-F.aggregate(url_ngrams(host, path), F.lit(self.bias), add_weight))
        )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is absent."""
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def url_ngrams(host: Column, path: Column) -> Column:
    """Hash all character n-grams of the host and path, in separate namespaces and with start and end markers."""

    def hash_part(namespace: str, part: Column) -> Column:
        def hash_ngrams(chars: Column, size: int) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(chars) - size + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.xxhash64(F.lit(namespace), F.slice(chars, start, size)),
            )

        padded_chars = F.split(F.concat(F.lit("^"), part, F.lit("$")), "")
        return evaluate_once(
            padded_chars,
            lambda chars: F.concat(*(hash_ngrams(chars, size) for size in NGRAM_SIZES)),
        )

    return F.concat(hash_part("host", host), hash_part("path", ascii_lower(path)))


def train_url_model(
    labelled: DataFrame, buckets: int = FEATURE_BUCKETS, l2_penalty: float = 0.01
) -> UrlModel:
    """Fit a model to all rows of ``labelled`` (``url``, and ``blocked`` as a boolean).

    Rows with a null in either column are dropped, and the rest are deduplicated. Single-class input produces a
    model that always predicts that class, and empty input produces a model that allows everything.
    """
    examples = (
        labelled.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel((0.0,), _SATURATED_LOGIT if max_label else -_SATURATED_LOGIT)
    # HashingTF assigns a long to bucket pmod(hash(value), buckets), which matches the lookup in block_score.
    hashing_tf = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=buckets)
    features = hashing_tf.transform(
        examples.select(
            "label", url_ngrams(*parse_host_and_path("url")).alias("ngrams")
        )
    )
    lr_model = LogisticRegression(
        regParam=l2_penalty, standardization=False, tol=1e-4
    ).fit(features)
    return UrlModel(tuple(lr_model.coefficients.toArray().tolist()), lr_model.intercept)


def cross_validate_by_host(
    labelled: DataFrame, folds: int = 4, threshold: float = BLOCK_THRESHOLD
) -> float | None:
    """Return the cross-validated accuracy on ``labelled``, with folds grouped by host, or None if there are no URLs."""
    fold = F.pmod(F.xxhash64(parse_host_and_path("url")[0]), folds).alias("fold")
    examples = scratch_table(
        labelled.select("url", "blocked", fold).dropna().distinct(), "urls"
    )
    n_correct = 0
    for held_out in range(folds):
        model = train_url_model(examples.filter(F.col("fold") != held_out))
        is_correct = (
            model.block_score(*parse_host_and_path("url")) > threshold
        ) == F.col("blocked")
        n_correct += examples.filter((F.col("fold") == held_out) & is_correct).count()
    return n_correct / total if (total := examples.count()) else None


def classify_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = BLOCK_THRESHOLD
) -> DataFrame:
    """Classify each row (``page_id``, ``url``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``. The matching rule with the
    longest name takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and the URL is
    blocked if its score exceeds ``threshold``. A list of rules requires no shuffle. A rules table is joined on the
    domain suffixes of each host; its rows with a null name or an invalid verdict are ignored.

    A null URL, or one without ``://``, has an empty host and path and is classified by the model. URLs are never
    truncated. Rows are classified independently, including duplicates and rows with a null id. Other columns are
    ignored, regardless of name. Empty input returns no rows.
    """
    return _with_verdict(
        pages, F.col("page_id"), rules, model, threshold
    ).withColumnRenamed("page", "page_id")


def drop_blocked_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = BLOCK_THRESHOLD
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    return (
        _with_verdict(pages, F.struct("*"), rules, model, threshold)
        .filter(F.col("verdict") == ALLOW)
        .select("page.*")
    )


def _with_verdict(
    pages: DataFrame, page_col: Column, rules: Rules, model: UrlModel, threshold: float
) -> DataFrame:
    """Compute the verdict for each row, passing ``page_col`` through as the leading ``page`` column."""
    host, path = parse_host_and_path("url")
    parsed = pages.select(
        page_col.alias("page"), host.alias("host"), path.alias("path")
    )
    matched = (
        _match_rules_from_table(parsed, rules)
        if isinstance(rules, DataFrame)
        else _match_rules_from_list(parsed, rules)
    )
    scored = matched.withColumn(
        "block_score", model.block_score(F.col("host"), F.col("path"))
    )
    name = F.col("fitting")[0]
    verdict = F.col("fitting")[1]
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page",
        "host",
        "path",
        name.alias("rule"),
        F.coalesce(verdict, model_verdict).alias("verdict"),
        "block_score",
    )


def _match_rules_from_list(parsed: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add a ``fitting`` column with the name and verdict of the highest-priority matching rule, or null."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    cases = (
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in ranked
    )
    return parsed.withColumn(
        "fitting", F.coalesce(*cases, F.lit(None).cast("array<string>"))
    )


def _match_rules_from_table(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Like ``_match_rules_from_list``, but joins against a rules table.

    Each URL generates one join key per host suffix and distinct rule path length for that suffix, so the cost
    per URL depends on the number of distinct lengths rather than on how many rules its host has.
    """
    rule_host = ascii_lower(F.substring_index("rule", "/", 1)).alias("ending")
    rule_path = F.concat(F.lit("/"), F.regexp_extract("rule", "(?s)/(.*)", 1)).alias(
        "prefix"
    )
    valid_rules = rules.filter(
        F.col("rule").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule_lookup = scratch_table(
        valid_rules.select(rule_host, rule_path, "verdict").distinct(), "rules"
    )
    prefix_lengths = rule_lookup.groupBy("ending").agg(
        F.collect_set(F.char_length("prefix")).alias("lengths")
    )

    n_labels = "size(split(host, '[.]'))"
    suffixes = f"explode(transform(sequence(1, {n_labels}), n -> substring_index(host, '.', -n))) AS ending"
    url_suffixes = parsed.selectExpr(
        "host", "path", "xxhash64(host, path) AS id", suffixes
    )
    prefixes = F.expr(
        "explode(array_distinct(transform(lengths, n -> left(path, n)))) AS prefix"
    )
    candidates = salted_join(url_suffixes, prefix_lengths, ["ending"]).select(
        *url_suffixes.columns, prefixes
    )
    matches = salted_join(candidates, rule_lookup, ["ending", "prefix"]).withColumn(
        "name", F.concat("ending", "prefix")
    )
    best_rule = F.expr(
        f"min_by(array(name, verdict), struct(-char_length(name), verdict <> '{BLOCK}', name)) AS fitting"
    )
    best_matches = scratch_table(
        matches.groupBy("host", "path").agg(best_rule), "verdicts"
    )
    return salted_join(parsed, best_matches, ["host", "path"], "left")
