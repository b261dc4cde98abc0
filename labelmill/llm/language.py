"""Language identification with averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm.batches import limit_batch_size
from labelmill.llm.documents import sanitise_utf8, wrap_in_struct
from labelmill.operators.partitioning import repartition_if_small
from labelmill.session import create_local_df

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_MODEL_SCHEMA = """languages array<string>, dimensions int, embeddings binary, softmax binary, seen binary,
                  temperature double, min_score double, min_familiarity double"""
_MAX_SUBWORD_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
# The bitmap of subwords seen in training uses this many more hash bits than the embedding buckets.
_SUB_BUCKET_BITS = 5
# Long texts are processed in chunks of roughly this size, each ending on a word boundary.
_CHUNK_PATTERN = re.compile(r".{1,65536}[A-Za-z\x80-\U0010FFFF]*", re.DOTALL)
_SUBWORDS_PER_CHUNK = 1 << 18
# Training passage lengths. Short passages provide hard examples for both training and calibration.
_PASSAGE_CHARS = (12, 24, 48, 96, 192)
# Non-letter runs that could fill the shortest passage are removed before sampling.
_NON_LETTER_RUN_PATTERN = r"\P{L}{8,}+"
_CALIBRATION_MODULUS = 5
# Each subword contributes little to the average, so embeddings need a much higher learning rate than the softmax.
_EMBEDDING_RATE, _SOFTMAX_RATE = 4.0, 0.02
_TEMPERATURES = np.geomspace(0.25, 8, 41)
_EVEN_ODDS = 0.5
# Unigrams are a quarter of a text's subwords, so below this familiarity even its letters are mostly unseen.
_UNKNOWN_SCRIPT_THRESHOLD = 0.125


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``max_passages`` caps the sample size, which is split evenly across languages.

    ``false_rejections`` is the fraction of correctly classified passages that calibration allows to be rejected: half
    for a low score and half for low *familiarity*, the fraction of their subwords seen in training. Full monolingual
    documents are less ambiguous than passages, so they are rejected far less often. Regardless of the number of
    passages or languages, a score below 0.5 or a familiarity below 0.125 is always rejected.
    """

    max_passages: int = 20_000
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 3
    false_rejections: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size depends on the settings and the number of languages, not on the corpus."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    seen: np.ndarray
    temperature: float = 1.0
    min_score: float = _EVEN_ODDS
    min_familiarity: float = _UNKNOWN_SCRIPT_THRESHOLD

    def weigh(self, text: str) -> tuple[np.ndarray, float]:
        """Return the per-language logits and the familiarity of the text."""
        embedding_sum = np.zeros(self.embeddings.shape[1])
        n_seen = 0
        n_subwords = 0
        for chunk in _CHUNK_PATTERN.finditer(text):
            sub_buckets = subword_buckets(
                chunk[0], len(self.embeddings) << _SUB_BUCKET_BITS
            )
            for start in range(0, len(sub_buckets), _SUBWORDS_PER_CHUNK):
                buckets, bits = _buckets_and_bits(
                    sub_buckets[start : start + _SUBWORDS_PER_CHUNK]
                )
                embedding_sum += np.ones(
                    len(buckets), np.float32
                ) @ self.embeddings.take(buckets, axis=0)
                n_seen += np.count_nonzero(self.seen.take(buckets) & bits)
            n_subwords += len(sub_buckets)
        return embedding_sum / max(n_subwords, 1) @ self.softmax, n_seen / max(
            n_subwords, 1
        )

    def judge(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability, and whether the text is rejected."""
        if not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        logits, familiarity = self.weigh(text)
        probs = _softmax(logits / self.temperature)
        best = probs.argmax()
        is_rejected = probs[best] < self.min_score or familiarity < self.min_familiarity
        return self.languages[best], float(probs[best]), bool(is_rejected)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        arrays = (
            self.embeddings.astype("<f4"),
            self.softmax.astype("<f4"),
            self.seen.astype("<u4"),
        )
        calibration = self.temperature, self.min_score, self.min_familiarity
        row = (
            self.languages,
            len(self.softmax),
            *(array.tobytes() for array in arrays),
            *calibration,
        )
        create_local_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        row = spark.read.parquet(path).first()
        embeddings = np.frombuffer(row.embeddings, "<f4").reshape(-1, row.dimensions)
        softmax = np.frombuffer(row.softmax, "<f4").reshape(
            row.dimensions, len(row.languages)
        )
        calibration = row.temperature, row.min_score, row.min_familiarity
        return cls(
            tuple(row.languages),
            embeddings,
            softmax,
            np.frombuffer(row.seen, "<u4"),
            *calibration,
        )


DEFAULT_TRAINING = TrainingSettings()


def train_language_model(
    labelled_docs: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> LanguageModel:
    """Train a model on a bounded sample of passages from anywhere in ``labelled_docs`` (``text``, ``lang``).

    Passages from 80% of the texts are used for stochastic gradient descent. The rest are held out to calibrate the
    temperature, so that scores match accuracy, and the rejection thresholds. Rows with a null or with no letters
    are skipped, and duplicate texts count once. Every language in the remaining rows is learned, up to
    ``max_passages`` languages; if no rows remain, the model has no languages. Other columns are ignored.
    """
    sample = _sample_passages(labelled_docs, settings)
    languages = tuple(sorted({lang for _, lang, _ in sample}))
    train_languages = {lang for _, lang, is_holdout in sample if not is_holdout}
    train_set, calibration_set = [], []
    for passage, lang, is_holdout in sample:
        (
            calibration_set if is_holdout and lang in train_languages else train_set
        ).append((passage, languages.index(lang)))
    model = LanguageModel(languages, *_fit_sgd(train_set, len(languages), settings))
    return (
        _calibrate(model, calibration_set, settings.false_rejections)
        if calibration_set
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row (``doc_id``, ``text``).

    Predictions depend only on the text and need no shuffle. A text is rejected if its score (e.g. an even mix of
    languages) or its familiarity (e.g. an unseen language) is below the model's calibrated threshold.
    ``lang_pred`` still holds the most likely language.

    Null texts and texts with no letters are rejected as ``und`` with score 0. A model with no languages also labels
    all other texts ``und``, but does not reject them. Texts are never truncated, and ties are broken by language
    name. Rows are scored independently, including duplicates and rows with no id. Other columns
    are ignored, regardless of their names. Empty input returns no rows.
    """
    return _with_predictions(docs.select("doc_id", "text"), model).select(
        "doc_id", "verdict.*"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    return _with_predictions(docs, model).filter("NOT verdict.rejected").select("doc.*")


def subword_buckets(text: str, n_buckets: int) -> np.ndarray:
    """Return the hash buckets of all character 1- to 4-grams of the lower-cased words, including word boundaries."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = (code_points > 0x7F) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    # Collapse each run of separators to a single zero.
    code_points = (code_points * is_word_char)[
        np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])
    ]
    is_word_char = code_points != 0
    hashes = (code_points + 1) * _HASH_FACTOR
    ngram_hashes = [hashes[is_word_char]]
    in_one_word = np.ones(len(code_points) - 1, bool)
    for size in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
        ) * _HASH_FACTOR
        ngram_hashes.append(hashes[in_one_word])
        in_one_word = in_one_word[:-1] & is_word_char[size - 1 : -1]
    return np.concatenate(ngram_hashes) >> (33 - n_buckets.bit_length())


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    limit_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        prediction_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        for texts in batches:
            yield pa.array(
                [local_model.judge(text) for text in texts.to_pylist()], prediction_type
            )

    return wrap_in_struct(repartition_if_small(docs, "doc_id")).withColumn(
        "verdict", predict(sanitise_utf8("doc.text"))
    )


def _buckets_and_bits(sub_buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's embedding bucket and its bitmask within that bucket's entry in ``seen``."""
    return (sub_buckets >> _SUB_BUCKET_BITS).astype(np.intp), np.uint32(1) << (
        sub_buckets & (1 << _SUB_BUCKET_BITS) - 1
    )


def _sample_passages(
    labelled_docs: DataFrame, settings: TrainingSettings
) -> list[tuple[str, str, bool]]:
    """Sample up to ``max_passages`` (passage, language, is_holdout) tuples, deterministically by text hash.

    Each language has an *anchor*, its text with the lowest hash, whose first passage is always included.
    """
    valid_docs = (
        labelled_docs.select("text", F.col("lang").cast("string"))
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    hashed_docs = valid_docs.withColumn(
        "text_hash", F.xxhash64(F.lit(settings.seed), "text")
    )
    lang_stats = hashed_docs.groupBy("lang").agg(
        F.count("*").alias("n"), F.min("text_hash")
    )
    top_langs = lang_stats.orderBy(F.desc("n"), "lang").take(settings.max_passages)
    rate_rows = [
        (lang, settings.max_passages / len(top_langs) / n, anchor)
        for lang, n, anchor in top_langs
    ]
    sampling_rates = create_local_df(
        labelled_docs.sparkSession, rate_rows, "lang string, rate double, anchor bigint"
    )

    def hash_mod(salt: str, modulus: int | str, *extra_cols: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "text_hash", *extra_cols), modulus).cast(
            "int"
        )

    is_anchor = F.col("text_hash") == F.col("anchor")
    n_sampled = F.floor(
        F.col("rate") + F.pmod(F.xxhash64("text_hash"), 1 << 52) / (1 << 52)
    )
    n_passages = F.greatest(n_sampled, is_anchor.cast("long"))
    sampled_docs = (
        hashed_docs.join(F.broadcast(sampling_rates), "lang")
        .filter(n_passages > 0)
        .withColumn(
            "text",
            F.regexp_replace(sanitise_utf8("text"), _NON_LETTER_RUN_PATTERN, " "),
        )
        .withColumn("n_chars", F.char_length("text"))
        .withColumn("number", F.explode(F.sequence(F.lit(1), n_passages)))
        .withColumn(
            "size",
            F.get(
                F.lit(list(_PASSAGE_CHARS)),
                hash_mod("size", len(_PASSAGE_CHARS), "number"),
            ),
        )
        .withColumn(
            "starts", F.greatest(F.col("n_chars") - F.col("size") + 1, F.lit(1))
        )
    )
    group_cols = (
        F.substring(
            "text", hash_mod("start", "starts", "number") + 1, F.col("size")
        ).alias("passage"),
        "lang",
        (hash_mod("use", _CALIBRATION_MODULUS) == 0).alias("held_back"),
    )
    passages = sampled_docs.groupBy(*group_cols).agg(
        F.max(is_anchor & (F.col("number") == 1)).alias("is_certain")
    )
    sorted_passages = passages.orderBy(
        F.desc("is_certain"), F.xxhash64("passage", "lang", "held_back")
    )
    sample = sorted_passages.limit(settings.max_passages).drop("is_certain").toArrow()
    return sorted(zip(*sample.to_pydict().values(), strict=True))


def _fit_sgd(
    examples: Sequence[tuple[str, int]], n_languages: int, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit embeddings, softmax weights and ``seen``. Embeddings start at zero, so unseen subwords favour no language."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    softmax = rng.standard_normal((settings.dimensions, n_languages), np.float32)
    features = []
    seen = np.zeros(len(embeddings), np.uint32)
    for passage, label in examples:
        all_buckets, bits = _buckets_and_bits(
            subword_buckets(passage, len(embeddings) << _SUB_BUCKET_BITS)
        )
        np.bitwise_or.at(seen, all_buckets, bits)
        buckets, counts = np.unique(all_buckets, return_counts=True)
        features.append((buckets, (counts / counts.sum()).astype(np.float32), label))

    order = np.concatenate(
        [rng.permutation(len(features)) for _ in range(settings.epochs)]
    )
    for index, lr_scale in zip(
        order.tolist(),
        np.linspace(1, 0, len(order), endpoint=False).tolist(),
        strict=True,
    ):
        buckets, frequencies, label = features[index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ softmax)
        error[label] -= 1
        embeddings[buckets] = vectors - frequencies[:, None] * (
            softmax @ error * (lr_scale * _EMBEDDING_RATE)
        )
        softmax -= mean_embedding[:, None] * (error * (lr_scale * _SOFTMAX_RATE))
    return embeddings, softmax, seen


def _calibrate(
    model: LanguageModel,
    examples: Sequence[tuple[str, int]],
    false_rejection_rate: float,
) -> LanguageModel:
    """Choose the temperature that maximises the holdout likelihood, then set the rejection thresholds."""
    logits, familiarities = map(
        np.array, zip(*(model.weigh(passage) for passage, _ in examples), strict=True)
    )
    labels = np.array([label for _, label in examples])

    def true_label_probs(temperature: float) -> np.ndarray:
        return _softmax(logits / temperature)[np.arange(len(labels)), labels]

    temperature = max(
        _TEMPERATURES, key=lambda t: np.log(true_label_probs(t) + 1e-12).sum()
    )
    is_correct = logits.argmax(axis=1) == labels

    def compute_threshold(values: np.ndarray) -> float:
        """Return the lower quantile of ``values`` over correct predictions to use as a rejection threshold.

        A new passage falls below the k-th lowest of n values with probability k / (n + 1), and never below 0.
        """
        sorted_values = np.append(0, np.sort(values[is_correct]))
        return float(
            np.interp(
                false_rejection_rate / 2 * len(sorted_values),
                np.arange(len(sorted_values)),
                sorted_values,
            )
        )

    return replace(
        model,
        temperature=float(temperature),
        min_score=max(
            compute_threshold(true_label_probs(temperature)), model.min_score
        ),
        min_familiarity=max(compute_threshold(familiarities), model.min_familiarity),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
