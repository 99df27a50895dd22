"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier over text statistics and hashed trigrams scores each document, with its log odds
capped at the log odds that the text is natural language. The prior comes from the document's site:
the rate of good documents under its path, shrunk towards the host rate, which is in turn shrunk towards
the corpus rate. The amount of shrinkage is estimated from the corpus by nested ANOVA, so a sparse site
falls back to the global prior, as do all sites if there is no variance between them.

Well-formed text can still be toxic, whatever its site's prior. The same classifier is therefore also
fitted to toxicity labels, using marker words as features, and can reject a document on its own.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from chargetide.functions.numeric import clamp
from chargetide.llm.batches import distinct, run_starts, slice_by_bytes
from chargetide.llm.markers import learn_markers, marker_features
from chargetide.llm.spelling import train_spelling_model, score_spelling
from chargetide.llm.tables import hash_sample, skew_aware_join
from chargetide.llm.words import (
    concat_utf8,
    tokenize_whitespace,
    valid_text,
    hash_word_ngrams,
)
from chargetide.sources.storage import Materializer, materialize, scratch

_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".,",
    "!?",
    "|#$%&*+<=>@[\\]^_`{}~",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)

_L2_PENALTY = 1.0
_NEWTON_STEPS = 25
# Clamp priors away from 0 and 1 so that a document's own evidence can always outweigh them.
_MIN_PRIOR = 0.01
_MIN_VARIANCE = 1e-6
# Prior log odds that a text is natural language rather than gibberish (about 1,000 to 1).
_LANGUAGE_ODDS = 7.0


@dataclass(frozen=True)
class Hyperpriors:
    """The corpus-wide rate of good documents and the variance of quality at each level."""

    mean: float
    between_hosts: float
    between_paths: float
    within_paths: float


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_training_rows: int = 200_000,
    toxic_threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each document (``doc_id``, ``text``) is good from its full text and its site.

    ``labels`` has ``doc_id``, ``quality`` (1 for good, 0 for bad) and optionally ``toxic`` (1 or 0). Each model
    trains on at most ``max_training_rows`` labels, sampled by a hash of the id. Site statistics are leave-one-out
    over all documents, using the label where available and the classifier's probability otherwise.
    The result has ``doc_id``, ``text_score`` (classifier only), ``host_prior``, ``path_prior``,
    ``quality_score`` (classifier and prior combined) and ``toxic_score``. ``is_good`` is true at or above
    ``threshold``, ``is_toxic`` at or above ``toxic_threshold``, and ``keep`` for good, non-toxic documents.

    Null, empty or blank text scores 0. Null hosts are grouped as one host, and null paths as one path per host.
    Null, invalid or conflicting labels are ignored; with no usable labels, the evidence is neutral and texts
    score 0.5. Nothing is flagged as toxic unless there are both toxic and clean examples. Every row is scored,
    including those with duplicate or null ids. Other columns are ignored, and empty input gives empty output.
    """
    site_keys = xxhash64(host).alias("host"), xxhash64(path).alias("path")
    texts = documents.select("doc_id", *site_keys, valid_text("text"))
    with scratch(documents.sparkSession) as store:
        resolved_labels = store(_resolve_labels(labels))
        # Learn markers and spelling on half of the labels and fit the classifiers on the rest, to avoid target leakage.
        in_feature_split = pmod(xxhash64("doc_id"), lit(2)) == 0
        text = col("text")

        def sample_examples(label_col: str, output_col: str) -> DataFrame:
            sampled = store(
                hash_sample(
                    resolved_labels.filter(in_feature_split & isnotnull(label_col)),
                    "doc_id",
                    max_training_rows,
                )
            )
            return texts.join(
                broadcast(
                    sampled.select(
                        "doc_id", col(label_col).cast("boolean").alias(output_col)
                    )
                ),
                "doc_id",
            )

        features = {
            "shape": _text_stats_features(text),
            "spelling": score_spelling(
                text, train_spelling_model(sample_examples("label", "good"))
            ),
            "markers": marker_features(
                text, learn_markers(sample_examples("toxic", "toxic"))
            ),
        }
        features_df = store(
            texts.withColumns(features)
            .drop("text")
            .join(resolved_labels, "doc_id", "left")
        )
        features_df = features_df.withColumn(
            "shape", array_append("shape", col("spelling.contrast"))
        )
        model_log_odds, base_log_odds = _fit_classifier(
            features_df.filter(~in_feature_split), "shape", "label", max_training_rows
        )
        text_log_odds = when(
            isnotnull("shape"),
            least(model_log_odds, col("spelling.fluency") + _LANGUAGE_ODDS),
        )
        toxic_log_odds, toxic_base_log_odds = _fit_classifier(
            features_df.filter(~in_feature_split), "markers", "toxic", max_training_rows
        )
        toxic_score = when(
            isnotnull(toxic_base_log_odds), _sigmoid(toxic_log_odds)
        ).otherwise(0.0)
        scored = features_df.withColumns(
            {"text_odds": text_log_odds, "toxic_score": toxic_score}
        ).drop(*features)
        text_score = coalesce(_sigmoid(col("text_odds")), lit(0.0))
        scored = store(
            scored.withColumns(
                {"text_score": text_score, "good": coalesce("label", text_score)}
            )
        )

        prior = clamp(col("path_prior"), _MIN_PRIOR, 1 - _MIN_PRIOR)
        posterior_log_odds = col("text_odds") - base_log_odds + log(prior / (1 - prior))
        # Site priors are uninformative unless both classes are labelled, so fall back to the text score.
        posterior = coalesce(_sigmoid(posterior_log_odds), col("text_score"))
        result = _with_priors(scored, store).withColumn("quality_score", posterior)
        result = result.select(
            "doc_id",
            "text_score",
            "host_prior",
            "path_prior",
            "quality_score",
            "toxic_score",
        )
        is_good = col("quality_score") >= threshold
        is_toxic = col("toxic_score") >= toxic_threshold
        return materialize(
            result.withColumns(
                {"is_good": is_good, "is_toxic": is_toxic, "keep": is_good & ~is_toxic}
            )
        )


def estimate_hyperpriors(path_stats: DataFrame) -> Hyperpriors:
    """Compute method-of-moments estimates from per-path statistics (``host``, ``n``, ``total``, ``squares``)."""
    n, total = col("n"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        count("*").alias("paths"),
        F.sum(total * total / n).alias("path_squares"),
        F.sum(n * n).alias("path_sizes"),
    )
    sums = host_stats.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "total", "squares", "paths", "path_squares", "path_sizes")
        ),
        count("*").alias("hosts"),
        F.sum(total * total / n).alias("host_squares"),
        F.sum(n * n).alias("host_sizes"),
        F.sum(col("path_sizes") / n).alias("nested_sizes"),
    ).first()
    if not sums.hosts:
        return Hyperpriors(0.5, 0.0, 0.0, 0.25)

    def estimate_variance(excess_ss: float, coefficient: float) -> float:
        return max(excess_ss / coefficient, 0.0) if coefficient > 0.5 else 0.0

    mean = sums.total / sums.n
    has_replicates = sums.n > sums.paths
    within_paths = (
        (sums.squares - sums.path_squares) / (sums.n - sums.paths)
        if has_replicates
        else mean * (1 - mean)
    )
    path_excess_ss = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within_paths
    )
    between_paths = estimate_variance(path_excess_ss, sums.n - sums.nested_sizes)
    host_excess_ss = (
        sums.host_squares - mean * sums.total - (sums.hosts - 1) * within_paths
    )
    host_excess_ss -= (sums.nested_sizes - sums.path_sizes / sums.n) * between_paths
    between_hosts = estimate_variance(host_excess_ss, sums.n - sums.host_sizes / sums.n)
    return Hyperpriors(
        mean, between_hosts, between_paths, max(within_paths, _MIN_VARIANCE)
    )


def _with_priors(documents: DataFrame, store: Materializer) -> DataFrame:
    """Add the leave-one-out posterior rate of good documents for each document's host and path."""
    n = col("n")
    total = col("total")
    good = col("good")
    moments = (
        count("*").cast("double").alias("n"),
        F.sum(good).alias("total"),
        F.sum(good * good).alias("squares"),
    )
    path_stats = store(documents.groupBy("host", "path").agg(*moments))
    hyperpriors = estimate_hyperpriors(path_stats)

    def compute_path_evidence(
        doc_count: Column, good_count: Column
    ) -> tuple[Column, Column]:
        """Return the precision of a path's mean as an estimate of its host's, and its precision-weighted deviation."""
        scaled_variance = (
            doc_count * hyperpriors.between_paths + hyperpriors.within_paths
        )
        return (
            doc_count / scaled_variance,
            (good_count - doc_count * hyperpriors.mean) / scaled_variance,
        )

    precision, deviation = compute_path_evidence(n, total)
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("weight"),
        F.sum(precision).alias("precision"),
        F.sum(deviation).alias("deviation"),
    )
    site_stats = store(
        skew_aware_join(path_stats, store(host_stats), ["host"]).withColumn("weight", n)
    )

    path_precision, path_deviation = compute_path_evidence(n - 1, total - good)
    host_precision = col("precision") - precision + path_precision
    host_deviation = col("deviation") - deviation + path_deviation
    host_effect = (
        hyperpriors.between_hosts
        * host_deviation
        / (1 + hyperpriors.between_hosts * host_precision)
    )
    path_effect = hyperpriors.between_paths * (
        path_deviation - path_precision * host_effect
    )
    priors = {
        "host_prior": hyperpriors.mean + host_effect,
        "path_prior": hyperpriors.mean + host_effect + path_effect,
    }
    return skew_aware_join(documents, site_stats, ["host", "path"]).withColumns(priors)


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one quality ``label`` and ``toxic`` flag per document, each null unless its valid labels agree."""

    def unanimous_label(label: Column) -> Column:
        mean = avg(when(label.isin(0, 1), label))
        return when(mean.isin(0, 1), mean)

    toxic = col("toxic") if "toxic" in labels.columns else lit(None).cast("int")
    return labels.groupBy("doc_id").agg(
        unanimous_label(col("quality")).alias("label"),
        unanimous_label(toxic).alias("toxic"),
    )


def _fit_classifier(
    df: DataFrame, features_col: str, label_col: str, max_rows: int
) -> tuple[Column, Column]:
    """Fit a logistic regression and return the predicted and base-rate log odds (the latter null without two classes)."""
    sample = hash_sample(
        df.select("doc_id", features_col, label_col).dropna(), "doc_id", max_rows
    ).toArrow()
    labels = sample[label_col].to_numpy()
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels)) < 2:
        return when(isnotnull(features_col), base_log_odds), lit(None).cast("double")

    features = (
        sample[features_col]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
        .astype(float)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh((design @ weights + base_log_odds) / 2)
        hessian = design.T * (
            predicted * (1 - predicted)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - _L2_PENALTY * weights
        )
        weights += step / max(np.abs(step).max(), 1)

    coefficients = weights[:-1] / std
    terms = (
        col(features_col)[i] * coefficient
        for i, coefficient in enumerate(coefficients.tolist())
    )
    return sum(
        terms, lit(float(weights[-1] + base_log_odds - coefficients @ mean))
    ), lit(base_log_odds)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _text_stats_features(text: Column) -> Column:
    @arrow_udf("array<float>")
    def extract_stats(texts: pa.Array) -> pa.Array:
        stats = []
        for chunk in slice_by_bytes(texts):
            content, offsets = concat_utf8(texts[chunk])
            contents = np.split(np.frombuffer(content, np.uint8), offsets[1:-1])
            stats += map(
                _compute_text_stats,
                contents,
                tokenize_whitespace(texts[chunk]).by_text(),
            )
        return pa.array(stats, pa.list_(pa.float32()))

    return extract_stats(text)


def _compute_text_stats(content: np.ndarray, words: np.ndarray) -> np.ndarray | None:
    """Return character-class, repetition and length features for a text, or None if it has no words."""
    if not len(words):
        return None
    word_counts = np.diff(run_starts(np.sort(words)), append=len(words))
    trigrams = hash_word_ngrams(words, 3)
    repeat_counts = [
        len(words) - len(word_counts),
        word_counts.max() - 1,
        (words[1:] == words[:-1]).sum(),
    ]
    repeat_counts.append(len(trigrams) - len(distinct(trigrams)))
    ratios = [
        *(_CHARACTER_CLASS_MASKS @ np.bincount(content, minlength=256) / len(content)),
        *np.divide(repeat_counts, len(words)),
    ]
    return np.concatenate(
        [np.sqrt(ratios), np.log([len(words), len(content) / len(words)])],
        dtype=np.float32,
    )
