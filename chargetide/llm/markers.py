"""Marker words: terms that indicate toxic text, learned from labeled examples and used as classifier features."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, isnotnull, lit, log, sqrt

from chargetide.llm.batches import MIB, Batches, distinct, map_batches, slice_by_bytes
from chargetide.llm.words import tokenize_alphanumeric

_STANDARD_ERRORS = 2
# Prefixes of these lengths also count as words, so that a word's inflections and compounds share counts.
_STEM_BYTES = (4, 5, 6, 7)
_TOP_MARKERS_PER_TEXT = 8
_COUNT_SCHEMA = pa.schema([(name, pa.int64()) for name in ("word", "toxic", "clean")])


class Markers(NamedTuple):
    """Word hashes, strongest first, and a lower confidence bound on each word's log odds ratio."""

    words: pa.Array
    strengths: np.ndarray


def learn_markers(examples: DataFrame) -> Markers:
    """Find words that occur in significantly more of the toxic examples (``text``, boolean ``toxic``), by proportion.

    A word's strength is its log odds ratio minus two standard errors, which guards against rare words qualifying
    by chance. Every qualifying word is kept, so the caller must limit the examples to bound the result size. Null
    texts count as empty, null labels are ignored, and duplicate rows are counted each time. The result is empty
    unless both classes are present.
    """
    class_counts = examples.agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    ).first()
    if not all(class_counts):
        return Markers(pa.array([], pa.int64()), np.empty(0))

    def estimate_log_odds(label: str) -> tuple[Column, Column]:
        """Return the log odds that a text with this label contains the word, and the variance of that estimate."""
        n_present = F.sum(label) + 0.5
        n_absent = class_counts[label] - F.sum(label) + 0.5
        return log(n_present / n_absent), 1 / n_present + 1 / n_absent

    (toxic_log_odds, toxic_var), (clean_log_odds, clean_var) = estimate_log_odds(
        "toxic"
    ), estimate_log_odds("clean")
    strength = (
        toxic_log_odds - clean_log_odds - _STANDARD_ERRORS * sqrt(toxic_var + clean_var)
    )
    counts = map_batches(
        examples.filter(isnotnull("toxic")).select("text", "toxic"),
        _count_words_by_label,
        _COUNT_SCHEMA,
    )
    scored = counts.groupBy("word").agg(strength.alias("strength"))
    ranked = (
        scored.filter(col("strength") > 0)
        .toArrow()
        .sort_by([("strength", "descending"), ("word", "ascending")])
    )
    return Markers(ranked["word"].combine_chunks(), ranked["strength"].to_numpy())


def marker_features(text: Column, markers: Markers) -> Column:
    """Return a text's top-k marker strengths and its overall marker density, or null if ``markers`` is empty.

    The top-k strengths are neither summed nor normalized, so text length does not inflate or dilute them.
    """
    if not len(markers.words):
        return lit(None).cast("array<float>")

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), _TOP_MARKERS_PER_TEXT + 1), np.float32)
        for text_slice in slice_by_bytes(texts):
            words = tokenize_alphanumeric(texts[text_slice], _STEM_BYTES)
            ranks = (
                pc.index_in(words.hashes.view(np.int64), markers.words)
                .fill_null(-1)
                .to_numpy()
            )
            for row, text_ranks in zip(
                features[text_slice], np.split(ranks, words.bounds[1:-1])
            ):
                strengths = markers.strengths[np.sort(text_ranks[text_ranks >= 0])]
                top_k = strengths[:_TOP_MARKERS_PER_TEXT]
                row[: len(top_k)], row[-1] = top_k, np.sqrt(
                    np.square(strengths).sum() / max(len(text_ranks), 1)
                )
        return pa.array(list(features), pa.list_(pa.float32()))

    return extract_features(text)


def _count_words_by_label(batches: Batches) -> Iterator[list]:
    """Yield each word's document frequency in toxic and in clean examples, per chunk of a few megabytes."""
    for batch in batches:
        for text_slice in slice_by_bytes(batch["text"], 2 * MIB):
            vocabularies = [
                distinct(words)
                for words in tokenize_alphanumeric(
                    batch["text"][text_slice], _STEM_BYTES
                ).by_text()
            ]
            words, inverse, doc_counts = np.unique(
                np.concatenate(vocabularies), return_inverse=True, return_counts=True
            )
            is_toxic = np.repeat(
                batch["toxic"][text_slice].to_pylist(),
                [len(vocab) for vocab in vocabularies],
            )
            toxic_counts = np.bincount(inverse[is_toxic], minlength=len(words))
            yield [words.view(np.int64), toxic_counts, doc_counts - toxic_counts]
