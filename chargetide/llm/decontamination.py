"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram verification.

Questions and answers are indexed as overlapping segments, with word bigrams as terms. Documents are split
into overlapping passages, so that any segment fits entirely within one passage. Each passage is a query that
retrieves all segments whose BM25 score reaches the per-segment threshold: a fraction of the segment's full
score, or the score of its lowest-scoring verbatim span if that is lower. This guarantees that verbatim matches
are retrieved even if their words are common. The item's question and answer are then verified against the
text around that passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chargetide.functions.arrays import let
from chargetide.llm.batches import (
    MIB,
    Batches,
    iter_column_batches,
    map_batches,
    slice_by_bytes,
)
from chargetide.llm.tables import skew_aware_join, unnest_columns, nest_columns
from chargetide.llm.wand import BlockMaxIndex
from chargetide.llm.words import (
    HashedWords,
    tokenize_alphanumeric,
    valid_text,
    hash_word_ngrams,
)
from chargetide.sources.storage import Materializer, materialize, scratch

_TERM_WORDS = 2
_SEGMENT_WORDS = 64
_PASSAGE_STRIDE = 192
_MATCH_NGRAM_SIZE = 4

# BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Impact scores are integers, scaled so that every segment's threshold equals this value.
_THRESHOLD_SCALE = 1_000_000

# If `divisible` is false, retrieval requires the score of a verbatim span, or of the whole segment if it is shorter.
_SEGMENT_TYPE = pa.struct([("terms", pa.list_(pa.int64())), ("divisible", pa.bool_())])
_ITEM_SCHEMA = pa.schema(
    [("item_id", pa.int64()), ("question", pa.binary()), ("answer", pa.binary())]
    + [("segments", pa.list_(_SEGMENT_TYPE))]
)
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "matched_words")]
    + [
        (name, pa.float64())
        for name in ("question_overlap", "answer_overlap", "bm25_share")
    ]
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for matching a benchmark item. A word matches if it is in a 4-gram that also occurs in the text."""

    # Fraction of a segment's full BM25 score at which it is retrieved.
    bm25_share: float = 0.25
    # A retrieved item is confirmed if this fraction of its question or answer matches, with `min_words` in total...
    overlap: float = 0.5
    min_words: int = 8
    # ...or if this many consecutive words match (all of its words, for a shorter item).
    verbatim_words: int = 13

    def __post_init__(self) -> None:
        if not (
            0 < self.bm25_share <= 1
            and 0 < self.overlap <= 1
            and _TERM_WORDS <= self.min_words
        ):
            raise ValueError(
                f"Expected shares above 0 and up to 1, and min_words >= {_TERM_WORDS}"
            )
        if not _TERM_WORDS <= self.verbatim_words <= _SEGMENT_WORDS:
            raise ValueError(
                f"Expected {_TERM_WORDS} <= verbatim_words <= {_SEGMENT_WORDS}"
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: Thresholds = Thresholds(),
    words_per_index: int = 1_000_000,
) -> DataFrame:
    """Return one row for each document (``doc_id``, ``text``) and benchmark item that it contains.

    ``benchmark`` has ``item_id`` and either ``question`` and ``answer``, or a single ``text`` whose last third is
    treated as the answer. The result has ``doc_id``, ``item_id`` and, for the best passage, ``matched_words``,
    ``question_overlap``, ``answer_overlap`` (null without an answer) and ``bm25_share``. Matching ignores case,
    whitespace and punctuation. The index is shipped to the executors, so documents are never shuffled. A benchmark
    larger than ``words_per_index`` is searched in shards of about that size, with the same result.

    Texts are never truncated, and null or empty texts match nothing. An item with fewer than ``min_words`` words
    must match in full; :func:`find_unindexed_items` lists those with fewer than two words. Thresholds are
    inclusive. Duplicate rows, and rows with duplicate or null ids, produce one result per pair of ids.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    texts = documents.select(col("doc_id").cast("long"), valid_text("text"))
    with scratch(documents.sparkSession) as store:
        items = _segment_benchmark(benchmark, limits).filter(size("segments") > 0)
        items = store(items.withColumn("item", monotonically_increasing_id()))
        (total_words,) = items.agg(
            F.sum(octet_length("question") + octet_length("answer")) / 8
        ).first()
        num_shards = max(math.ceil((total_words or 0) / words_per_index), 1)
        postings = store(_build_postings(items, limits, store))

        def search_shard(shard: int) -> DataFrame:
            in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard
            index = _BenchmarkIndex(
                items.filter(in_shard).drop("segments").toArrow(),
                postings.filter(in_shard).toArrow(),
            )
            return store(
                map_batches(texts, partial(index.search, limits=limits), _MATCH_SCHEMA)
            )

        matches = reduce(DataFrame.unionByName, map(search_shard, range(num_shards)))
        best_matches = matches.groupBy("doc_id", "item_id").agg(
            F.max(struct(*_MATCH_SCHEMA.names[2:])).alias("best")
        )
        return materialize(best_matches.select("doc_id", "item_id", "best.*"))


def find_unindexed_items(benchmark: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items that :func:`find_leaks` cannot index (fewer than two words)."""
    n_words = floor((octet_length("question") + octet_length("answer")) / 8).alias(
        "n_words"
    )
    return (
        _segment_benchmark(benchmark, Thresholds())
        .filter(size("segments") == 0)
        .select("item_id", n_words)
    )


def flag_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag, the matching ``item_ids`` and their maximum overlaps to every row.

    Rows with the same ``doc_id``, including null, get the same values. Existing columns with these names are replaced.
    """
    leaks_by_document = leaks.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in ("question_overlap", "answer_overlap")),
    )
    return unnest_columns(
        nest_columns(documents).join(
            leaks_by_document, col("row.doc_id").eqNullSafe(col("doc_id")), "left"
        ),
        contaminated=isnotnull("item_ids"),
        item_ids=coalesce("item_ids", array()),
        question_overlap=coalesce("question_overlap", lit(0.0)),
        answer_overlap=coalesce("answer_overlap", lit(0.0)),
    )


def _segment_benchmark(benchmark: DataFrame, limits: Thresholds) -> DataFrame:
    """Tokenize each benchmark item and return its packed word hashes and segments."""

    def iter_items(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            tokenized_columns = (
                tokenize_alphanumeric(column).by_text() for column in batch.columns[1:]
            )
            for item_id, *field_words in zip(
                batch["item_id"].to_pylist(), *tokenized_columns
            ):
                question, answer = (
                    field_words
                    if len(field_words) == 2
                    else np.split(
                        field_words[0], [len(field_words[0]) - len(field_words[0]) // 3]
                    )
                )
                yield item_id, question.tobytes(), answer.tobytes(), list(
                    _split_into_segments(question, answer, limits)
                )

    text_columns = (
        ("question", "answer")
        if {"question", "answer"} <= set(benchmark.columns)
        else ("text",)
    )
    distinct_items = benchmark.select(
        col("item_id").cast("long"), *map(valid_text, text_columns)
    ).distinct()
    return map_batches(
        distinct_items,
        lambda batches: iter_column_batches(iter_items(batches)),
        _ITEM_SCHEMA,
    )


def _split_into_segments(
    question: np.ndarray, answer: np.ndarray, limits: Thresholds
) -> Iterator[tuple[np.ndarray, bool]]:
    """Yield overlapping segments so that every verbatim span fits within one.

    If the question or answer is shorter than ``min_words``, the two are concatenated and indexed together.
    """
    all_words = np.concatenate([question, answer])
    boundary_words = limits.verbatim_words - 1
    if min(len(question), len(answer)) >= limits.min_words:
        texts = (
            (question, True),
            (answer, True),
            (
                np.concatenate([question[-boundary_words:], answer[:boundary_words]]),
                False,
            ),
        )
    else:
        texts = (
            ((all_words, len(all_words) >= limits.min_words),)
            if len(all_words) >= _TERM_WORDS
            else ()
        )
    for words, divisible in texts:
        terms = hash_word_ngrams(words, _TERM_WORDS).view(np.int64)
        overlap = limits.verbatim_words - _TERM_WORDS
        starts = np.arange(max(len(terms) - overlap, 1))
        for span_starts in np.array_split(
            starts, math.ceil(len(starts) / (_SEGMENT_WORDS - overlap))
        ):
            yield terms[span_starts[0] : span_starts[-1] + overlap + 1], divisible


def _build_postings(
    items: DataFrame, limits: Thresholds, store: Materializer
) -> DataFrame:
    """Compute BM25 weights per term and segment over the whole benchmark, normalized by each segment's threshold."""
    segments = items.select("item", posexplode("segments").alias("segment", "own"))
    segments = segments.select(
        "item", "segment", "own.*", array_size("own.terms").alias("length")
    )
    num_segments, mean_length = segments.agg(count("*"), avg("length")).first()
    terms = segments.select("item", "segment", "length", explode("terms").alias("term"))
    term_freqs = store(terms.groupBy(*terms.columns).count())
    doc_freq = count("*")
    idf = log1p((num_segments - doc_freq + 0.5) / (doc_freq + 0.5))
    terms_with_idf = skew_aware_join(
        term_freqs,
        store(
            term_freqs.groupBy("term").agg(idf.alias("idf"), doc_freq.alias("weight"))
        ),
        ["term"],
    )
    saturation = _K1 * (1 - _B + _B * col("length") / (mean_length or 1))
    score = col("idf") * col("count") * (_K1 + 1) / (col("count") + saturation)
    scores = map_from_entries(collect_list(struct("term", score))).alias("scores")
    scored_segments = segments.join(
        terms_with_idf.groupBy("item", "segment").agg(scores), ["item", "segment"]
    )
    with_thresholds = scored_segments.select(
        "item", "segment", "scores", _retrieval_threshold(limits).alias("threshold")
    )
    postings = with_thresholds.select("*", explode("scores").alias("term", "score"))
    impact = floor(_THRESHOLD_SCALE * col("score") / col("threshold")) + 1
    return postings.select("term", "item", "segment", impact.alias("impact"))


def _retrieval_threshold(limits: Thresholds) -> Column:
    """Return the minimum score at which a segment is retrieved, given its ``terms`` and their ``scores``."""
    verbatim_terms = limits.verbatim_words - _TERM_WORDS + 1

    def sum_distinct_scores(span: Column) -> Column:
        return aggregate(
            array_distinct(span), lit(0.0), lambda acc, term: acc + term["score"]
        )

    def compute_threshold(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - verbatim_terms + 1, lit(1)))
        min_span_score = array_min(
            transform(
                starts,
                lambda start: sum_distinct_scores(
                    F.slice(terms, start, verbatim_terms)
                ),
            )
        )
        return least(
            min_span_score,
            when(col("divisible"), limits.bm25_share * sum_distinct_scores(terms)),
        )

    return let(
        transform(
            "terms", lambda term: struct(term, col("scores")[term].alias("score"))
        ),
        compute_threshold,
    )


class _BenchmarkIndex:
    """In-memory inverted index over one benchmark shard, searched on the executors."""

    def __init__(self, items: pa.Table, postings: pa.Table) -> None:
        self.items = items.sort_by("item").combine_chunks()
        terms, item_keys, segment_ids, impacts = (
            column.to_numpy() for column in postings.columns
        )
        item_rows = np.searchsorted(self.items["item"].to_numpy(), item_keys)
        stride = int(segment_ids.max(initial=0)) + 1
        segment_keys, entries = np.unique(
            item_rows * stride + segment_ids, return_inverse=True
        )
        self.item_of_entry = segment_keys // stride
        self.lists = BlockMaxIndex(terms.view(np.uint64), entries, impacts)
        self.full_scores = np.bincount(entries, impacts)

    def search(self, batches: Batches, limits: Thresholds) -> Iterator[list]:
        """Return the verified matches for all passages in the given document batches."""
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], 2 * MIB)
        )
        return iter_column_batches(
            match for documents in chunks for match in self._matches(documents, limits)
        )

    def _matches(
        self, documents: pa.RecordBatch, limits: Thresholds
    ) -> Iterator[tuple]:
        words = tokenize_alphanumeric(documents["text"])
        for start, entry, score in self._retrieve(words):
            doc_row, item_row = (
                np.searchsorted(words.bounds, start, "right") - 1,
                self.item_of_entry[entry],
            )
            question, answer = (
                np.frombuffer(self.items[name][item_row].as_py(), np.uint64)
                for name in _ITEM_SCHEMA.names[1:3]
            )
            margin = len(question) + len(answer) + _SEGMENT_WORDS
            context_start, context_end = np.clip(
                [start - margin, start + _PASSAGE_STRIDE + margin],
                *words.bounds[doc_row:][:2],
            )
            if overlaps := _verify_match(
                question, answer, words.hashes[context_start:context_end], limits
            ):
                ids = (
                    documents["doc_id"][doc_row].as_py(),
                    self.items["item_id"][item_row].as_py(),
                )
                yield *ids, *overlaps, score / self.full_scores[entry]

    def _retrieve(self, words: HashedWords) -> list[tuple[int, int, int]]:
        """Query the index with every passage, identifying each by the position of its first word."""
        positions, posting_lists = self.lists.find_lists(
            hash_word_ngrams(words.hashes, _TERM_WORDS)
        )
        doc_rows = np.searchsorted(words.bounds, positions, "right") - 1
        in_document = positions + _TERM_WORDS <= words.bounds[doc_rows + 1]
        passage, offset = np.divmod(positions - words.bounds[doc_rows], _PASSAGE_STRIDE)
        in_previous_passage = in_document & (passage > 0) & (offset < _SEGMENT_WORDS)
        starts = np.concatenate(
            [
                (positions - offset)[in_document],
                (positions - offset - _PASSAGE_STRIDE)[in_previous_passage],
            ]
        )
        return self.lists.retrieve(
            starts,
            np.concatenate(
                [posting_lists[in_document], posting_lists[in_previous_passage]]
            ),
            _THRESHOLD_SCALE,
        )


def _verify_match(
    question: np.ndarray, answer: np.ndarray, text: np.ndarray, limits: Thresholds
) -> tuple | None:
    """Return the matched word count and the question and answer overlaps, or None if the thresholds are not met."""
    verbatim_mask = _covered_word_mask(
        np.concatenate([question, answer]), text, limits.verbatim_words
    )
    matched_mask = verbatim_mask | np.concatenate(
        [
            _covered_word_mask(field, text, _MATCH_NGRAM_SIZE)
            for field in (question, answer)
        ]
    )
    question_matches, answer_matches = (
        int(field.sum()) for field in np.split(matched_mask, [len(question)])
    )
    has_question = len(question) > 0 and question_matches >= limits.overlap * len(
        question
    )
    has_answer = answer_matches >= max(limits.overlap * len(answer), limits.min_words)
    if not (
        verbatim_mask.any()
        or has_answer
        or (has_question and question_matches + answer_matches >= limits.min_words)
    ):
        return None
    field_counts = ((question_matches, len(question)), (answer_matches, len(answer)))
    return question_matches + answer_matches, *(
        matches / length if length else None for matches, length in field_counts
    )


def _covered_word_mask(
    words: np.ndarray, text: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that also occurs in ``text``, with n capped at ``len(words)``."""
    ngram_size = min(ngram_size, len(words))
    return (
        np.convolve(_shared_ngram_mask(words, text, ngram_size), np.ones(ngram_size))
        > 0
        if ngram_size
        else np.zeros(0, bool)
    )


def _shared_ngram_mask(
    words: np.ndarray, text: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the n-grams of ``words`` that also occur in ``text``."""
    ngrams = hash_word_ngrams(words, ngram_size)
    text_ngrams = np.sort(hash_word_ngrams(text, ngram_size))
    return np.searchsorted(text_ngrams, ngrams, "left") < np.searchsorted(
        text_ngrams, ngrams, "right"
    )
