"""Detect and collapse periodic runs (tandem repeats): spans in which a word sequence repeats consecutively.

1. For each *scale* (a power of two, covering periods from ``scale`` to ``2 * scale - 1``), a document is split
   into tiles. They overlap enough that a minimum-length run of any such period fits entirely within one tile.
2. Each tile is scanned independently. It has a boundary every ``scale`` words, and the Z-function of the
   words after a boundary gives the only period at that scale that a run crossing it can have.
3. The part of a run found within a tile is a fragment. Fragments are shuffled by document and period, and
   merged where they overlap by at least one period, which two distinct runs never do.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    get,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from chargetide.frames import deal_out, cumulative_window
from chargetide.functions.arrays import let
from chargetide.functions.numeric import zero_if_null
from chargetide.llm.batches import (
    MIB,
    Batches,
    iter_column_batches,
    iter_rows,
    expand_counts,
    map_batches,
    slice_by_bytes,
)
from chargetide.llm.tables import unnest_columns, nest_columns
from chargetide.llm.words import valid_text, rolling_hashes
from chargetide.sources.storage import materialize

_DOCUMENT_KEYS = ("doc_id", "text_hash")
_OVERLAPS_PER_TILE = 4
# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_WORD_WITH_SPACE_PATTERN = r"\s*+\S++|\s++"

_TILE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_DOCUMENT_KEYS, "scale", "start")]
    + [("words", pa.list_(pa.int32()))]
)
_FRAGMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_DOCUMENT_KEYS, "period", "start", "end")]
    + [("text", pa.string())]
)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: it must span at least ``min_repeats`` periods and ``min_words`` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError(
                "Expected min_repeats >= 4; a shorter run could lie between two boundaries"
            )

    def least_length(self, period: int) -> int:
        """Return the minimum length, in words, of a run with this period."""
        return max(self.min_words, self.min_repeats * period)


def find_runs(
    documents: DataFrame,
    rule: RunRule = RunRule(),
    tile_words: int = 4096,
    shared_bytes: int = MIB,
) -> DataFrame:
    """Return the ``start`` word (0-based), ``length`` and ``period`` of every run in the documents (``doc_id``, ``text``).

    Words are split on ASCII whitespace and compared exactly. Each run is reported once, with its smallest
    period and maximal length. Periods and texts may be of any length. Tiles of texts larger than
    ``shared_bytes`` are repartitioned across tasks; smaller texts are scanned in their current partition. Neither
    that threshold nor ``tile_words``, the minimum stride between tiles, affects the result.

    Null, empty or blank text has no runs. Documents are keyed by ``doc_id``, which may be null, and
    ``text_hash``, so runs from duplicate rows are deduplicated. Other columns are ignored, and empty input
    gives empty output.
    """
    return materialize(
        _merge_fragments(
            _find_run_fragments(
                _with_document_keys(documents), rule, tile_words, shared_bytes
            )
        )
    )


def shorten_documents(
    documents: DataFrame,
    rule: RunRule = RunRule(),
    tile_words: int = 4096,
    shared_bytes: int = MIB,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the collapsed ``text`` and ``runs`` for each distinct document that has runs.

    Follows the same rules as :func:`find_runs` and :func:`collapse_runs`, but carries each text along with its
    fragments. This avoids shuffling the texts that have none, which make up most of a corpus.
    """
    texts = _with_document_keys(documents)
    fragments = materialize(_find_run_fragments(texts, rule, tile_words, shared_bytes))
    fragment_texts = fragments.select(*texts.columns).dropna(subset="text")
    candidates = fragment_texts.union(
        texts.filter(octet_length("text") > shared_bytes)
    ).dropDuplicates(list(_DOCUMENT_KEYS))
    return collapse_runs(candidates, _merge_fragments(fragments)).filter(
        size("runs") > 0
    )


def collapse_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove from each ``text`` every word that falls within a run, after that run's first period.

    ``runs`` is the output of :func:`find_runs` for these documents, or a subset of it. Words are removed with their
    leading whitespace; other whitespace is preserved. All rows and columns are retained, including duplicates, and
    null text becomes empty. Adds a ``runs`` column sorted by start and period, replacing any existing one.
    """
    cut_start = col("start") + col("period")
    end = col("start") + col("length")
    preceding_cuts = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy(cut_start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    retained_span = when(
        cut_start > col("resumed"),
        struct("resumed", (cut_start - col("resumed")).alias("length")),
    )
    runs_with_prev_end = runs.withColumn(
        "resumed", zero_if_null(F.max(end).over(preceding_cuts))
    )
    runs_by_document = runs_with_prev_end.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_list(struct("start", "period", "length"))).alias("runs"),
        sort_array(collect_list(retained_span)).alias("kept"),
        F.max(end).alias("tail"),
    )

    def concat_retained_words(words: Column) -> Column:
        spans = transform(
            "kept", lambda span: F.slice(words, span["resumed"] + 1, span["length"])
        )
        return array_join(
            concat(flatten(spans), F.slice(words, col("tail") + 1, size(words))), ""
        )

    collapsed_text = let(
        regexp_extract_all("text", lit(_WORD_WITH_SPACE_PATTERN), 0),
        concat_retained_words,
    )
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64("text") == col("text_hash")
    )
    return unnest_columns(
        nest_columns(documents, text=valid_text("text")).join(
            materialize(runs_by_document), join_condition, "left"
        ),
        text=when(isnull("runs"), col("text")).otherwise(collapsed_text),
        runs=coalesce("runs", array()),
    )


def build_run_report(documents: DataFrame, shortened: DataFrame) -> DataFrame:
    """Report ``n_runs``, the most repetitive run and two checksums per row, given the :func:`shorten_documents` output.

    The most repetitive run has the highest length-to-period ratio, with ties going to the first. ``runs_sha256`` hashes
    one ``start,length,period`` line per run, and ``collapsed_sha256`` the remaining words joined by single spaces.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = trim(regexp_replace("text", r"\s\s++|[\t-\r]", " "))
    original = (
        _with_document_keys(documents)
        .select(*_DOCUMENT_KEYS, sha2(normalized_text, 256).alias("words"))
        .alias("own")
    )
    changed = materialize(
        shortened.select(
            *_DOCUMENT_KEYS, "runs", sha2(normalized_text, 256).alias("kept")
        )
    ).alias("changed")
    joined = original.join(
        changed,
        [expr(f"own.{key} <=> changed.{key}") for key in _DOCUMENT_KEYS],
        "left",
    )
    with_runs = joined.withColumn("runs", coalesce("runs", array()))
    return with_runs.withColumn(
        "best", aggregate("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        "own.doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(f"best.{name}" for name in ("start", "length", "period")),
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        coalesce("kept", "words").alias("collapsed_sha256"),
    )


def _with_document_keys(documents: DataFrame) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), valid_text("text"))
    return texts.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def _find_run_fragments(
    texts: DataFrame, rule: RunRule, tile_words: int, shared_bytes: int
) -> DataFrame:
    """Return the fragments of all tiles. For documents scanned without a shuffle, the first one carries the ``text``."""
    if tile_words < 1:
        raise ValueError("Expected tile_words >= 1")

    def split_into_tiles(batches: Batches) -> Iterator[list]:
        return (
            columns
            for documents in _split_batches(batches)
            for columns in _build_tiles(documents, rule, tile_words)
        )

    def scan_tiles(tile_batches: Batches) -> Iterator[list]:
        return iter_column_batches(
            (*fragment, None)
            for tiles in tile_batches
            for fragment in _iter_tile_fragments(tiles, rule)
        )

    def split_and_scan(batches: Batches) -> Iterator[list]:
        for documents in _split_batches(batches):
            pending_texts = {tuple(key): text for *key, text in iter_rows([documents])}
            tile_batches = (
                pa.record_batch(columns, schema=_TILE_SCHEMA)
                for columns in _build_tiles(documents, rule, tile_words)
            )
            fragments = (
                fragment
                for tiles in tile_batches
                for fragment in _iter_tile_fragments(tiles, rule)
            )
            yield from iter_column_batches(
                (*fragment, pending_texts.pop(fragment[:2], None))
                for fragment in fragments
            )

    is_large = octet_length("text") > shared_bytes
    repartitioned_tiles = deal_out(
        map_batches(texts.filter(is_large), split_into_tiles, _TILE_SCHEMA),
        [*_DOCUMENT_KEYS, "scale", "start"],
    )
    return map_batches(texts.filter(~is_large), split_and_scan, _FRAGMENT_SCHEMA).union(
        map_batches(repartitioned_tiles, scan_tiles, _FRAGMENT_SCHEMA)
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    keys = [*_DOCUMENT_KEYS, "period"]
    distinct_fragments = fragments.drop("text").distinct()
    preceding_fragments = (
        Window.partitionBy(*keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = col("start") + col("period") <= F.max("end").over(
        preceding_fragments
    )
    return (
        distinct_fragments.withColumn("opens", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(cumulative_window(keys, "start", "end")))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
        )
        .select(*_DOCUMENT_KEYS, "start", "length", "period")
    )


def _split_batches(batches: Batches) -> Batches:
    return (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    )


def _build_tiles(
    documents: pa.RecordBatch, rule: RunRule, tile_words: int
) -> Iterator[list]:
    """Yield the tiles for a batch of documents, one scale at a time, with words dictionary-encoded as integers."""
    tokenized = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(documents["text"]))
    word_ids = tokenized.flatten().dictionary_encode().indices.to_numpy()
    doc_lengths = tokenized.value_lengths().to_numpy()
    doc_offsets = np.cumsum(doc_lengths) - doc_lengths
    scale = 1
    while rule.least_length(scale) <= doc_lengths.max():
        overlap = np.int64(rule.least_length(2 * scale - 1) - 1)
        stride = np.maximum(tile_words, _OVERLAPS_PER_TILE * overlap)
        doc_idx, tile_numbers = expand_counts(
            np.maximum(
                -((overlap - doc_lengths) // stride),
                doc_lengths >= rule.least_length(scale),
            )
        )
        starts = tile_numbers * stride
        tile_lengths = np.minimum(doc_lengths[doc_idx] - starts, stride + overlap)
        tile_idx, word_offsets = expand_counts(tile_lengths)
        tile_word_ids = word_ids[
            (doc_offsets[doc_idx] + starts)[tile_idx] + word_offsets
        ]
        tiles = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(tile_lengths)), tile_word_ids
        )
        yield [
            *documents.select(_DOCUMENT_KEYS).take(doc_idx).columns,
            np.full(len(starts), scale),
            starts,
            tiles,
        ]
        scale *= 2


def _iter_tile_fragments(tiles: pa.RecordBatch, rule: RunRule) -> Iterator[tuple]:
    """Yield each tile's run fragments at its scale, skipping those shorter than the minimum run length."""
    for scale in tiles["scale"].unique().to_pylist():
        scale_tiles = tiles.filter(pc.equal(tiles["scale"], scale))
        words = scale_tiles["words"].flatten().to_numpy()
        tile_lengths = scale_tiles["words"].value_lengths().to_numpy()
        tile_ends = np.cumsum(tile_lengths)
        boundaries = _find_candidate_boundaries(words, scale)
        skip_until = -1
        for boundary, tile_idx in zip(
            boundaries.tolist(),
            np.searchsorted(tile_ends, boundaries, "right").tolist(),
        ):
            if boundary <= skip_until:
                continue
            before = words[tile_ends[tile_idx] - tile_lengths[tile_idx] : boundary]
            after = words[boundary : tile_ends[tile_idx]]
            if not (period := _smallest_period(after[: 4 * scale].tolist(), 2 * scale)):
                continue
            left_length = _common_prefix_length(
                before[::-1], words[: boundary + period][::-1]
            )
            right_length = period + _common_prefix_length(after[period:], after)
            # Skip the boundaries that would find this same span again.
            skip_until = boundary + right_length - period - 2 * scale
            if period >= scale and left_length + right_length >= rule.least_length(
                period
            ):
                position = scale_tiles["start"][tile_idx].as_py() + len(before)
                yield *(
                    scale_tiles[name][tile_idx].as_py() for name in _DOCUMENT_KEYS
                ), period, position - left_length, position + right_length


def _find_candidate_boundaries(words: np.ndarray, scale: int) -> np.ndarray:
    """Prefilter to boundaries where the hash of the next ``2 * scale`` words recurs at a shift within this scale."""
    hashes = rolling_hashes(words, 2 * scale)
    blocks = np.pad(hashes, (0, -len(hashes) % scale)).reshape(-1, scale)
    return scale * np.flatnonzero((blocks[1:] == blocks[:-1, :1]).any(axis=1))


def _smallest_period(words: list[int], span: int) -> int | None:
    """Return the smallest shift below ``span`` at which the Z-function reaches ``span``, or None.

    By the Fine-Wilf theorem, every other such shift is a multiple of it.
    """
    z, left, right = [0], 0, 0
    for shift in range(1, min(span, len(words) - span + 1)):
        matched = min(z[shift - left], right - shift) if shift < right else 0
        while matched < span and words[matched] == words[shift + matched]:
            matched += 1
        if matched == span:
            return shift
        z.append(matched)
        if shift + matched > right:
            left, right = shift, shift + matched
    return None


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    matched = 0
    while matched < len(shorter):
        end = min(2 * matched + 64, len(shorter))
        mismatches = shorter[matched:end] != longer[matched:end]
        if mismatches.any():
            return matched + int(mismatches.argmax())
        matched = end
    return matched
