"""Language identification using prediction by partial matching (PPM).

Each language has a static tree of byte contexts, built from n-gram counts that Spark aggregates over
all its training texts. A byte is encoded in its longest known context. If it never followed that context,
an escape is encoded (method C), the bytes that did are excluded, and the next shorter context is tried.
A text is assigned the language that encodes it in the fewest bits.

Contexts are never pruned. The trees are partitioned instead: all contexts that end in the same two
bytes form a *branch*, and a *part* is a range of branches plus the short contexts that they all share.
Encoding a byte requires only its own branch, so a text's code length is the sum over all parts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    isnotnull,
    lit,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    unhex,
    zip_with,
)

from chargetide.functions.numeric import zero_if_null
from chargetide.llm.batches import MIB, Batches, map_batches, run_starts, slice_by_bytes
from chargetide.llm.tables import skew_aware_join, unnest_columns, nest_columns
from chargetide.llm.words import LOW_BYTE_MASKS, uint64_windows, concat_utf8, valid_text
from chargetide.sources.storage import materialize, scratch

UNDETERMINED = "und"

# This byte never occurs in valid UTF-8. It pads the contexts at the start of a text and is never encoded.
_START_BYTE = 0xFF
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_GRAMS_AT_ONCE = 4 * MIB
_BRANCH_BYTES = 2

_COUNT_SCHEMA = pa.schema(
    [("lang", pa.string()), ("gram", pa.int64()), ("count", pa.int64())]
)


class _ContextLevel(NamedTuple):
    """Statistics for one context length. An n-gram is a context plus the next byte, packed little-endian."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM statistics for one language and a range of branches.

    Both tables hold n-gram counts: ``branches`` for contexts of ``order`` bytes, and ``trunk`` for all of the
    language's n-grams whose context is too short to belong to a single branch.
    """

    def __init__(self, trunk: pa.Table, branches: pa.Table, order: int) -> None:
        self.levels: list[_ContextLevel] = []
        # The empty context falls back to a uniform distribution over all 256 bytes.
        lower_order_grams = np.zeros(1, np.uint64)
        lower_order_probs = np.full(1, 1 / 256)
        for length in range(order + 1):
            count_table = trunk if length < _branch_bytes(order) else branches
            grams = count_table["gram"].to_numpy().view(np.uint64)
            counts = count_table["count"].to_numpy()
            level_grams, gram_idx = np.unique(
                grams >> 8 * (order - length), return_inverse=True
            )
            contexts, context_idx = np.unique(
                level_grams & LOW_BYTE_MASKS[length], return_inverse=True
            )
            level_counts = np.bincount(gram_idx, counts)
            n_symbols = np.bincount(context_idx)
            totals = np.bincount(context_idx, level_counts) + n_symbols
            probs = level_counts / totals[context_idx]
            # PPM exclusion: after an escape, bytes seen in this context are excluded from the shorter context.
            excluded = np.bincount(
                context_idx,
                lower_order_probs[np.searchsorted(lower_order_grams, level_grams >> 8)],
            )
            self.levels.append(
                _ContextLevel(
                    level_grams,
                    -np.log2(probs),
                    contexts,
                    np.log2(totals / n_symbols * (1 - excluded)),
                )
            )
            lower_order_grams = level_grams
            lower_order_probs = probs

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            idx, found = _find(level.grams, grams)
            bits[pending[found]] += level.gram_bits[idx[found]]
            pending, grams = pending[~found], grams[~found]
            idx, escaped = _find(level.contexts, grams & LOW_BYTE_MASKS[length])
            bits[pending[escaped]] += level.escape_bits[idx[escaped]]
            grams = grams >> 8
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class ModelPart:
    """One partition of the model: a range of branches from each language's context tree."""

    order: int
    branches: range
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return this part's code lengths in bits (texts by languages) and the number of bytes encoded per text."""
        bits = np.zeros((len(texts), len(self.trees)))
        byte_counts = np.zeros(len(texts), np.int64)
        for grams, text_idx, starts in _iter_ngrams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams, inverse = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy().astype(np.intp),
            )
            branch = (unique_grams & LOW_BYTE_MASKS[self.order]) >> 8 * (
                self.order - _branch_bytes(self.order)
            )
            in_part = (self.branches.start <= branch) & (branch < self.branches.stop)
            is_coded = _is_coded(unique_grams, self.order) & in_part
            costs = (
                tree.code_lengths(unique_grams) * is_coded
                for tree in self.trees.values()
            )
            bits[text_idx] += np.column_stack(
                [np.add.reduceat(cost[inverse], starts) for cost in costs]
            )
            byte_counts[text_idx] += np.add.reduceat(
                is_coded[inverse], starts, dtype=np.int64
            )
        return bits, byte_counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized n-gram ``counts``, short contexts (``trunk``) and each part's branch range."""

    order: int
    counts: DataFrame
    trunk: pa.Table
    parts: list[range]

    @property
    def languages(self) -> list[str]:
        """The known languages, sorted."""
        return sorted(self.trunk["lang"].unique().to_pylist())

    def load(self, branches: range) -> ModelPart:
        """Build the context trees for one of the ``parts``."""
        counts = (
            self.counts.filter(col("branch").between(branches[0], branches[-1]))
            .drop("branch")
            .toArrow()
        )

        def build_tree(language: str) -> ContextTree:
            is_language = pc.field("lang") == language
            return ContextTree(
                self.trunk.filter(is_language), counts.filter(is_language), self.order
            )

        return ModelPart(
            self.order,
            branches,
            {language: build_tree(language) for language in self.languages},
        )


def train(
    documents: DataFrame, order: int = 3, grams_per_part: int = 1_000_000
) -> LanguageModel:
    """Train a model by counting and materializing all byte n-grams in the full ``text`` of rows with a ``lang``.

    Texts are lowercased, and each run of non-letter ASCII characters becomes one space. Each part is sent to
    every executor, so its size is bounded: it exceeds ``grams_per_part`` by less than one branch. The part size
    does not affect code lengths. At order 3, a branch and the trunk have at most 65,536 n-grams per language.

    Rows with no language or no letters are skipped, duplicate rows are counted each time, and other columns are
    ignored. Empty input produces a model with no languages.
    """
    if not 1 <= order <= 6 or grams_per_part < 1:
        raise ValueError("Expected 1 <= order <= 6 and grams_per_part >= 1")
    labelled = documents.filter(isnotnull("lang")).select("lang", valid_text("text"))
    total = F.sum("count").alias("count")
    n_branches = 256 ** _branch_bytes(order)
    branch_shift = 8 * (order - _branch_bytes(order))
    gram_counts = (
        map_batches(labelled, partial(_count_ngrams, order=order), _COUNT_SCHEMA)
        .groupBy("lang", "gram")
        .agg(total)
    )
    counts = materialize(
        gram_counts.withColumn("branch", shiftright("gram", branch_shift) % n_branches)
    )

    trunk_gram = shiftleft(
        shiftright("gram", branch_shift + 8), branch_shift + 8
    ).alias("gram")
    trunk = counts.groupBy("lang", trunk_gram).agg(total).toArrow()
    branches, sizes = (
        column.to_numpy()
        for column in counts.groupBy("branch").count().toArrow().sort_by("branch")
    )
    split_points = branches[run_starts((np.cumsum(sizes) - sizes) // grams_per_part)][
        1:
    ].tolist()
    return LanguageModel(
        order,
        counts,
        trunk,
        [range(*bounds) for bounds in pairwise([0, *split_points, n_branches])],
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, based only on its full ``text``.

    ``score`` is the posterior probability of the predicted language under a uniform prior. It only compares
    known languages; a high ``bits_per_byte`` indicates an unknown one. A single-part model needs no shuffle.
    Each additional part takes one pass over the texts, and the summed results are joined back to the rows once.

    A text that is null or has no letters gets ``und``, score 0 and null ``bits_per_byte``, as does every text if
    the model has no languages. Ties go to the language that sorts first. All rows, including duplicates, and all
    columns are preserved; existing columns with the output names are replaced. Empty input gives an empty result.
    """
    texts = nest_columns(documents, text=valid_text("text"))
    languages = model.languages
    bits = col("code.bits")
    null_code = lit(None).cast("struct<bits: array<double>, bytes: long>")
    scored = (
        _with_code_lengths(texts, model)
        if languages
        else texts.withColumn("code", null_code)
    )
    min_bits = col("fewest")
    best_language = get(
        lit(languages or [UNDETERMINED]), array_position(bits, min_bits).cast("int") - 1
    )
    return unnest_columns(
        scored.withColumn("fewest", array_min(bits)),
        lang_pred=coalesce(best_language, lit(UNDETERMINED)),
        score=zero_if_null(
            1 / aggregate(bits, lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x))
        ),
        bits_per_byte=min_bits / col("code.bytes"),
    )


def _with_code_lengths(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``code`` struct with each text's per-language ``bits`` and its ``bytes``, null if it has no letters."""
    *earlier_parts, last_part = model.parts
    if not earlier_parts:
        return texts.withColumn("code", _compute_code_lengths(model.load(last_part)))

    def add_codes(left: Column, right: Column) -> Column:
        bits = zip_with(left["bits"], right["bits"], lambda x, y: x + y)
        return struct(
            bits.alias("bits"), (left["bytes"] + right["bytes"]).alias("bytes")
        )

    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    with scratch(texts.sparkSession) as store:
        part_dfs = (
            texts.select(
                "digest", _compute_code_lengths(model.load(part)).alias("code")
            )
            for part in earlier_parts
        )
        dedup_aggs = first("code").alias("code"), count("*").alias("weight")
        codes = reduce(
            DataFrame.union,
            (store(df.groupBy("digest").agg(*dedup_aggs)) for df in part_dfs),
        )
        grouped = codes.groupBy("digest", "weight").agg(
            sort_array(collect_list("code")).alias("codes")
        )
        earlier_sum = aggregate(
            F.slice("codes", 2, len(earlier_parts)), get("codes", 0), add_codes
        ).alias("earlier")
        partial_sums = materialize(grouped.select("digest", "weight", earlier_sum))
    scored = skew_aware_join(texts, partial_sums, ["digest"]).withColumn(
        "code", _compute_code_lengths(model.load(last_part))
    )
    return scored.withColumn("code", add_codes(col("earlier"), col("code")))


def _compute_code_lengths(part: ModelPart) -> Column:
    @arrow_udf("bits array<double>, bytes long")
    def code_lengths_udf(texts: pa.Array) -> pa.Array:
        bits, byte_counts = part.code_lengths(texts)
        bits_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(part.trees), bits.ravel()
        )
        return pa.StructArray.from_arrays(
            [bits_lists, byte_counts],
            ["bits", "bytes"],
            mask=pc.invert(_has_letter(texts)),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when a filter uses its result.
    return code_lengths_udf.asNondeterministic()("text")


def _count_ngrams(batches: Batches, order: int) -> Iterator[list]:
    for batch in batches:
        has_letter = _has_letter(batch["text"])
        for language in batch["lang"].filter(has_letter).unique():
            texts = batch["text"].filter(
                pc.and_(pc.equal(batch["lang"], language), has_letter)
            )
            chunk_counts = [
                np.unique(grams, return_counts=True)
                for grams, *_ in _iter_ngrams(texts, order)
            ]
            grams, counts = map(np.concatenate, zip(*chunk_counts))
            is_coded = _is_coded(grams, order)
            grams, inverse = np.unique(grams[is_coded], return_inverse=True)
            counts = np.bincount(inverse, counts[is_coded]).astype(np.int64)
            yield [pa.repeat(language, len(grams)), grams.view(np.int64), counts]


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of the normalized texts, in chunks of bounded size.

    Each chunk also includes the indices of the texts it covers and the offsets at which their n-grams start.
    """
    for text_slice in slice_by_bytes(texts, _GRAMS_AT_ONCE // 2):
        content, _ = concat_utf8(
            pc.utf8_lower(texts[text_slice]), before=bytes([_START_BYTE] * order) + b" "
        )
        letters = np.frombuffer(content.translate(_ASCII_LETTERS_ONLY), np.uint8)
        is_space = letters == ord(" ")
        letters = letters[~(is_space & np.roll(is_space, 1))]
        windows = uint64_windows(letters.tobytes())[:-order]
        starts = np.flatnonzero(letters == _START_BYTE)[::order]
        for offset in range(0, len(windows), _GRAMS_AT_ONCE):
            grams = (
                windows[offset : offset + _GRAMS_AT_ONCE] & LOW_BYTE_MASKS[order + 1]
            )
            text_idx = np.arange(
                np.searchsorted(starts, offset, "right") - 1,
                np.searchsorted(starts, offset + len(grams)),
            )
            yield grams, text_slice.start + text_idx, np.maximum(
                starts[text_idx] - offset, 0
            )


def _branch_bytes(order: int) -> int:
    return min(order, _BRANCH_BYTES)


def _is_coded(grams: np.ndarray, order: int) -> np.ndarray:
    return grams >> 8 * order != _START_BYTE


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _find(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return idx, (
        sorted_values[idx] == wanted
        if len(sorted_values)
        else np.zeros(len(wanted), bool)
    )
