"""Compression-based document fingerprints (Lempel-Ziv Jaccard distance; Raff and Nicholas, KDD 2017).

A text is parsed into Lempel-Ziv phrases, each the shortest next byte sequence that is not yet in the
dictionary. Texts that compress well together share many phrases, regardless of language or format,
and no tokenization is needed.

Phrase hashes are bucketed into slots, and the fingerprint stores one byte of each slot's minimum hash, or 0
for an empty slot. The fraction of slots in which two fingerprints match estimates the Jaccard similarity
of their phrase sets. Unrelated texts in the same language share short phrases and score about 0.2.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    char_length,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    size,
    substr,
    transform,
    unhex,
    when,
)

from chargetide.functions.arrays import let
from chargetide.llm.phrases import iter_phrase_hashes
from chargetide.llm.tables import skew_aware_join, unnest_columns, nest_columns
from chargetide.llm.words import valid_text
from chargetide.sources.storage import materialize, scratch

# This slot count gives a standard error of at most 0.045.
NUM_SLOTS = 128
# The dictionary is reset when full, as in a compressor, so memory stays bounded for texts of any length.
MAX_DICTIONARY_PHRASES = 1 << 20

_EMPTY_SLOT_HASH = np.iinfo(np.uint64).max


def fingerprint(
    text: Column,
    slots: int = NUM_SLOTS,
    dictionary_phrases: int = MAX_DICTIONARY_PHRASES,
) -> Column:
    """Compute a ``slots``-byte fingerprint of an entire string or binary value. It depends only on the input bytes.

    Null is treated as empty, and an empty text has only empty slots.
    """
    if slots < 1 or dictionary_phrases < 1:
        raise ValueError("Expected slots >= 1 and dictionary_phrases >= 1")

    @arrow_udf("binary")
    def compute_fingerprints(contents: pa.Array) -> pa.Array:
        min_hashes = np.full(len(contents) * slots, _EMPTY_SLOT_HASH, np.uint64)
        for row_indices, hashes in iter_phrase_hashes(contents, dictionary_phrases):
            np.minimum.at(
                min_hashes,
                row_indices * slots + (hashes % slots).astype(np.intp),
                hashes // slots,
            )
        slot_bytes = (
            np.where(min_hashes == _EMPTY_SLOT_HASH, 0, 1 + min_hashes % 255)
            .astype(np.uint8)
            .reshape(-1, slots)
        )
        return pa.array(map(bytes, slot_bytes), pa.binary())

    return compute_fingerprints(coalesce(text.cast("binary"), lit(b"")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots, from 0 to 1, ignoring slots that are empty in both fingerprints.

    The result is 1 for equal fingerprints, including those of empty texts, and null if either is null or their
    lengths differ.
    """

    def compare_slot(slot: Column) -> Column:
        left_byte, right_byte = (substr(side, slot, lit(1)) for side in (left, right))
        return when(left_byte != right_byte, False).when(left_byte != lit(b"\0"), True)

    slot_matches = array_compact(
        transform(sequence(lit(1), octet_length(left)), compare_slot)
    )
    match_ratio = let(
        slot_matches, lambda slots: size(array_remove(slots, False)) / size(slots)
    )
    return when(left == right, 1.0).when(
        octet_length(left) == octet_length(right), match_ratio
    )


def with_fingerprints(documents: DataFrame, slots: int = NUM_SLOTS) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    No shuffle is needed. Duplicate rows and null ids are preserved, and empty input gives an empty result.
    """
    return documents.withColumn("fingerprint", fingerprint(col("text"), slots))


def with_similarity(
    df: DataFrame, fingerprints: DataFrame, other_id: str = "other_id"
) -> DataFrame:
    """Add ``likeness``, the similarity between each row's ``fingerprint`` and that of the document it references.

    ``df`` should already be materialized. ``fingerprints`` has ``doc_id`` and ``fingerprint``; for duplicate ids,
    the maximum fingerprint is used. Only fingerprints are shuffled, and any number of rows may reference the same
    document. The similarity is null if ``other_id`` is null or unmatched. All rows and columns are preserved,
    except that an existing ``likeness`` column is replaced.
    """
    keyed_rows = nest_columns(df, doc_id=col(other_id))
    key_counts = keyed_rows.groupBy("doc_id").agg(count("*").alias("weight"))
    lookup = fingerprints.groupBy("doc_id").agg(F.max("fingerprint").alias("other"))
    has_join_key = isnotnull("doc_id")
    joined = skew_aware_join(
        keyed_rows.filter(has_join_key),
        materialize(key_counts.join(lookup, "doc_id", "left")),
        ["doc_id"],
    )
    all_rows = joined.unionByName(
        keyed_rows.filter(~has_join_key), allowMissingColumns=True
    )
    return unnest_columns(
        all_rows, likeness=fingerprint_similarity(col("row.fingerprint"), col("other"))
    )


def measure_edits(documents: DataFrame, slots: int = NUM_SLOTS) -> DataFrame:
    """Measure the similarity of each document's ``text`` to its ``edited_text`` and to another document.

    ``documents`` also has ``doc_id`` and ``next_id``, the id of the other document. Each input row produces one row
    with ``doc_id``, ``n_chars``, the edited text's SHA-256, both fingerprints in hex, ``near_edited`` and
    ``near_next``, following :func:`fingerprint` and :func:`with_similarity`. Other columns are ignored.
    """
    text = col("text")
    edited_text = col("edited_text")
    fingerprinted = documents.select(
        "doc_id", "next_id", valid_text("text"), valid_text("edited_text")
    ).select(
        "doc_id",
        "next_id",
        char_length(text).cast("long").alias("n_chars"),
        unhex(sha2(edited_text, 256)).alias("edited_sha256"),
        fingerprint(text, slots).alias("fingerprint"),
        fingerprint(edited_text, slots).alias("edited_fingerprint"),
    )
    hex_digests = (
        lower(F.hex(name)).alias(name)
        for name in ("edited_sha256", "fingerprint", "edited_fingerprint")
    )
    near_edited = fingerprint_similarity(col("fingerprint"), col("edited_fingerprint"))
    with scratch(documents.sparkSession) as store:
        fingerprinted = store(fingerprinted)
        compared = with_similarity(fingerprinted, fingerprinted, "next_id").withColumn(
            "near_edited", near_edited
        )
        near_next = col("likeness").alias("near_next")
        return materialize(
            compared.select("doc_id", "n_chars", *hex_digests, "near_edited", near_next)
        )
