"""Exact Jaccard self-join on word shingles for clustering near-duplicate documents.

1. Exact duplicates are collapsed, and each distinct text is indexed by its prefix signatures
   (see :mod:`chargetide.llm.prefixes`). Texts that share a signature and pass the size filter are candidates.
2. Each candidate is assigned to the group (``home``) of the most typical text that shares a signature with it,
   and is verified there. Large groups are split into blocks, each of which is verified against the first.
3. Each home group is divided into two subgroups (``circle``): settled texts, which need no further comparison
   with each other, and the rest. A second pass compares candidates across subgroups and within unsettled ones.
4. That pass assigns each pair to one screening partition (``meeting``), which reads only bitmaps (see
   :mod:`chargetide.llm.verification`). Shingles are fetched only for pairs that pass the bitmap filter.

Every link that could merge two components is found. Texts already known to be connected are not
compared, so the cost of a million near-duplicates of one page is linear rather than quadratic.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chargetide.frames import deal_out
from chargetide.llm.batches import (
    Batches,
    expand_counts,
    map_batches,
    run_starts,
    slice_by_bytes,
)
from chargetide.llm.components import find_connected_components
from chargetide.llm.prefixes import CLASS_LIMITS, compute_signatures
from chargetide.llm.shingles import find_shared_shingles
from chargetide.llm.tables import skew_aware_join
from chargetide.llm.verification import Effort, JaccardVerifier, build_bitmaps
from chargetide.sources.storage import Materializer, materialize, scratch

log = logging.getLogger(__name__)

# A text with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_BLOCK_SLOT = 2_000
_POSTINGS_PER_SALT = 100_000
# Bitmaps are small enough for a screening partition to hold several blocks of texts on each side.
_BLOCKS_PER_SIDE = 4

_POSTING_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("signature", "reach", "doc_id", "size", "typicality")
    ]
)
_LINK_SCHEMA = pa.schema([("node", pa.int64()), ("parent", pa.int64())])
_PAIR_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("other_id", pa.int64()), ("similarity", pa.float64())]
)
_HOME_BLOCK_KEYS = ["members", "home", "block"]
_VERIFIED_SCHEMA = pa.schema(
    [
        *_LINK_SCHEMA,
        ("settled", pa.bool_()),
        *((name, pa.int64()) for name in _HOME_BLOCK_KEYS),
    ]
)
_CELL_KEYS = ["venue", "meeting", "cell"]
_SCREENED_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*_CELL_KEYS, "doc_id", "size")),
        ("partners", pa.binary()),
    ]
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_size: int = 256,
    effort: Effort | None = None,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by linking pairs with at least ``percent`` Jaccard similarity.

    A document's shingles are its distinct n-grams of ``shingle_words`` words; a shorter document is a single
    shingle. Words are split on ASCII whitespace, with A to Z lowercased. Texts are never truncated.
    The result has one row per ``doc_id``, with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), and ``n_copies`` and ``original_id`` (the count and minimum of the ids with identical text).

    A null, empty or blank text has no shingles and no links. The similarity threshold is inclusive.
    Rows with a null id are dropped; rows with the same id are deduplicated, keeping the text with the
    greatest :func:`text_digest`. Other columns are ignored, and empty input gives an empty result.
    ``class_limits`` and ``block_size`` affect only performance, and ``effort`` counts the pairs that
    were compared.
    """
    verifier = JaccardVerifier(percent, effort or Effort.of(documents.sparkSession))
    with scratch(documents.sparkSession) as store:
        doc_digests, originals, shingle_sets = _build_distinct_shingle_sets(
            documents, shingle_words, percent, store
        )
        links = _find_spanning_links(
            shingle_sets,
            _find_candidates(shingle_sets, percent, class_limits, store),
            verifier,
            block_size,
            store,
        )
        log.info(
            "Screened %s pairs and verified %s",
            verifier.effort.screened,
            verifier.effort.verified,
        )
        roots = find_connected_components(links, store).withColumnRenamed(
            "node", "doc_id"
        )

        originals_with_roots = originals.join(
            shingle_sets.select("doc_id", "size"), "doc_id"
        ).join(roots, "doc_id", "left")
        root = when(col("size") > 0, coalesce("parent", "doc_id")).alias("root")
        duplicate_columns = col("weight").alias("n_copies"), col("doc_id").alias(
            "original_id"
        )
        by_digest = store(
            originals_with_roots.select(
                "digest", "weight", "size", root, *duplicate_columns
            )
        )
        component_columns = col("size").alias("n_shingles"), coalesce(
            "root", "doc_id"
        ).alias("component_id")
        return materialize(
            skew_aware_join(doc_digests, by_digest, ["digest"]).select(
                "doc_id", *component_columns, "n_copies", "original_id"
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_size: int = 256,
    effort: Effort | None = None,
) -> DataFrame:
    """Return every similar pair of distinct texts as ``doc_id`` (the smaller id), ``other_id`` and ``similarity``.

    The rules of :func:`find_near_duplicates` apply, and exact duplicates are represented by their ``original_id``.
    Prefer that function for clustering, since the number of pairs can be quadratic in the cluster size.
    """
    verifier = JaccardVerifier(percent, effort or Effort.of(documents.sparkSession))
    with scratch(documents.sparkSession) as store:
        *_, shingle_sets = _build_distinct_shingle_sets(
            documents, shingle_words, percent, store
        )
        candidates = _find_candidates(shingle_sets, percent, class_limits, store)
        members = _assign_home_groups(candidates, block_size, store)
        members = members.withColumns(
            {"settled": lit(False), "block": lit(None).cast("long")}
        )
        cells = _build_verification_cells(
            candidates, members, shingle_sets, verifier, block_size, store
        )
        return materialize(
            cells.applyInArrow(
                lambda cell: _compute_cell_pairs(cell, verifier),
                from_arrow_schema(_PAIR_SCHEMA),
            )
        )


def with_link_counts(clusters: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_links`` to the result of :func:`find_near_duplicates`.

    ``pairs`` is the result of :func:`find_similar_pairs` for the same documents. ``n_links`` is the number of
    other documents directly linked to a document, including its exact duplicates and those of its neighbors.
    Duplicates are counted without generating their pairs, and a text without words has no links.
    """
    originals = clusters.where(
        (col("doc_id") == col("original_id")) & (col("n_shingles") > 0)
    )
    edges = pairs.select("doc_id", "other_id").union(pairs.select("other_id", "doc_id"))
    degrees = (
        edges.groupBy("doc_id")
        .agg(count("*").alias("weight"))
        .join(originals.select("doc_id", "n_copies"), "doc_id")
    )
    neighbors = skew_aware_join(edges, materialize(degrees), ["doc_id"]).groupBy(
        col("other_id").alias("original_id")
    )
    neighbor_counts = originals.join(
        neighbors.agg(F.sum("n_copies").alias("others")), "original_id", "left"
    )
    n_links = (col("n_copies") - 1 + coalesce("others", lit(0))).alias("n_links")
    link_counts = materialize(
        neighbor_counts.select("original_id", n_links, col("n_copies").alias("weight"))
    )
    return (
        skew_aware_join(clusters, link_counts, ["original_id"], "left")
        .fillna(0, "n_links")
        .select(*clusters.columns, "n_links")
    )


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of a text, treating null as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def _build_distinct_shingle_sets(
    documents: DataFrame, shingle_words: int, percent: int, store: Materializer
) -> tuple[DataFrame, ...]:
    """Return the digest of each document, the first document for each digest, and that document's shingle set.

    Shingles are null for texts that share too few of them to reach the similarity threshold.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("Expected shingle_words >= 1 and 0 < percent <= 100")
    texts = documents.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        text_digest("text").alias("digest"),
        coalesce("text", lit("")).alias("text"),
    )
    text_sizes = texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    doc_digests = store(
        text_sizes.groupBy("doc_id").agg(
            F.max("digest").alias("digest"), F.sum("bytes").alias("bytes")
        )
    )
    originals = store(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("weight")
        )
    )
    (total_bytes,) = doc_digests.agg(F.sum("bytes")).first()

    shingle_sets = find_shared_shingles(
        texts, originals, total_bytes or 0, shingle_words
    )
    can_link = (col("size") > 0) & (
        octet_length("shingles") / 8 * 100 >= col("size") * percent
    )
    masked_columns = {
        name: when(can_link, col(name)) for name in ("shingles", "counts")
    }
    return doc_digests, originals, store(shingle_sets.withColumns(masked_columns))


def _find_spanning_links(
    shingle_sets: DataFrame,
    candidates: DataFrame,
    verifier: JaccardVerifier,
    block_size: int,
    store: Materializer,
) -> DataFrame:
    """Return verified links that have the same connected components as the full similarity graph."""
    blocks = _group_by_home_block(
        _assign_home_groups(candidates, block_size, store), shingle_sets
    )
    verified = store(
        blocks.applyInArrow(
            lambda block: _verify_home_block(block, verifier),
            from_arrow_schema(_VERIFIED_SCHEMA),
        )
    )
    members = verified.where(isnotnull("settled")).withColumnRenamed("node", "doc_id")

    cells = _build_verification_cells(
        candidates, members, shingle_sets, verifier, block_size, store
    )
    second_pass_links = cells.applyInArrow(
        lambda cell: _verify_cell(cell, verifier), from_arrow_schema(_LINK_SCHEMA)
    )
    return verified.select("node", "parent").unionByName(second_pass_links)


def _build_postings(
    batches: Batches, percent: int, class_limits: tuple[int, ...]
) -> Iterator[list]:
    """Yield signature postings for the shingle sets. Typicality is a text's mean log2 shingle count, times 1000."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["shingles"]):
            signatures, typicality = [], []
            for row in batch[row_slice].to_pylist():
                tokens = np.frombuffer(row["shingles"], np.uint64)
                counts = np.frombuffer(row["counts"], np.uint16)
                signatures.append(
                    compute_signatures(
                        tokens, counts, row["size"], percent, class_limits
                    )
                )
                typicality.append(
                    int(1000 * np.log2(counts, dtype=float).sum() / row["size"])
                )
            keys, max_partner_sizes = map(np.concatenate, zip(*signatures))
            row_indices, _ = expand_counts(
                np.array([len(row_keys) for row_keys, _ in signatures])
            )
            doc_metadata = batch[row_slice].select(["doc_id", "size"]).take(row_indices)
            yield [
                keys.view(np.int64),
                max_partner_sizes,
                *doc_metadata.columns,
                np.array(typicality)[row_indices],
            ]


def _size_bound_aggregates() -> list[Column]:
    return [
        count("*").alias("weight"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    ]


def _passes_size_filter() -> Column:
    """Check whether a posting's ``size`` and ``reach`` allow a match within the :func:`_size_bound_aggregates` bounds."""
    return (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))


def _find_candidates(
    shingle_sets: DataFrame,
    percent: int,
    class_limits: tuple[int, ...],
    store: Materializer,
) -> DataFrame:
    """Return the postings that may have a match, each with the ``home`` group key of its signature."""
    build_postings = partial(
        _build_postings, percent=percent, class_limits=class_limits
    )
    postings = store(
        map_batches(
            shingle_sets.where(isnotnull("shingles")), build_postings, _POSTING_SCHEMA
        )
    )
    # A single sort key that orders texts by typicality. Collisions are harmless: the texts just share a home group.
    typicality_key = shiftleft("typicality", 48) + shiftrightunsigned(
        xxhash64("doc_id"), 16
    )
    signature_stats = postings.groupBy("signature").agg(
        *_size_bound_aggregates(), F.max(typicality_key).alias("home")
    )
    signature_stats = store(
        signature_stats.where(col("weight") > 1).withColumn(
            "salts", ceil(col("weight") / _POSTINGS_PER_SALT)
        )
    )
    candidates = skew_aware_join(
        postings.drop("typicality"), signature_stats, ["signature"]
    ).where(_passes_size_filter())
    return store(
        candidates.select("signature", "reach", "doc_id", "size", "home", "salts")
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_buckets_col))


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_buckets_col) - 1)


def _block_fraction(block_size: int) -> Column:
    return greatest(lit(1), col("size") / _SHINGLES_PER_BLOCK_SLOT) / block_size


def _with_shingles(texts: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    return texts.join(
        shingle_sets.where(isnotnull("shingles")).select("doc_id", "shingles"), "doc_id"
    )


def _assign_home_groups(
    candidates: DataFrame, block_size: int, store: Materializer
) -> DataFrame:
    """Assign each candidate text to a ``home`` group and add that group's ``members`` and ``blocks`` counts."""
    members = store(
        candidates.groupBy("doc_id", "size").agg(F.max("home").alias("home"))
    )
    num_blocks = ceil(F.sum(_block_fraction(block_size))).alias("blocks")
    group_stats = members.groupBy("home").agg(
        count("*").alias("members"), count("*").alias("weight"), num_blocks
    )
    return skew_aware_join(members, store(group_stats), ["home"])


def _group_by_home_block(members: DataFrame, shingle_sets: DataFrame) -> GroupedData:
    """Group members by home group and block. Block 0 is a random sample that is replicated to all blocks."""
    members_with_shingles = _with_shingles(
        members.withColumn("sampled", _hash_bucket("blocks") == 0), shingle_sets
    )
    block = explode(
        when(col("sampled"), _all_buckets("blocks")).otherwise(
            array(_hash_bucket("blocks"))
        )
    )
    return members_with_shingles.withColumn("block", block).groupBy("home", "block")


def _route_remaining_candidates(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Assign a routing key (``venue``) to the texts that still have candidates to compare.

    Each pair of subgroups is keyed by the greater one, which is the host side; the lesser is the guest side.
    """
    subgroups = members.select(
        "doc_id", "block", struct("settled", "members", "home").alias("circle")
    )
    postings = candidates.join(subgroups, "doc_id")
    subgroup_stats = postings.groupBy(
        "signature", "salts", col("circle").alias("other")
    ).agg(*_size_bound_aggregates())
    subgroup_stats = subgroup_stats.withColumn(
        "salt", explode(_all_buckets("salts"))
    ).drop("salts")
    subgroup = col("circle")
    other_subgroup = col("other")
    needs_comparison = (subgroup != other_subgroup) | (
        ~subgroup["settled"] & (col("weight") > 1)
    )
    joined = postings.withColumn("salt", _hash_bucket("salts")).join(
        subgroup_stats, ["signature", "salt"]
    )
    return (
        joined.where(needs_comparison & _passes_size_filter())
        .groupBy(
            "doc_id",
            "size",
            "block",
            "circle.home",
            xxhash64(greatest(subgroup, other_subgroup)).alias("venue"),
        )
        .agg(
            bool_or(subgroup >= other_subgroup).alias("is_host"),
            bool_or(subgroup <= other_subgroup).alias("is_guest"),
        )
    )


def _build_verification_cells(
    candidates: DataFrame,
    members: DataFrame,
    shingle_sets: DataFrame,
    verifier: JaccardVerifier,
    block_size: int,
    store: Materializer,
) -> GroupedData:
    """Screen the remaining pairs and group the texts that pass, with their shingles, into cells of up to two blocks."""

    @arrow_udf("binary")
    def compute_bitmaps(shingles: pa.Array, sizes: pa.Array) -> pa.Array:
        return build_bitmaps(shingles, sizes)

    def screen_partition(partition: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_screen_pairs(partition, verifier, block_size)), _SCREENED_SCHEMA
        )

    unshared_count = (col("size") - floor(octet_length("shingles") / 8)).alias("lone")
    sketches = shingle_sets.where(isnotnull("shingles")).select(
        "doc_id", unshared_count, compute_bitmaps("shingles", "size").alias("bitmap")
    )
    partitions = _group_for_screening(
        store(_route_remaining_candidates(candidates, members)),
        sketches,
        _BLOCKS_PER_SIDE * block_size,
        store,
    )
    screened = store(
        partitions.applyInArrow(screen_partition, from_arrow_schema(_SCREENED_SCHEMA))
    )
    return _with_shingles(screened, shingle_sets).groupBy(*_CELL_KEYS)


def _group_for_screening(
    routed_texts: DataFrame, sketches: DataFrame, bucket_size: int, store: Materializer
) -> GroupedData:
    """Group texts into screening partitions so that each host-guest pair within a ``venue`` is compared once.

    Each side is bucketed by a pseudo-random ``draw``, and a partition pairs one host bucket with one guest bucket.
    A guest that is also a host in the same ``venue`` is paired only with host buckets up to its own.
    """
    is_host = col("is_host")
    is_guest = col("is_guest")
    bucket_fraction = _block_fraction(bucket_size)
    bucket_counts = routed_texts.groupBy("venue").agg(
        count("*").alias("weight"),
        ceil(F.sum(when(is_host, bucket_fraction))).alias("host_sides"),
        ceil(F.sum(when(is_guest, bucket_fraction))).alias("guest_sides"),
    )
    joined = skew_aware_join(
        routed_texts, store(bucket_counts.dropna()), ["venue"]
    ).join(sketches, "doc_id")
    joined = joined.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id"), 32) / 2.0**32
    )
    num_host_buckets = col("host_sides")
    zero = lit(0).cast("long")
    host_bucket, guest_bucket = (
        floor(col("draw") * col(name)) for name in ("host_sides", "guest_sides")
    )
    target_host_buckets = sequence(
        zero, when(is_host, host_bucket).otherwise(num_host_buckets - 1)
    )
    host_partitions = when(
        is_host,
        transform(
            _all_buckets("guest_sides"),
            lambda bucket: bucket * num_host_buckets + host_bucket,
        ),
    )
    guest_partitions = when(
        is_guest,
        transform(
            target_host_buckets, lambda bucket: guest_bucket * num_host_buckets + bucket
        ),
    )
    with_roles = joined.select(
        "*",
        posexplode(array(host_partitions, guest_partitions)).alias("visits", "meeting"),
    )
    replicated = with_roles.withColumn("meeting", explode("meeting")).drop(
        "is_guest", "host_sides", "guest_sides"
    )
    return deal_out(replicated, ["venue", "meeting"]).groupBy("venue", "meeting")


def _screen_pairs(
    partition: pa.Table, verifier: JaccardVerifier, block_size: int
) -> Iterator[dict]:
    """Screen the pairs assigned to a partition and yield each cell's texts with the ``partners`` to verify against."""
    hosts, guests = (
        partition.filter(pc.equal(partition["visits"], role)).sort_by("size")
        for role in (0, 1)
    )
    if not len(hosts) or not len(guests):
        return

    def get_pairwise_arrays(name: str) -> tuple[np.ndarray, np.ndarray]:
        return hosts[name].to_numpy()[:, None], guests[name].to_numpy()

    (host_ids, guest_ids), (host_block, guest_block) = get_pairwise_arrays(
        "doc_id"
    ), get_pairwise_arrays("block")
    host_sorts_first = np.where(
        np.equal(*get_pairwise_arrays("draw")),
        host_ids < guest_ids,
        np.less(*get_pairwise_arrays("draw")),
    )
    already_compared = np.equal(*get_pairwise_arrays("home")) & (
        (host_block == guest_block) | (host_block == 0) | (guest_block == 0)
    )
    pair_mask = verifier.screen(
        hosts,
        guests,
        (host_sorts_first | ~guests["is_host"].to_numpy()) & ~already_compared,
    )

    def split_into_blocks(
        texts: pa.Table, has_candidates: np.ndarray
    ) -> list[np.ndarray]:
        cumulative_slots = np.cumsum(
            np.maximum(
                texts["size"].to_numpy()[has_candidates] / _SHINGLES_PER_BLOCK_SLOT, 1
            )
        )
        return np.split(
            np.flatnonzero(has_candidates),
            run_starts(np.ceil(cumulative_slots / block_size))[1:],
        )

    sizes = dict(zip(partition["doc_id"].to_pylist(), partition["size"].to_pylist()))
    base_row = partition[:1].to_pylist()[0]
    cells = product(
        split_into_blocks(hosts, pair_mask.any(axis=1)),
        split_into_blocks(guests, pair_mask.any(axis=0)),
    )
    for cell, (rows, columns) in enumerate(cells):
        cell_mask, cell_guest_ids = pair_mask[np.ix_(rows, columns)], guest_ids[columns]
        partners = dict.fromkeys(cell_guest_ids[cell_mask.any(axis=0)].tolist(), b"")
        partners |= {
            host_id: cell_guest_ids[row].tobytes()
            for host_id, row in zip(host_ids[rows, 0].tolist(), cell_mask)
            if row.any()
        }
        for doc_id, partner_ids in partners.items():
            yield base_row | {
                "cell": cell,
                "doc_id": doc_id,
                "size": sizes[doc_id],
                "partners": partner_ids,
            }


def _verify_home_block(block: pa.Table, verifier: JaccardVerifier) -> pa.Table:
    """Link the similar texts in a block and set their ``settled`` flag, which is null for replicated sample rows.

    If the home group has a single block, all texts are settled. Otherwise, a text is settled if it connects to
    the largest component within the sample, which is the same component in every block.
    """
    block = block.sort_by("doc_id")
    unshared_counts = (
        block["size"].to_numpy() - pc.binary_length(block["shingles"]).to_numpy() // 8
    )
    sketches = pa.table(
        {
            "size": block["size"],
            "lone": unshared_counts,
            "bitmap": build_bitmaps(block["shingles"], block["size"]),
        }
    )
    pair_mask = verifier.screen(sketches, sketches, ~np.tri(len(block), dtype=bool))
    sampled = block["sampled"].to_numpy()
    in_sample = np.outer(sampled, sampled)
    sample_roots = verifier.connect(block, pair_mask & in_sample, np.arange(len(block)))
    roots = verifier.connect(block, pair_mask & ~in_sample, sample_roots)

    settled = np.full(len(block), block["blocks"][0].as_py() == 1)
    if sampled.any():
        settled |= roots == roots[np.bincount(sample_roots[sampled]).argmax()]
    ids = block["doc_id"]
    settled_flags = pa.array(settled, mask=sampled & (block["block"][0].as_py() != 0))
    return pa.table(
        [ids, ids.take(roots), settled_flags, *block.select(_HOME_BLOCK_KEYS).columns],
        _VERIFIED_SCHEMA,
    )


def _candidate_pair_mask(cell: pa.Table) -> np.ndarray:
    ids = cell["doc_id"].to_numpy()
    return np.array(
        [
            np.isin(ids, np.frombuffer(partners, np.int64))
            for partners in cell["partners"].to_pylist()
        ]
    )


def _verify_cell(cell: pa.Table, verifier: JaccardVerifier) -> pa.Table:
    roots = verifier.connect(cell, _candidate_pair_mask(cell), np.arange(len(cell)))
    return pa.table([cell["doc_id"], cell["doc_id"].take(roots)], _LINK_SCHEMA)


def _compute_cell_pairs(cell: pa.Table, verifier: JaccardVerifier) -> pa.Table:
    ids = cell["doc_id"].to_numpy()
    pair_tables = [_PAIR_SCHEMA.empty_table()]
    for row, matched_rows, similarities in verifier.links(
        cell, _candidate_pair_mask(cell), groups=ids
    ):
        ordered_ids = np.minimum(ids[row], ids[matched_rows]), np.maximum(
            ids[row], ids[matched_rows]
        )
        pair_tables.append(pa.table([*ordered_ids, similarities], _PAIR_SCHEMA))
    return pa.concat_tables(pair_tables).combine_chunks()
