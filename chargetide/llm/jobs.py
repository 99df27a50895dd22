"""One job per corpus operator, reading the Parquet tables in an input folder.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from chargetide.llm import (
    chat,
    decontamination,
    fingerprints,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality,
    repair,
    runs,
    sharding,
    top_k,
    warc,
)
from chargetide.sources.inputs import repartition_if_small
from chargetide.sources.storage import Folder, MissingInputError, materialize

# Small enough for a data loader to fetch and shuffle many complete shards.
SHARD_BYTES = 8 * 1024 * 1024

# Brute-force reference queries, in DuckDB SQL, that give the expected output of three of the jobs.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words,
        count(*) OVER same_text AS n_copies, min(doc_id) OVER same_text AS original_id
    FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * shared >= 75 * (p.n + q.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, n_copies, original_id
FROM reached JOIN words USING (doc_id) LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n, n_copies, original_id
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages FROM lines
), judged AS (
    SELECT doc_id, line, place, content <> '' AND pages >= 5 AND pages / site_pages > 0.01 AS removed
    FROM counted JOIN (SELECT source AS site, count(*) AS site_pages FROM documents GROUP BY source)
        ON source IS NOT DISTINCT FROM site
)
SELECT doc_id, source,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END
        AS text,
    count(line)::INTEGER AS n_lines, (count(*) FILTER (removed))::INTEGER AS lines_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def read_table(folder: Folder, name: str) -> DataFrame:
    """Read a corpus table, raising :class:`MissingInputError` if it does not exist."""
    if not folder.exists(f"{name}.parquet"):
        raise MissingInputError(
            f"Input '{name}' is missing: {folder.root} holds no {name}.parquet"
        )
    return folder.spark.read.parquet(folder.path(f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join.find_near_duplicates(
        read_table(Folder(spark, input_dir), "documents")
    )


def near_duplicate_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all similar pairs of distinct texts to ``links``, and return each document's group and link count."""
    documents = read_table(Folder(spark, input_dir), "documents")
    pairs = Folder(spark, output_dir).write_parquet(
        jaccard_join.find_similar_pairs(documents), "links"
    )
    return jaccard_join.with_link_counts(
        jaccard_join.find_near_duplicates(documents), pairs
    )


def documents_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    documents = read_table(Folder(spark, input_dir), "documents")
    return line_dedup.remove_boilerplate(documents.select("doc_id", "source", "text"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding whose id is a multiple of 100."""
    embeddings = read_table(Folder(spark, input_dir), "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding")).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language, holding a third of the documents out of training to measure accuracy."""
    documents = repartition_if_small(
        read_table(Folder(spark, input_dir), "documents").select(
            "doc_id", "text", "lang"
        )
    )
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = language_id.train(documents.filter(~held_out))
    return language_id.identify_languages(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def chat_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format all conversations as training windows with their loss masks."""
    return chat.format_conversations(
        read_table(Folder(spark, input_dir), "conversations")
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality and toxicity, using ``source`` as the host and ``lang`` as the site section."""
    folder = Folder(spark, input_dir)
    documents = repartition_if_small(read_table(folder, "documents"))
    return quality.score_quality(
        documents, read_table(folder, "labels"), host="source", path="lang"
    )


def document_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to ``shards`` in files of at most 8 MiB of text, and return their shard assignments."""
    assigned = sharding.assign_shards(
        read_table(Folder(spark, input_dir), "documents"), SHARD_BYTES
    )
    written = sharding.write_shards(assigned, Folder(spark, output_dir).path("shards"))
    return written.select("doc_id", "shard", "bucket", "depth", "n_bytes")


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to ``archives`` as Zstandard WARC files, and return the records read back from them."""
    path = warc.write_archives(
        read_table(Folder(spark, input_dir), "pages"), Folder(spark, output_dir)
    )
    records = warc.resolve_revisits(warc.read_archives(spark, path))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def benchmark_contamination(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the benchmark items found in each document, and write items too short to index to ``unindexed``."""
    folder = Folder(spark, input_dir)
    documents = read_table(folder, "documents")
    benchmark = read_table(folder, "benchmark").select("item_id", "text")
    Folder(spark, output_dir).write_parquet(
        decontamination.find_unindexed_items(benchmark), "unindexed"
    )
    leaks = decontamination.find_leaks(repartition_if_small(documents), benchmark)
    return decontamination.flag_documents(documents.select("doc_id"), leaks)


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        repartition_if_small(read_table(Folder(spark, input_dir), "documents"))
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repaired_conversations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply minimum-cost edits so that conversation turns alternate, and write a report to ``repairs``."""
    sections = materialize(
        repair.repair_conversations(
            read_table(Folder(spark, input_dir), "conversations")
        )
    )
    Folder(spark, output_dir).write_parquet(
        repair.build_repair_report(sections), "repairs"
    )
    return repair.explode_repaired_turns(sections)


def documents_without_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collapse word sequences repeated four or more times in a row to one occurrence, and list those runs."""
    documents = repartition_if_small(
        read_table(Folder(spark, input_dir), "documents").select("doc_id", "text")
    )
    return runs.collapse_runs(documents, runs.find_runs(documents))


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a similarity fingerprint for each document from its Lempel-Ziv phrases."""
    documents = repartition_if_small(
        read_table(Folder(spark, input_dir), "documents").select("doc_id", "text")
    )
    return fingerprints.with_fingerprints(documents).drop("text")
