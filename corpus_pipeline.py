"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve their input columns, including extra columns of any name.
Every stage processes texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import char_length, coalesce, col, crc32, lit, row_number

from chargetide.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
)
from chargetide.llm.jobs import read_table
from chargetide.llm.tables import unnest_columns, nest_columns
from chargetide.sources.inputs import repartition_if_small
from chargetide.sources.storage import Folder

MIN_LANGUAGE_SCORE = 0.65
# Prose in a known language scores 2 to 4 bits per byte. Above 8, the model is worse than a uniform baseline.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the labelled documents.

    A text is dropped if it is null, contains no letters, is ambiguous between languages or matches none.
    A null ``lang`` is filled with the prediction. If no document has a ``lang``, there is no training data,
    so every text containing a letter is kept. Duplicate rows and null ids get no special handling.
    """
    docs = repartition_if_small(docs)
    model = language_id.train(docs)
    predictions_df = language_id.identify_languages(
        _select_with_row_struct(docs, "text"), model
    )
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    filtered_df = predictions_df.filter(
        is_confident if model.languages else col("text").rlike(r"\p{L}")
    )
    return unnest_columns(filtered_df, lang=coalesce("row.lang", "lang_pred"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute ``n_chars``, and drop documents left null or blank.

    Documents with a null source are treated as one site. Duplicate rows, exact duplicates and near-duplicates
    count as a single page, so a repeatedly crawled article still reaches the next stage, which deduplicates it.
    """
    # Clear the original text in the row struct to avoid shuffling it twice.
    pages_df = _select_with_row_struct(docs, "doc_id", "source", "text").withColumn(
        "row", col("row").withField("text", lit(""))
    )
    cleaned_df = line_dedup.remove_boilerplate(pages_df, copies_count_once=True).filter(
        col("text").rlike(r"\S")
    )
    return unnest_columns(
        cleaned_df, text=col("text"), n_chars=char_length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near-duplicates.

    Rows are also deduplicated by id, and rows with a null id are dropped. Texts with no words are never
    treated as duplicates.
    """
    clusters_df = jaccard_join.find_near_duplicates(docs)
    canonical_ids_df = clusters_df.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    canonical_docs_df = _select_with_row_struct(docs, "doc_id").join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        jaccard_join.text_digest("row.text").desc()
    )
    return unnest_columns(
        canonical_docs_df.withColumn("place", row_number().over(dedup_window)).filter(
            "place = 1"
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, along with any rows sharing their ids.

    Null and empty texts are considered uncontaminated. Nothing is dropped if the benchmark is empty.
    """
    benchmark_df = read_table(Folder(spark, sf_dir), "benchmark").select(
        "item_id", "text"
    )
    leaks_df = decontamination.find_leaks(repartition_if_small(docs), benchmark_df)
    return unnest_columns(
        decontamination.flag_documents(
            _select_with_row_struct(docs, "doc_id"), leaks_df
        ).filter(~col("contaminated"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a packed sequence.

    Every row is packed; a null or empty text yields only the EOS token. Columns other than id and text are ignored.
    """
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(repartition_if_small(docs))
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output under its name.

    Existing output is never overwritten, so ``output_dir`` must not contain a previous run.
    """
    docs = read_table(Folder(spark, sf_dir), "documents")
    output = Folder(spark, output_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(output.path(name))
        docs = spark.read.parquet(output.path(name))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator outputs cannot overwrite the original columns."""
    return nest_columns(docs, **{name: col(name) for name in columns})
