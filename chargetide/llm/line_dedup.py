"""Boilerplate removal: drop lines repeated across a large share of a site's pages. No Python runs on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    avg,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from chargetide.functions.arrays import let
from chargetide.functions.numeric import zero_if_null
from chargetide.llm.tables import skew_aware_join, unnest_columns, nest_columns
from chargetide.sources.storage import Materializer, materialize, scratch

_TRIM_CHARS = " \t\r\f\v"

# The largest sites use a broadcast join to avoid shuffling their pages. These limits bound the broadcast size.
_MAX_LARGE_SITES = 2_000
_LINES_PER_LARGE_SITE = 1_000

# Pages are compared by a bottom-k MinHash sketch: the five-word shingles with the smallest hashes in the full text.
_SKETCH_SIZE, _SHINGLE_WORDS = 16, 5
# Share of unique content: the maximum for a near-duplicate page, and the minimum for a clearly different page.
_NEAR_COPY_SHARE, _DIFFERENT_SHARE = 0.25, 0.5


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    copies_count_once: bool = False,
) -> DataFrame:
    """Drop from each page (``doc_id``, ``text``) the lines found on more than ``max_ratio`` of its host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their text.
    Lines are split on line feeds and trimmed before comparison, and each line is counted once per page.
    The result has every row and column of ``pages``, plus the cleaned ``text``, ``n_lines`` (before
    removal) and ``lines_removed``, which replace any existing columns with those names.

    With ``copies_count_once``, a host's pages with identical text count as one page in both the numerator and
    denominator of the ratio. The pages containing a line also count as one if they are near-duplicates, sharing
    on average three quarters of their content. Such a line is removed only if enough clearly different pages also
    contain it. Enable this before deduplication, or a frequently crawled article is treated as all boilerplate.

    Blank lines and lines exactly at the ratio are always kept. A page with only boilerplate becomes
    empty. A null text stays null, has no lines, and still counts as a page. Pages with a null host are
    treated as one site. Duplicate rows count as separate pages, null ids are allowed, texts are never
    truncated, and empty input gives an empty result.
    """
    if not 0 <= max_ratio <= 1 or min_pages < 1:
        raise ValueError("Expected 0 <= max_ratio <= 1 and min_pages >= 1")

    def is_frequent(count: Column) -> Column:
        return (count >= min_pages) & (count / col("site_pages") > max_ratio)

    keyed = nest_columns(
        pages, site=xxhash64(host), content=xxhash64("text"), lines=split("text", "\n")
    )
    keyed = keyed.withColumn("page", xxhash64("row.doc_id", "content"))
    with scratch(pages.sparkSession) as store:
        hash_columns = [
            transform("lines", _line_hash).alias("lines"),
            *[_minhash_sketch("row.text")] * copies_count_once,
        ]
        hashed = store(keyed.select("site", "page", "content", *hash_columns))
        pages_to_count = (
            store(hashed.drop("page").distinct()) if copies_count_once else hashed
        )
        sites = store(
            pages_to_count.groupBy("site").agg(
                F.count("*").alias("site_pages"), F.count("*").alias("weight")
            )
        )
        frequent_lines = store(
            _find_repeated_lines(pages_to_count, sites, min_pages).filter(
                is_frequent(col("weight"))
            )
        )
        if copies_count_once:
            line_stats = _with_unique_content_stats(
                frequent_lines, pages_to_count, store
            )
            frequent_lines = store(
                line_stats.filter(
                    (col("own_share") > _NEAR_COPY_SHARE)
                    | is_frequent(col("different"))
                )
            )
        boilerplate = frequent_lines.select("site", "line", "weight")
        large_sites = broadcast(materialize(_select_large_sites(sites, boilerplate)))
        removals = materialize(
            _find_lines_to_remove(
                hashed.join(large_sites, "site", "left_anti"), boilerplate
            )
        )

    split_pages = keyed.withColumn("row", col("row").withField("text", lit("")))
    lines = col("lines")
    kept_lines = F.filter(
        lines, lambda line: ~array_contains("listed", _line_hash(line)).eqNullSafe(True)
    )
    large_site_pages = split_pages.join(large_sites, "site").select(
        "row", lines, kept_lines.alias("kept")
    )

    # The pages of all other sites are shuffled once, by page rather than by site.
    kept_positions = array_except(
        sequence(lit(0), array_size(lines) - 1), coalesce("removed", array())
    )
    other_pages = split_pages.join(large_sites, "site", "left_anti").join(
        removals, ["site", "page"], "left"
    )
    other_pages = other_pages.select(
        "row", lines, transform(kept_positions, lambda pos: lines[pos]).alias("kept")
    )
    return unnest_columns(
        large_site_pages.unionByName(other_pages),
        text=array_join("kept", "\n"),
        n_lines=zero_if_null(array_size(lines)),
        lines_removed=zero_if_null(array_size(lines) - array_size("kept")),
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _minhash_sketch(text: str) -> Column:
    def bottom_k_hashes(words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(array_size(words) - _SHINGLE_WORDS + 1, lit(1))
        )
        shingles = transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )
        return array_distinct(F.slice(sort_array(shingles), 1, _SKETCH_SIZE))

    return let(split(text, r"\s+"), bottom_k_hashes).alias("sketch")


def _explode_distinct_lines() -> Column:
    return explode(array_distinct(array_compact("lines"))).alias("line")


def _find_repeated_lines(
    pages: DataFrame, sites: DataFrame, min_pages: int
) -> DataFrame:
    """Return lines on at least ``min_pages`` of a site's pages, with that count as ``weight`` and ``site_pages``."""
    repeated = (
        pages.select("site", _explode_distinct_lines())
        .groupBy("site", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    return skew_aware_join(repeated, sites, ["site"]).withColumnRenamed(
        "count", "weight"
    )


def _with_unique_content_stats(
    frequent_lines: DataFrame, pages: DataFrame, store: Materializer
) -> DataFrame:
    """Add each line's mean share of unique page content (``own_share``) and count of clearly ``different`` pages.

    A shingle counts as common rather than unique if it appears on at least half as many pages as the line.
    """
    shingles = pages.select("site", "content", explode("sketch").alias("shingle"))
    counts = (
        shingles.groupBy("site", "shingle")
        .count()
        .filter("count > 1")
        .withColumn("weight", col("count"))
    )
    repeated = skew_aware_join(shingles, store(counts), ["site", "shingle"])
    shingle_freqs = repeated.groupBy("site", "content").agg(
        collect_list("count").alias("holders")
    )
    page_stats = pages.select(
        "site", "content", "lines", size("sketch").alias("shingles")
    )
    lines = store(page_stats.join(shingle_freqs, ["site", "content"], "left")).select(
        "*", _explode_distinct_lines()
    )

    n_common = zero_if_null(
        array_size(F.filter("holders", lambda count: 2 * count >= col("line_pages")))
    )
    unique_share = 1 - n_common / col("shingles")
    return (
        skew_aware_join(
            lines,
            frequent_lines.withColumn("line_pages", col("weight")),
            ["site", "line"],
        )
        .groupBy("site", "line", "site_pages", col("line_pages").alias("weight"))
        .agg(
            avg(unique_share).alias("own_share"),
            count_if(unique_share >= _DIFFERENT_SHARE).alias("different"),
        )
    )


def _select_large_sites(sites: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return the largest sites with few enough boilerplate lines to broadcast, with those lines in ``listed``."""
    line_counts = sites.join(boilerplate.groupBy("site").count(), "site", "left")
    by_size = line_counts.filter(
        zero_if_null("count") <= _LINES_PER_LARGE_SITE
    ).orderBy(desc("site_pages"), "site")
    top_sites = by_size.limit(_MAX_LARGE_SITES).select("site")
    site_lines = top_sites.unionByName(
        boilerplate.join(broadcast(top_sites), "site"), allowMissingColumns=True
    )
    return site_lines.groupBy("site").agg(collect_list("line").alias("listed"))


def _find_lines_to_remove(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """For each page with boilerplate, return the positions of the lines to drop as ``removed``."""
    lines = pages.select(
        "site", "page", posexplode("lines").alias("place", "line")
    ).dropna()
    matched = skew_aware_join(lines, boilerplate, ["site", "line"])
    return matched.groupBy("site", "page").agg(collect_set("place").alias("removed"))
