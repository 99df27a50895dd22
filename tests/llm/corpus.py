"""Synthetic text generators and helpers for the corpus tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Two synthetic languages with disjoint syllable sets.
SYLLABLES = {
    "aa": "ka ri mo ta nu sel va pon di lu".split(),
    "bb": "öst brü gen chz wäh eif ßur qui jy xo".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate a text of `num_words` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` random words with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}at{position}"
    return " ".join(words)


def make_documents(spark, texts):
    """Create a documents DataFrame from an id-to-text dict, or from a list of texts with ids starting at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, "doc_id long, text string", list(rows))


def run_duckdb_query(folder: str, table_name: str, query: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in `folder` and return the result."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{Path(folder) / table_name}.parquet'"
        )
        return connection.sql(query).to_arrow_table()
