"""Builders for small test corpora. All texts, including their edits and noise, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba che di fo gu ha ke li mo nu pa qué ri so tü ve".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünï çödé 字 \U0001f600 a\u00a0b c\u2028d e\x1cf \x00",
    "la " * 300,
    "la la la la",
    "tick tock " * 200,
    "x" * 50_000,
)


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    remaining = words(seed, num_words)[::-1]
    sentences = []
    while remaining:
        sentence = " ".join(
            remaining.pop() for _ in range(min(len(remaining), rng.randint(4, 16)))
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    rng, tokens = random.Random(seed), text.split()
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"edit{seed}x{pos}"
    return " ".join(tokens)


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple], columns=("doc_id", "text")
) -> DataFrame:
    """Create a three-partition DataFrame with an ID column followed by text columns."""
    schema = pa.schema(
        [(columns[0], pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """a b row size kept bucket component component_id n_shingles n_words n_hit spans
    secrets redacted_text clean_text marks score margin licenses license host path rule verdict key
    start length ids offset sequence_id group scope row_hash words x0 distance""".split()
    return df.withColumns({name: F.lit("extra") for name in [*names, "odd.name"]})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns (default: all others) into a dict keyed by `df`'s first column."""
    rows = (df.select(df.columns[0], *columns) if columns else df).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
