"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory, and processes the
full output of the previous stage. All stages except the last preserve the input columns.
Handling of nulls, empty text, duplicate rows and empty tables is defined by each stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.llm.decontamination import drop_contaminated
from studydock.llm.jobs import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    read_table,
    load_word_encoder,
)
from studydock.llm.near_duplicates import drop_near_duplicates
from studydock.llm.packing import pack_documents
from studydock.llm.quality_rules import drop_low_quality
from studydock.llm.secrets import redact_secrets
from studydock.session import get_session
from studydock.sources.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents (80% overlap of five-word shingles), keeping the first.

    Keeps one row per doc_id and drops rows without a doc_id. Documents with no words are never
    treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, keeping all rows and recomputing `n_chars` where the text changed."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token `ids` and position."""
    chunks = pack_documents(
        docs, load_word_encoder(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the STAGES to the dataset's documents.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor does not recompute earlier stages. Only the final output is kept after the call.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.dataset).write.parquet(args.output)
