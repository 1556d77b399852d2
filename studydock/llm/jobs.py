"""Jobs that run the operators over a dataset's full tables with production settings.

The tables are documents (doc_id, text, lang, source, n_chars), pages (page_id, url, html),
benchmark (item_id, text) and labels (doc_id, quality). Jobs output digests instead of long texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.llm.classifier import train_quality_model
from studydock.llm.decontamination import find_contamination
from studydock.llm.licenses import scan_licenses
from studydock.llm.main_text import extract_main_text
from studydock.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from studydock.llm.packing import chunk_documents, estimate_group_count, pack_chunks
from studydock.llm.quality_rules import evaluate_quality
from studydock.llm.repeats import remove_repeats
from studydock.llm.secrets import BASE_RULES, find_secrets
from studydock.llm.tokens import Encoder
from studydock.llm.url_filter import evaluate_urls
from studydock.operators.frames import create_literal_df
from studydock.session import configure
from studydock.sources.filesystem import escape_glob

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

QUALITY_THRESHOLD = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return Encoder(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", by_word=True
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against URL_RULES. Pages that match no rule are allowed."""
    rules_df = create_literal_df(spark, ("verdict", "host", "path"), URL_RULES)
    verdicts_df = evaluate_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 13+ words seen in an earlier document."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training with a 20% holdout."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality_model(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(documents_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match and its full list of matches."""
    matches_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return matches_df.select("doc_id", "license", "category", "coverage", "licenses")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    verdicts_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts_df.select(
        "doc_id", *base_cols, "kept", F.round("distance", 6).alias("distance")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word and item overlap with the benchmark using 10-grams."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents_df, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position."""
    documents_df = read_table(spark, data_dir, "documents")
    chunks_df = chunk_documents(
        documents_df,
        load_word_encoder(tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    digests_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(
        digests_df, SEQUENCE_TOKENS, estimate_group_count(documents_df, SEQUENCE_TOKENS)
    )


JOBS = (
    near_duplicates,
    url_verdicts,
    repeated_passages,
    page_texts,
    quality_scores,
    license_matches,
    quality_verdicts,
    benchmark_overlap,
    secret_findings,
    packed_pieces,
)
