"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Each text is reduced to a small feature vector. Per language and source, a minimum covariance
determinant (MCD) model is fitted that is robust to up to 25% contamination, and documents with a
large Mahalanobis distance are rejected. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.llm import mcd
from studydock.llm.frames import broadcast_if_small, temp_column_name
from studydock.sources.scratch import Scratch, materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
)

# Feature expressions, transformed to reduce skewness, each mapped to the minimum standard deviation
# a model may assign it. Smaller differences carry no information about quality.
COORDINATES = {
    "ln(word_chars / n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_non_letters / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.025,
    "sqrt(n_dup_lines / n_lines)": 0.18,
    "sqrt(n_repeat_words / n_words)": 0.18,
}
GRID = 1024

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityRules:
    """Length and repetition thresholds, and outlier detection settings.

    A model is fitted on the `support` fraction of its documents. Its outlier threshold is the
    distance that would contain the `coverage` fraction of normally distributed vectors. A language
    and source with fewer than `min_group` documents falls back to the language model, then to the
    corpus model. Outlier detection is skipped if the whole corpus is smaller than that.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    coverage: float = 0.9999
    min_group: int = 100


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, the STATISTICS and quality results for each (doc_id, text, lang, source) row.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
    n_repeat_words counts the words covered by any trigram that occurs more than once in the text.
    `base_failed` marks documents that fail the length or repetition check; they are excluded from
    model fitting and have a null `distance`. `kept` marks documents that pass every check.

    A null text has no words and therefore fails. A null or missing language or source is treated as
    a value of its own. Every row is evaluated, even if its doc_id is null or duplicated, and
    identical rows get identical results. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    return _compute_verdicts(documents, rules).drop("row_hash")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    doc_id_col = temp_column_name()
    row_hash_col = temp_column_name()
    verdicts = _compute_verdicts(documents, rules)
    rejected = (
        verdicts.filter("NOT kept")
        .select("doc_id", "row_hash")
        .toDF(doc_id_col, row_hash_col)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
        _row_hash(documents) == F.col(row_hash_col)
    )
    return documents.join(broadcast_if_small(rejected), join_condition, "left_anti")


def _compute_verdicts(documents: DataFrame, rules: QualityRules) -> DataFrame:
    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    features = {
        f"x{i}": F.expr(f"if(base_failed, NULL, rint({formula} * {GRID}) / {GRID})")
        for i, formula in enumerate(COORDINATES)
    }
    max_distance = mcd.chi_square_quantile(rules.coverage, len(features)) ** 0.5
    with Scratch(documents.sparkSession) as scratch:
        doc_stats = scratch.materialize(_compute_statistics(documents))
        doc_stats = doc_stats.withColumn(
            "base_failed", is_short | is_repetitive
        ).withColumns(features)
        models = _fit_group_models(
            doc_stats.filter("NOT base_failed").select("scopes", *features),
            rules,
            scratch,
        )
        scored = doc_stats.join(
            broadcast_if_small(models), F.col("scopes")[0] == F.col("group"), "left"
        ).select(
            "doc_id",
            *STATISTICS,
            "base_failed",
            F.sqrt(mcd.squared_distance(len(features))).alias("distance"),
            "row_hash",
        )
        is_outlier = F.coalesce(F.col("distance") > max_distance, F.lit(False))
        return materialize(scored).withColumn(
            "kept", ~F.col("base_failed") & ~is_outlier
        )


def _fit_group_models(
    features: DataFrame, rules: QualityRules, scratch: Scratch
) -> DataFrame:
    """Fit a model for each `group`, using its most specific scope that has enough documents."""
    candidate_scopes = scratch.materialize(features.groupBy("scopes").count()).select(
        F.col("scopes")[0].alias("group"),
        "count",
        F.posexplode("scopes").alias("width", "scope"),
    )
    scope_sizes = candidate_scopes.groupBy("scope").agg(F.sum("count").alias("size"))
    eligible_scopes = scratch.materialize(
        scope_sizes.filter(F.col("size") >= rules.min_group).select("scope")
    )
    scopes_by_group = candidate_scopes.join(
        broadcast_if_small(eligible_scopes), "scope"
    ).groupBy("group")
    selected_scopes = scratch.materialize(
        scopes_by_group.agg(F.min_by("scope", "width").alias("scope"))
    )

    distinct_scopes = broadcast_if_small(
        scratch.materialize(selected_scopes.select("scope").distinct())
    )
    training_rows = features.withColumn("scope", F.explode("scopes")).join(
        distinct_scopes, "scope", "left_semi"
    )
    models = mcd.fit(training_rows, list(COORDINATES.values()), rules.support, scratch)
    return scratch.materialize(
        selected_scopes.join(broadcast_if_small(models), "scope")
    )


def _compute_statistics(documents: DataFrame) -> DataFrame:
    """Compute each row's STATISTICS and `scopes`: language and source, language, and corpus."""
    lang, source = _lang_and_source_columns(documents)
    scopes = F.array(
        F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("[]")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = documents.select(
        "doc_id",
        _row_hash(documents).alias("row_hash"),
        scopes.alias("scopes"),
        F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
        # Strip whitespace and lowercase letters so the character counts scan a much shorter string.
        F.regexp_replace(
            text, rf"[{_SPACE}\p{{Ll}}\p{{Lm}}\p{{Lo}}\p{{M}}]+", ""
        ).alias("rest"),
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("rest", f"[^{char_class}]+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_non_letters": count_chars(r"\P{L}"),
        "n_capitals": count_chars(r"\p{L}"),
    }
    statistics = (counts[name].cast("long").alias(name) for name in STATISTICS)
    return tokenized.select("doc_id", "row_hash", "scopes", *statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, found by sorting and comparing adjacent trigrams."""
    n_trigrams = F.size(words) - 2
    positions = F.sequence(F.lit(1), n_trigrams).alias("place")
    trigrams = F.arrays_zip(
        *(F.slice(words, i, n_trigrams).alias(f"w{i}") for i in (1, 2, 3)), positions
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_duplicate_positions(current: Column, index: Column) -> Column:
            previous = F.get(sorted_trigrams, index - 1)
            is_duplicate = (
                (current.w3 == previous.w3)
                & (current.w2 == previous.w2)
                & (current.w1 == previous.w1)
            )
            word_positions = (
                trigram.place + offset
                for trigram in (current, previous)
                for offset in range(3)
            )
            return F.when(is_duplicate, F.array(*word_positions))

        duplicate_positions = F.array_compact(
            F.transform(sorted_trigrams, get_duplicate_positions)
        )
        return F.size(F.array_distinct(F.flatten(duplicate_positions)))

    # Bind the sorted trigrams to a lambda argument so that they are evaluated only once.
    return F.when(
        n_trigrams > 1,
        F.transform(F.array(F.sort_array(trigrams)), count_covered_words)[0],
    ).otherwise(0)


def _lang_and_source_columns(documents: DataFrame) -> list[Column]:
    existing_columns = {name.lower() for name in documents.columns}
    names = ("lang", "source")
    return [
        (F.col(name) if name in existing_columns else F.lit(None)).cast("string")
        for name in names
    ]


def _row_hash(documents: DataFrame) -> Column:
    """Hash text, lang and source to distinguish rows that share a doc_id but may score differently."""
    return F.xxhash64(
        F.col("text").cast("string"),
        F.to_json(F.array(*_lang_and_source_columns(documents))),
    )
