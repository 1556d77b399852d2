"""Validate landed records against the store's key, not-null, uniqueness and type constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.json import ENTRY, Json
from studydock.functions.numbers import total
from studydock.records import schema
from studydock.records.lines import (
    KEYLESS,
    MALFORMED,
    LINE_KEY,
    RECORD,
    classify_lines,
    is_kind,
)

# Arrays whose entries need non-empty, unique names, each with the JSON path to an entry's name.
_NAME_LISTS = {
    "phase": (schema.PHASES, ENTRY),
    "condition": (schema.CONDITIONS, ENTRY),
    "collaborator": (schema.COLLABORATORS, ENTRY["name"]),
}


def build_constraint_report(lines: DataFrame) -> DataFrame:
    """Count the items checked and the violations for each of the eight rules."""
    size_exprs = {}
    for name, (array_field, name_field) in _NAME_LISTS.items():
        named_entries = array_field.each(name_field.filled_text)
        size_exprs[f"{name}_entries"] = f"size({array_field.entries})"
        size_exprs[f"{name}_named"] = f"size({named_entries})"
        size_exprs[f"{name}_distinct"] = f"size(array_distinct({named_entries}))"
    per_line = (
        classify_lines(lines)
        .filter(is_kind(RECORD, KEYLESS))
        .selectExpr(
            *LINE_KEY,
            "nct_id",
            *(f"{expr} AS {name}" for name, expr in size_exprs.items()),
        )
        .distinct()
    )
    per_study_in_file = per_line.groupBy("s3_key", "nct_id").agg(
        F.count("*").alias("lines"), *(F.sum(name).alias(name) for name in size_exprs)
    )

    def sum_keyed(name: str) -> Column:
        return total(F.when(F.col("nct_id").isNotNull(), F.col(name)))

    rules = [
        _rule_result("study_key", total("lines"), passed=sum_keyed("lines")),
        _rule_result("study_unique", sum_keyed("lines"), passed=F.count("nct_id")),
    ]
    for name in _NAME_LISTS:
        named_entries = sum_keyed(f"{name}_named")
        rules.append(
            _rule_result(
                f"{name}_filled", sum_keyed(f"{name}_entries"), passed=named_entries
            )
        )
        rules.append(
            _rule_result(
                f"{name}_unique", named_entries, passed=sum_keyed(f"{name}_distinct")
            )
        )
    return per_study_in_file.agg(F.array(*rules).alias("rules")).select(
        F.inline("rules")
    )


def count_file_violations(lines: DataFrame) -> DataFrame:
    """Count each file's lines and the violations that a database with constraints would reject.

    `repeated_ids` counts studies with multiple records in the file. `bad_records` counts records
    with an enrollment that is not a 32-bit integer, or a coordinate that overflows its type.
    Either marks the file as `broken`; malformed and keyless lines do not.
    """
    enrollment = schema.ENROLLMENT
    bad_enrollment = f"{enrollment.type} != 'VOID' AND {enrollment.integer()} IS NULL"
    bad_point = f"{_overflow_condition(schema.LATITUDE)} OR {_overflow_condition(schema.LONGITUDE)}"
    bad_site = f"exists({schema.SITES.entries}, {ENTRY.variant} -> {bad_point})"
    is_bad = is_kind(RECORD) & F.expr(f"({bad_enrollment}) OR {bad_site}")

    per_line = (
        classify_lines(lines)
        .select(*LINE_KEY, "kind", "nct_id", is_bad.alias("is_bad"))
        .distinct()
    )
    per_study = per_line.groupBy("s3_key", "kind", "nct_id").agg(
        F.count("*").alias("lines"), F.count_if("is_bad").alias("bad_records")
    )
    per_file = per_study.groupBy("s3_key").agg(
        total(F.when(is_kind(RECORD), F.col("lines"))).alias("records"),
        total(F.when(is_kind(MALFORMED, KEYLESS), F.col("lines"))).alias("rejected"),
        F.bool_or(is_kind(RECORD, KEYLESS)).alias("has_json"),
        F.count_if(is_kind(RECORD) & (F.col("lines") > 1)).alias("repeated_ids"),
        F.sum("bad_records").alias("bad_records"),
    )
    return per_file.withColumn(
        "broken", F.col("repeated_ids") + F.col("bad_records") > 0
    )


def _overflow_condition(coordinate: Json) -> str:
    return f"({coordinate.is_number} AND {coordinate.coerced(schema.COORDINATE_TYPE)} IS NULL)"


def _rule_result(name: str, checked: Column, passed: Column) -> Column:
    violations = (checked - passed).alias("violations")
    return F.struct(F.lit(name).alias("rule"), checked.alias("checked"), violations)
