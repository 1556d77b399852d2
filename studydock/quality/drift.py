"""Detect schema drift in landed records, to catch fields that the fixed mapping silently drops."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.functions.json import with_json
from studydock.records.lines import LINE_KEY, records, trimmed_line
from studydock.records.schema import RECORD
from studydock.sources.scratch import materialize

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_FIELD_COUNTS_SCHEMA = """path string, json_type string, occurrences bigint, records bigint,
    first_key string, last_key string"""


def build_field_inventory(lines: DataFrame) -> DataFrame:
    """Return one row per observed path and JSON type, such as `locations[].city` and 'string'.

    Each row has the occurrence count, the record count, the minimum and maximum file key, and
    `conflicting`: whether this is one of several non-null types for the path.
    """
    # Repartition first: map-side deduplication before the shuffle would sort all JSON twice.
    deduplicated = (
        _extract_record_json(lines)
        .repartition(*LINE_KEY)
        .dropDuplicates(list(LINE_KEY))
    )
    fields = materialize(
        _count_fields_per_batch(deduplicated)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("records").alias("records"),
            F.min("first_key").alias("first_key"),
            F.max("last_key").alias("last_key"),
        )
    )
    type_count = "count_if(json_type != 'null') OVER (PARTITION BY path)"
    return fields.withColumn(
        "conflicting", F.expr(f"json_type != 'null' AND {type_count} > 1")
    )


def _extract_record_json(lines: DataFrame) -> DataFrame:
    """Return each record's line key and the value a load would read, serialized as JSON `text`."""
    json_text = F.to_json(F.expr(RECORD.coerced("variant")))
    # Spark serializes numbers that overflow a double as the string "Infinity". Reparse records that
    # may contain one, with each number truncated to its first digit.
    truncated = F.regexp_replace(
        trimmed_line(), r'("(?:[^"\\]++|\\.)*+")|(\d)[-+.eE\d]*+', "$1$2"
    )
    serialized = records(lines).withColumn("text", json_text)
    reparsed = with_json(
        serialized, F.when(F.col("text").contains('Infinity"'), truncated), "record"
    )
    return reparsed.select(*LINE_KEY, F.coalesce(json_text, "text").alias("text"))


def _count_fields_per_batch(json_records: DataFrame) -> DataFrame:
    """Compute partial field counts for each Arrow batch of (s3_key, text) records.

    Like a combiner, this aggregates map-side instead of emitting a row per value. Each record
    belongs to exactly one batch, so record counts can also be summed across batches.
    """

    def extract_fields(text: str) -> list[tuple[str, type]]:
        nodes = list(json.loads(text, parse_int=float).items())
        # Extend the list while iterating to traverse nested values without recursion.
        for path, value in nodes:
            if type(value) is dict:
                nodes += [(f"{path}.{key}", child) for key, child in value.items()]
            elif type(value) is list:
                element_path = f"{path}[]"
                nodes += [(element_path, child) for child in value]
        return [(path, type(value)) for path, value in nodes]

    def count_fields(batch: pa.RecordBatch) -> Iterator[dict]:
        occurrences = Counter()
        record_counts = Counter()
        first_keys = {}
        last_keys = {}
        for row in batch.sort_by("s3_key").to_pylist():
            fields = extract_fields(row["text"])
            key_by_field = dict.fromkeys(fields, row["s3_key"])
            occurrences.update(fields)
            record_counts.update(key_by_field.keys())
            last_keys.update(key_by_field)
            if len(last_keys) > len(first_keys):
                first_keys.update(
                    {
                        field: key
                        for field, key in key_by_field.items()
                        if field not in first_keys
                    }
                )
        for field, count in occurrences.items():
            yield {
                "path": field[0],
                "json_type": _JSON_TYPES[field[1]],
                "occurrences": count,
                "records": record_counts[field],
                "first_key": first_keys[field],
                "last_key": last_keys[field],
            }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if field_counts := list(count_fields(batch)):
                yield pa.RecordBatch.from_pylist(field_counts)

    return json_records.select("s3_key", "text").mapInArrow(
        process_batches, _FIELD_COUNTS_SCHEMA
    )
