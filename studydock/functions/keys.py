"""The naming of files in the landing area: PREFIX/RUN_ID/page_0001.ndjson."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "registry/raw/"
DATA_SUFFIX = ".ndjson"
MANIFEST_NAME = "manifest.json"


def normalize_prefix(prefix: str) -> str:
    """Ensure exactly one trailing slash. An empty prefix (the landing root) stays empty."""
    return prefix.rstrip("/") + "/" if prefix else ""


def is_data_file(key_col: str = "s3_key") -> Column:
    """Check whether the key refers to a data file rather than a manifest or other file."""
    return F.col(key_col).endswith(DATA_SUFFIX)


def file_name(key_col: str = "s3_key") -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(key_col, "/", -1)


def parent_prefix(key_col: str = "s3_key") -> Column:
    """Return the key up to and including the last slash, or an empty string if it has none."""
    return F.left(key_col, F.length(key_col) - F.length(file_name(key_col)))


def parse_run_id(key_col: str = "s3_key") -> Column:
    """Extract the run ID between the key's last two slashes, or null if it has fewer than two."""
    parts = F.split(key_col, "/")
    return F.when(F.size(parts) > 2, F.try_element_at(parts, F.lit(-2)))


def parse_page_num(key_col: str = "s3_key") -> Column:
    """Extract N from the file name page_N.ndjson, or null if the name does not match."""
    return F.regexp_extract(
        file_name(key_col), r"\Apage_([0-9]{1,9})\.ndjson\z", 1
    ).try_cast("int")


def page_key(prefix: str, run_id: Column, page_num: Column) -> Column:
    """Build the object key for a page of a run."""
    suffix = F.format_string(f"/page_%04d{DATA_SUFFIX}", page_num)
    return F.concat(F.lit(normalize_prefix(prefix)), run_id, suffix)


def manifest_key(prefix: str, run_id: Column) -> Column:
    """Build the object key for a run's manifest."""
    return F.concat(F.lit(normalize_prefix(prefix)), run_id, F.lit(f"/{MANIFEST_NAME}"))
