"""Strictly typed JSON access built on Spark's VARIANT type.

`from_json` and VARIANT casts both coerce: the number 5 becomes the string '5', and the string
'true' may become a boolean. Here a type mismatch yields null without affecting other fields.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.session import configure

_SENTINEL = f"seal{uuid4().hex}"

# `try_parse_json` rejects strings over 20 million characters, keys over 50,000, numbers over
# 1,000 digits and nesting over 1,000 levels. Input shorter than this cannot hit those limits.
_MIN_OVERSIZED_LENGTH = 1000

_UNLIMITED_PARSER_OPTIONS = """map(
    'maxStringLen', '2147483647', 'maxNumLen', '2147483647', 'maxNestingDepth', '2147483647',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""

# VARIANTs are built recursively, so in oversized input, arrays and objects at this depth are
# parsed as empty. No table column is sourced from more than ten levels deep.
_MAX_NESTING_DEPTH = 900

# The key length limit is not configurable, so in oversized input, keys are truncated to this
# length. No table column is sourced from a key this long.
_MAX_KEY_LENGTH = 10_000


def with_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Parse `text` into column `name`, which is null unless the text is exactly one JSON value.

    Access the column through `Json.document(name)`. Input is never treated as invalid for its
    length or depth, but valid JSON that exceeds the 128 MB VARIANT limit fails the job.
    """
    configure(df.sparkSession)
    # Spark's parser ignores anything after the first value, so the partial line `"a": 1}` would
    # pass. Parse `[text,sentinel]` and check that the sentinel is second to reject trailing data.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))
    parse_expr = f"""coalesce(
        try_parse_json({name}),
        if(octet_length({name}) > {_MIN_OVERSIZED_LENGTH}, {_parse_oversized(name)}, NULL))"""
    has_sentinel = F.try_variant_get(name, "$[1]", "string") == _SENTINEL
    # A generator is evaluated once per row, whereas a plain column is re-parsed by each filter.
    parsed = df.withColumn(name, wrapped).withColumn(
        name, F.expr(f"explode(array({parse_expr}))")
    )
    return parsed.withColumn(name, F.when(has_sentinel, F.col(name)))


def _parse_oversized(text: str) -> str:
    """Build fallback SQL that validates oversized JSON as a skipped field, then parses it."""
    truncated = _truncate_long_keys(text)
    validation_json = f"""concat('{{"":', {truncated}, ',"{_SENTINEL}":true}}')"""
    is_valid = f"from_json({validation_json}, '{_SENTINEL} boolean', {_UNLIMITED_PARSER_OPTIONS}).{_SENTINEL}"
    wrapped = f"""concat('{{"{_SENTINEL}":', {_truncate_nesting(truncated)}, '}}')"""
    value = f"from_json({wrapped}, '{_SENTINEL} variant', {_UNLIMITED_PARSER_OPTIONS}).{_SENTINEL}"
    size_error = (
        f"raise_error(concat('This JSON is too large to read: ', left({text}, 200)))"
    )
    return f"if({is_valid}, coalesce({value}, {size_error}), NULL)"


def _truncate_long_keys(text: str) -> str:
    """Build SQL that truncates keys to `_MAX_KEY_LENGTH` without changing the JSON's validity."""
    character = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
    long_key = rf'("{character}{{{_MAX_KEY_LENGTH}}}+){character}*+("\s*+:)'
    other_string = r'("(?:[^"\\]++|\\.)*+"?)'
    return f"regexp_replace({text}, r'{long_key}|{other_string}', '$1$2$3')"


def _truncate_nesting(text: str) -> str:
    """Build SQL that drops content nested beyond `_MAX_NESTING_DEPTH` from valid JSON."""
    tokens = rf"""regexp_extract_all({text}, r'(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{{}}]++)++|.', 0)"""
    depth_delta = "int(token IN ('[', '{')) - int(token IN (']', '}'))"
    # Entering the maximum depth appends a token slice to `kept`; leaving it starts one at `first`.
    return f"""transform(array({tokens}), tokens -> aggregate(
        tokens,
        named_struct('level', 0, 'at', 1, 'first', 1, 'kept', ''),
        (now, token) -> named_struct(
            'level', now.level + {depth_delta},
            'at', now.at + 1,
            'first', if(now.level = {_MAX_NESTING_DEPTH} AND {depth_delta} < 0, now.at, now.first),
            'kept', if(now.level = {_MAX_NESTING_DEPTH - 1} AND {depth_delta} > 0,
                concat_ws('', now.kept, slice(tokens, now.first, now.at - now.first + 1)),
                now.kept)),
        now -> concat_ws('', now.kept, slice(tokens, now.first, now.at))))[0]"""


@dataclass(frozen=True)
class Json:
    """A JSON path into a VARIANT value. The accessors return Spark SQL expressions."""

    variant: str
    path: str = "$"

    @classmethod
    def document(cls, name: str) -> "Json":
        """Return the document root of a column created by `with_json`."""
        return cls(name, "$[0]")

    def __getitem__(self, path: str) -> "Json":
        return Json(self.variant, f"{self.path}.{path}")

    def coerced(self, sql_type: str) -> str:
        """Cast the value to `sql_type`, regardless of its JSON type."""
        return f"try_variant_get({self.variant}, '{self.path}', '{sql_type}')"

    @property
    def type(self) -> str:
        """The value's Spark type name: 'VOID' for JSON null, or null if the value is missing."""
        return f"schema_of_variant({self.coerced('variant')})"

    @property
    def is_object(self) -> str:
        return f"({self.coerced('struct<>')} IS NOT NULL)"

    @property
    def text(self) -> str:
        """The string value, or null for other types (only JSON strings can be cast to binary)."""
        return f"string({self.coerced('binary')})"

    @property
    def filled_text(self) -> str:
        """The value if it is a non-empty string, otherwise null."""
        return f"nullif({self.text}, '')"

    @property
    def flag(self) -> str:
        return f"if({self.type} = 'BOOLEAN', {self.coerced('boolean')}, NULL)"

    @property
    def is_number(self) -> str:
        return (
            f"(substring_index({self.type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"
        )

    @property
    def entries(self) -> str:
        """The array's elements, including JSON nulls, or an empty array for any other type."""
        return f"coalesce({self.coerced('array<variant>')}, array())"

    def integer(self, sql_type: str = "int") -> str:
        """Extract a number with no fraction or exponent if it fits `sql_type`, otherwise null."""
        return f"if({self.type} = 'BIGINT', {self.coerced(sql_type)}, NULL)"

    def number(self, sql_type: str) -> str:
        """Extract any number as `sql_type`, rounding half away from zero; null on overflow."""
        return f"if({self.is_number}, {self.coerced(sql_type)}, NULL)"

    def each(self, expression: str) -> str:
        """Apply an expression to each array element (`ENTRY`) in order, dropping null results."""
        results = f"transform({self.entries}, {ENTRY.variant} -> {expression})"
        return f"filter({results}, result -> result IS NOT NULL)"


ENTRY = Json("entry")
