"""JSON serialisation for prompts and strict JSON parsing for LLM responses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    decode,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)

from tabulith.functions import ColumnOrName, as_column

# Markers that models wrap around JSON output, in removal order.
CODE_FENCE_MARKS = ("```json", "```", "\n")

_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
# Anchored at the end of the previous match. Captures any strings and non-numeric text, then the next number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
_ESCAPE_OR_LITERAL_PATTERN = r"\\uD[89AB]\w\w\\uD[C-F]\w\w|\\.|[^\\]+"


def to_json_object(fields: Mapping[str, ColumnOrName]) -> Column:
    """Serialise fields as a compact JSON object, preserving field order and nulls."""
    record = struct(*[as_column(value).alias(name) for name, value in fields.items()])
    return to_json(record, {"ignoreNullFields": "false"})


def strip_code_fences(response: ColumnOrName) -> Column:
    """Remove code fences and line feeds, then trim spaces, tabs and carriage returns."""
    for marker in CODE_FENCE_MARKS:
        response = replace(response, lit(marker))
    return btrim(response, lit(" \t\r"))


def parse_object(text: ColumnOrName) -> Column:
    """Parse text for `JsonField`, returning null unless it is exactly one strict JSON object with no duplicate keys.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as an array with
    its own hash appended as a sentinel. The sentinel is the second element only if there is no trailing content.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    parsed = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    # Filtering a single-element array binds the parsed value to a lambda variable, which avoids parsing twice.
    validated = F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "string") == sentinel
    )
    return when(text.rlike(r"^[ \t\r\n]*\{"), get(validated, 0))


def _unescape_surrogates(json_text: Column) -> Column:
    """Decode the escaped UTF-16 surrogate pairs, such as emoji, that Spark emits in extracted JSON fragments."""

    def decode_surrogate_pair(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.startswith("\\uD"), character).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(json_text, lit(_ESCAPE_OR_LITERAL_PATTERN), 0),
            decode_surrogate_pair,
        ),
        "",
    )


@dataclass(frozen=True)
class JsonField:
    """Typed accessor for a field of a JSON object, backed by the source text and its `parse_object` result.

    Each method reads the field as a specific type and returns null if it is missing or has a different type.
    """

    source: ColumnOrName
    parsed: ColumnOrName
    name: str | Column

    def _path(self, prefix: str) -> Column:
        return (
            lit(prefix + self.name)
            if isinstance(self.name, str)
            else concat(lit(prefix), self.name)
        )

    def _as(self, data_type: str) -> Column:
        return try_variant_get(self.parsed, self._path("$[0]."), data_type)

    def _kind(self) -> Column:
        return substring_index(schema_of_variant(self._as("variant")), "<", 1)

    def _as_written(self) -> Column:
        """Extract the value from the source text, since variants sort keys and both Spark parsers reformat numbers.

        Numbers are temporarily quoted and wrapped in markers, which include the text's hash to avoid collisions.
        """
        marker = concat(lit("<"), xxhash64(self.source).cast("string"), lit(">"))
        quote = lit('"')
        wrapped = regexp_replace(
            self.source,
            _NEXT_NUMBER_PATTERN,
            concat(lit('$1"'), marker, lit("$2"), marker, quote),
        )
        value = call_function("get_json_object", wrapped, self._path("$."))
        for delimiter in (concat(quote, marker), concat(marker, quote), marker):
            value = replace(value, delimiter)
        return value

    def string(self) -> Column:
        return when(self._kind() == "STRING", self._as("string"))

    def integer(self) -> Column:
        return when(self._kind() == "BIGINT", self._as("bigint"))

    def text(self) -> Column:
        """Read a string, boolean or number as text, preserving the original number formatting."""
        type_name = self._kind()
        return when(type_name.isin("STRING", "BOOLEAN"), self._as("string")).when(
            ~type_name.isin("OBJECT", "ARRAY", "VOID"), self._as_written()
        )

    def identifier(self) -> Column:
        """Read an integer or a string of digits as a bigint."""
        digits = regexp_substr(self.string(), lit(r"^\d+\z"))
        return coalesce(self.integer(), digits.try_cast("bigint"))

    def number(self) -> Column:
        """Read a number or a strictly numeric string as a double."""
        return regexp_substr(self._as("string"), lit(_NUMBER_PATTERN)).try_cast(
            "double"
        )

    def fragment(self) -> Column:
        """Read any non-null value as compact JSON, quoting strings and preserving key order and number formatting."""
        type_name = self._kind()
        return when(type_name == "STRING", to_json(self._as("variant"))).when(
            type_name != "VOID", _unescape_surrogates(self._as_written())
        )
