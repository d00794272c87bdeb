"""Strict parsing of JSON arrays of loosely typed objects, using only built-in functions.

`from_json` is Spark's fastest parser, but it has two limitations that this module works around.

First, it ignores trailing content after the first value. To detect this, the input is wrapped in an
array whose second element holds a *sentinel*: the hash of the input. The sentinel is parsed at the
expected index only if the input was exactly one JSON value.

Second, it parses 0 and "0", or [] and "[]", to the same string, reformats decimals, and rejects an
entire array if one element is not an object. The few inputs that may be affected fall back to
per-element parsing. To preserve types, every JSON string is first prefixed with a *type tag*, and
every number is converted to a string with a different tag.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    json_object_keys,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rpad,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

# Possible values of a parse result's `kind` field.
MISSING = "missing"
MALFORMED = "malformed"
ARRAY = "array"
OTHER_JSON = "other"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_TAG, _NUMBER_TAG = "_", "#"
# The closing quote is optional so that an unterminated string is scanned once, not once per quote.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# Captures the text before the next unquoted number, and that number unless it is used as a key.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))(?!\s*+:)"
)
_NESTED_OR_NONCANONICAL_FIELD = r":\s*+(?:[\[{]|-0|-?\d++[.eE])"
_FIELD_NOT_STRING_OR_POSITIVE_INT = r':(?=\s*+(?:[^"1-9]|\d++[.eE]))'
# Capture groups: sign, integer digits, fractional digits and exponent.
_DECIMAL_NUMBER = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_BIGINT_DIGITS = 19


def parse_objects(
    text: Column,
    numeric_fields: Sequence[str] = (),
    text_fields: Sequence[str] = (),
    lenient: bool = False,
) -> Column:
    """Parse JSON text into a struct with its `kind` and, for arrays, its `elements`.

    JSON null elements stay null. Every other element becomes a struct with one string per requested
    field: the content of a string, or the literal text of a number or boolean. Missing, null and
    nested fields are null, as are all fields of a non-object element.

    In lenient mode, `numeric_fields` coerce null and false to 0 and true to 1, while `text_fields`
    treat 0 and false as missing.
    """
    sentinel = xxhash64(text).cast("string")
    fast_path = _parse_whole_array(text, sentinel, [*numeric_fields, *text_fields])
    if numeric_fields or text_fields:
        fast_path = when(~_needs_typed_parsing(text, text_fields, lenient), fast_path)
    return coalesce(
        fast_path,
        _parse_per_element(text, sentinel, numeric_fields, text_fields, lenient),
    )


def parse_integer(text: Column, data_type: str, lenient: bool = False) -> Column:
    """Parse a decimal string and truncate it to the integer `data_type`, or return null if invalid.

    In lenient mode, a blank string is parsed as 0.
    """
    direct_cast = text.try_cast(data_type)
    parse_attempts = [
        when(direct_cast.cast("string") == text, direct_cast),
        when(text.rlike(_DECIMAL_NUMBER), _integer_digits(text).try_cast(data_type)),
    ]
    if lenient:
        parse_attempts.append(when(trim(text) == "", 0))
    return coalesce(*parse_attempts)


def _integer_digits(decimal: Column) -> Column:
    """Extract the sign and integer part by shifting the decimal point, without rounding."""
    parts = (regexp_extract(decimal, _DECIMAL_NUMBER, group) for group in (1, 2, 3, 4))
    sign, integer_part, fraction, exponent = parts
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = coalesce(exponent.try_cast("double"), lit(0)) - length(fraction)
    n_digits = greatest(least(length(digits) + shift, lit(_BIGINT_DIGITS + 1)), lit(0))
    return concat(sign, lit("0"), rpad(digits, n_digits.cast("int"), "0"))


def _needs_typed_parsing(
    text: Column, text_fields: Sequence[str], lenient: bool
) -> Column:
    """Check whether `from_json` could lose the type or formatting of a value in the input."""
    if not lenient:
        return text.rlike(_NESTED_OR_NONCANONICAL_FIELD)
    null_text_exclusions = "".join(f'(?!(?<="{field}":)null)' for field in text_fields)
    return text.rlike(_FIELD_NOT_STRING_OR_POSITIVE_INT + null_text_exclusions)


def _parse_whole_array(text: Column, sentinel: Column, fields: Sequence[str]) -> Column:
    """Parse an array of only objects and nulls in one pass. Return null for any other input."""
    fields_ddl = ", ".join(f"{field}: string" for field in [*fields, "seal"])
    wrapped = concat(lit("["), text, lit(',[{"seal":"'), sentinel, lit('"}]]'))

    def build_result(parts: Column) -> Column:
        elements = get(parts, 0)
        sentinel_matches = get(get(parts, 1), 0)["seal"] == sentinel
        return when(
            sentinel_matches & elements.isNotNull(),
            _build_result_struct(lit(ARRAY), elements),
        )

    return _evaluate_once(
        from_json(wrapped, f"array<array<struct<{fields_ddl}>>>", _STRICT_JSON_OPTIONS),
        build_result,
    )


def _parse_per_element(
    text: Column,
    sentinel: Column,
    numeric_fields: Sequence[str],
    text_fields: Sequence[str],
    lenient: bool,
) -> Column:
    """Classify any input and, if it is an array, parse each element using type tags."""
    fields_ddl = ", ".join(
        f"{_TAG}{field}: string" for field in [*numeric_fields, *text_fields, "seal"]
    )
    tagged = regexp_replace(text, _JSON_STRING, f'"{_TAG}$1')
    tagged = regexp_replace(tagged, _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    wrapped = concat(lit("["), tagged, lit(","), sentinel, lit("]"))

    def parse_element(element: Column) -> Column:
        def extract_fields(parsed: Column) -> Column:
            values = {
                field: _strip_type_tag(parsed[_TAG + field])
                for field in [*numeric_fields, *text_fields, "seal"]
            }
            if lenient:
                values |= {
                    field: _lenient_number(parsed, field, element)
                    for field in numeric_fields
                }
                values |= {
                    field: _lenient_text(parsed[_TAG + field]) for field in text_fields
                }
            return struct(*(value.alias(field) for field, value in values.items()))

        parsed = from_json(
            when(element.startswith("{"), element),
            f"struct<{fields_ddl}>",
            _STRICT_JSON_OPTIONS,
        )
        return when(element.isNotNull(), _evaluate_once(parsed, extract_fields))

    def build_result(parts: Column) -> Column:
        document = get(parts, 0)
        kind = (
            when(text.isNull() | (text == ""), MISSING)
            .when(~get(parts, 1).eqNullSafe(sentinel), MALFORMED)
            .when(document.startswith("["), ARRAY)
            .otherwise(OTHER_JSON)
        )
        return _build_result_struct(
            kind,
            when(kind == ARRAY, transform(_split_json_array(document), parse_element)),
        )

    return _evaluate_once(_split_json_array(wrapped), build_result)


def _split_json_array(array_text: Column) -> Column:
    """Split a JSON array into elements, returning strings unquoted and other values as JSON text."""
    return from_json(array_text, "array<string>", _STRICT_JSON_OPTIONS)


def _strip_type_tag(value: Column) -> Column:
    is_nested = value.startswith("[") | value.startswith("{")
    is_tagged = value.startswith(_TAG) | value.startswith(_NUMBER_TAG)
    return when(is_tagged, substr(value, lit(2))).when(~is_nested, value)


def _lenient_number(parsed: Column, field: str, element: Column) -> Column:
    value = parsed[_TAG + field]
    is_json_null = value.isNull() & array_contains(
        json_object_keys(element), _TAG + field
    )
    coerced = when(value == "true", "1").when((value == "false") | is_json_null, "0")
    return coerced.otherwise(_strip_type_tag(value))


def _lenient_text(value: Column) -> Column:
    is_zero = value.rlike(rf"\A{_NUMBER_TAG}-?[0.]+([eE]|\z)")
    return when((value != "false") & ~is_zero, _strip_type_tag(value))


def _build_result_struct(kind: Column, elements: Column) -> Column:
    return struct(kind.alias("kind"), elements.alias("elements"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating an expensive `value` at each reference."""
    return transform(array(value), func)[0]
