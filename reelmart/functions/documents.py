"""Strict validation and lenient parsing of JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import null_if_empty, strip

# Elements stay unparsed strings, so a type mismatch in one cannot affect the others.
STRING_ARRAY_TYPE = "array<string>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ENVELOPE_SCHEMA = "body struct<unread: string>, seal bigint, _corrupt_record string"


def is_json_object(text: str) -> Column:
    """Check whether the entire string is one well-formed JSON object. Never returns null.

    Spark's parsers ignore content after the first value. To detect it, the string is wrapped in an
    envelope followed by its checksum, which the parser reaches only if nothing trails the object.
    """
    checksum = f"xxhash64({text})"
    envelope = f"""concat('{{"body":', {text}, ',"seal":', {checksum}, '}}')"""
    return F.expr(f"""exists(
            array(from_json({envelope}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})),
            parsed -> parsed._corrupt_record IS NULL
                AND parsed.body IS NOT NULL AND parsed.seal <=> {checksum})""")


def extract_json_fields(text: str, **field_types: str) -> Column:
    """Extract top-level fields of a JSON object into one row with the given column types.

    Reading a field as ``string`` or :data:`STRING_ARRAY_TYPE` keeps a type mismatch from affecting
    other fields. The result is a generator expression, so the JSON is parsed only once, however
    many filters and columns use the fields.
    """
    schema = ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    return F.expr(
        f"inline_outer(array(from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})))"
    )


def quote_decimal_fields(text: str, field_names: Sequence[str]) -> str:
    """Build SQL that quotes decimals in the given JSON fields, so parsing does not round them."""
    decimal_pattern = r"(-?\d++[.eE][-+.eE\d]*+)"
    return _replace_after_keys(text, field_names, "", decimal_pattern, '"$2"')


def mark_leading_list_strings(text: str, field_names: Sequence[str]) -> str:
    """Build SQL that prepends a space to each named JSON array's first element, if it is a string.

    :data:`STRING_ARRAY_TYPE` also returns objects as strings. The space distinguishes a string that
    looks like an object from an actual object.
    """
    return _replace_after_keys(text, field_names, r'\[\s*+"', "", " ")


def first_name(items: str) -> Column:
    """Return the raw ``name`` of an array's first element if it is an object, otherwise null.

    The source JSON must be preprocessed with :func:`mark_leading_list_strings`.
    """
    first_element = f"get({items}, 0)"
    name = f"from_json({first_element}, 'name string', {_STRICT_JSON_OPTIONS}).name"
    return F.expr(f"if(startswith({first_element}, '{{'), {name}, NULL)")


def first_name_or_text(items: str) -> Column:
    """Like :func:`first_name`, but also accept a scalar first element and trim the result."""
    scalar_value = F.expr(
        f"if(left(get({items}, 0), 1) IN ('{{', '['), NULL, get({items}, 0))"
    )
    return null_if_empty(strip(F.coalesce(first_name(items), scalar_value)))


def _replace_after_keys(
    text: str, field_names: Sequence[str], prefix: str, target: str, replacement: str
) -> str:
    # In well-formed JSON, a quote mark between a letter and a colon can only end a key.
    pattern = rf'("(?:{"|".join(field_names)})"\s*+:\s*+{prefix}){target}'
    return (
        f"regexp_replace({text}, r'{pattern}', '$1{replacement}')"
        if field_names
        else text
    )
