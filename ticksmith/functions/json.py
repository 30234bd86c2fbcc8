"""Column expressions for JSON payloads, evaluated inside the JVM.

Payloads are parsed once into Spark's VARIANT type, which keeps each element's
JSON type (number, string, null, container), so validity checks need no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that stand for a JSON number.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# Price text: optional minus, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# One JSON scalar as written: a string with escapes, a number, or a literal.
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER_TOKEN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
SCALAR_TOKEN = f"{STRING_TOKEN}|{NUMBER_TOKEN}|true|false|null"


def utf8_text(binary: Column) -> Column:
    """Bytes reinterpreted as a string (invalid bytes are kept as they are)."""
    return binary.cast("string")


def is_valid_utf8(text: Column) -> Column:
    return F.is_valid_utf8(text)


def repaired_utf8(text: Column) -> Column:
    """Text with every invalid UTF-8 byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(text)


def parse_variant(text: Column) -> Column:
    """The JSON document as a VARIANT, null when it is not valid JSON."""
    return F.try_parse_json(text)


def as_array(variant: Column) -> Column:
    """The top-level JSON array as ``array<variant>``; null for any other document."""
    return F.try_variant_get(variant, "$", "array<variant>")


def json_array(text: Column) -> Column:
    """Parse UTF-8 text holding exactly one JSON array; null otherwise."""
    return F.when(is_valid_utf8(text), as_array(parse_variant(text)))


def kind(element: Column) -> Column:
    """JSON type of a variant element (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(element)


def kind_is_number(k: Column) -> Column:
    """A variant type name that stands for a JSON number."""
    return F.coalesce(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | k.startswith("DECIMAL"), F.lit(False))


def kind_decimal(k: Column, text: Column, element: Column, dtype: str) -> Column:
    """Decimal value of an element whose kind ``k`` and string value ``text`` are known."""
    plain = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    return (F.when((k == "STRING") & plain, text.try_cast(dtype))
            .when(kind_is_number(k), F.try_variant_get(element, "$", dtype)))


def is_number(element: Column) -> Column:
    return kind_is_number(kind(element))


def is_string(element: Column) -> Column:
    return F.coalesce(kind(element) == F.lit("STRING"), F.lit(False))


def string_value(element: Column) -> Column:
    """Unescaped content of a JSON string element, null for other kinds."""
    return F.when(is_string(element), F.try_variant_get(element, "$", "string"))


def decimal_value(element: Column, dtype: str) -> Column:
    """A decimal from a JSON number or from a string holding a plain decimal number."""
    text = string_value(element)
    plain = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    return (F.when(is_string(element) & plain, text.try_cast(dtype))
            .when(is_number(element), F.try_variant_get(element, "$", dtype)))


def epoch_seconds(element: Column) -> Column:
    """A JSON number of epoch seconds as ``decimal(38,6)``."""
    return F.when(is_number(element), F.try_variant_get(element, "$", "decimal(38,6)"))


def scalar_tokens(text: Column) -> Column:
    """Every JSON scalar of a document as written, in document order."""
    return F.regexp_extract_all(text, F.lit(SCALAR_TOKEN), 0)


# JSON scalars plus brackets and separators: everything but white space.
STRUCTURE_TOKEN = SCALAR_TOKEN + r"|[\[\]{},:]"


def top_level_texts(text: Column) -> Column:
    """Texts of a JSON array's elements as written, without white space outside strings."""
    tokens = F.regexp_extract_all(text, F.lit(STRUCTURE_TOKEN), 0)
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("open"), F.array().cast("array<string>").alias("done"))

    def step(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        ends = (depth == 0) | ((acc["depth"] == 1) & (token == ","))
        return F.struct(
            depth.alias("depth"),
            F.when(ends | (acc["depth"] == 0), F.lit("")).otherwise(F.concat(acc["open"], token)).alias("open"),
            F.when(ends & (acc["open"] != ""), F.array_append(acc["done"], acc["open"])).otherwise(acc["done"]).alias("done"))

    return F.aggregate(tokens, start, step, lambda acc: acc["done"])


def numbers_as_strings(text: Column) -> Column:
    """The JSON document with every number in quotes, so that parsing keeps its text as written."""
    return F.regexp_replace(text, rf'\G((?:[^"0-9-]++|{STRING_TOKEN})*+)({NUMBER_TOKEN})', '$1"$2"')


def element_texts(text: Column, array: Column) -> Column:
    """The elements of a parsed JSON array as texts.

    Strings give their unescaped content, numbers their text as written,
    literals ``true``/``false``, JSON null a null element, and nested arrays or
    objects their JSON text without white space.
    """
    flat = F.forall(array, lambda x: ~F.coalesce(kind(x).rlike("^(ARRAY|OBJECT)"), F.lit(False)))
    tokens = F.when(flat, scalar_tokens(text)).otherwise(top_level_texts(text))

    def one(x: Column, i: Column) -> Column:
        k = kind(x)
        return (F.when(k == "STRING", F.try_variant_get(x, "$", "string"))
                .when(k == "VOID", F.lit(None).cast("string"))
                .when(k.rlike(NUMBER_KIND) | k.rlike("^(ARRAY|OBJECT)"), F.get(tokens, i))
                .otherwise(x.cast("string")))

    return F.when(array.isNotNull(), F.transform(array, one))
