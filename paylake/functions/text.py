"""Column expressions for message bytes and JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8, NULL for NULL bytes."""
    return F.is_valid_utf8(value.cast("string"))


# JSON white space, trimmed before looking at a value's first and last characters.
JSON_SPACE = " \t\n\r"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_SPACE))


def has_object_shape(text: Column) -> Column:
    """Starts with ``{`` and ends with ``}``, white space aside.

    Spark's JSON reader stops after the first complete value, so text with
    junk after an object would otherwise read as that object. Comparing the
    first and last characters is far cheaper than a pattern match.
    """
    t = _trimmed(text)
    return t.startswith("{") & t.endswith("}")


# The parser's own rules, without single quotes, which are not JSON.
STRICT_QUOTES = {"allowSingleQuotes": "false"}


def parse_object(text: Column, schema) -> Column:
    """One complete JSON object as a struct or map; NULL for any other text.

    The object is read as the only element of an array, so text after it, or a
    second object, makes the whole text unreadable.
    """
    kind = schema if isinstance(schema, str) else schema.simpleString()
    elements = F.from_json(F.when(has_object_shape(text), F.concat(F.lit("["), text, F.lit("]"))), f"array<{kind}>", STRICT_QUOTES)
    return F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Brackets, and strings; a string that names a member comes with its colon and plain value.
_TOKENS = rf'[\[\]{{}}]|{_STRING}(?:\s*+:\s*+(?:{_STRING}|[^\s"\[\]{{}},]++)?+)?+'


def top_level_member(text: Column, name: str) -> Column:
    """``"name": value`` as an object's text spells it, for a member of the object itself.

    Members of nested objects don't count. Of several members with this name the last
    one holds, as for the JSON reader; NULL when there is none.
    """

    def step(found: Column, token: Column) -> Column:
        change = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        named = (found["depth"] == 1) & token.rlike(rf'^"{name}"\s*:')
        return F.struct(
            (found["depth"] + change).alias("depth"),
            F.when(named, token).otherwise(found["member"]).alias("member"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("member"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)), start, step, lambda found: found["member"])


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object under the event parser's rules.

    The check reads the text with the same lenient JSON reader that parses
    events, so an object holding ``NaN`` or ``Infinity`` counts as an object
    exactly when the event parser would read its fields.
    """
    return has_object_shape(text) & parse_object(text, "map<string,string>").isNotNull()


def _value_shape(text: Column) -> Column:
    """First and last characters fit one JSON value of some kind."""
    t = _trimmed(text)
    return (
        (t.startswith("[") & t.endswith("]"))
        | (t.startswith('"') & t.endswith('"') & (F.length(t) >= 2))
        | t.isin("true", "false", "null")
        | t.rlike(r"^-?[0-9][0-9.eE+-]*$")
    )


def is_json_value(text: Column) -> Column:
    """True when the text is a JSON value of any kind: object, array, scalar."""
    return is_json_object(text) | (_value_shape(text) & F.try_parse_json(text).isNotNull())


def json_payload(fields: list[str]) -> Column:
    """JSON object text of the given columns, NULL members left out.

    Spark writes non-finite doubles as the strings "NaN" and "Infinity";
    the payload spells them as bare JSON tokens instead, which JSON readers
    that allow them (Spark's own and most others) turn back into numbers.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in fields]))
    return F.regexp_replace(
        text, r'"amount":"(NaN|Infinity|-Infinity)"', '"amount":$1'
    )
