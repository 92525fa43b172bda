"""Access to JSON response bodies and to the open-keyed records inside them.

A record is held as ``map<string,string>``: keys as spelled by the API,
string values as they are, JSON null as NULL and every other value as
compact JSON text (``7``, ``false``, ``["3","5"]``). Parsing stays in the
JVM (``from_json``); no Python touches a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD = "map<string,string>"
TYPED_RECORD = "map<string,variant>"

# How a large or small JSON number comes out of a text parse, alone or in a list.
_SCIENTIFIC = r"[0-9][.][0-9]+E-?[0-9]"


def _nest(path: Sequence[str], leaf: str) -> str:
    """DDL schema holding ``leaf`` at ``path``, e.g. ``result struct<items: leaf>``."""
    inner = leaf
    for key in reversed(path[1:]):
        inner = f"struct<`{key}`: {inner}>"
    return f"`{path[0]}` {inner}"


def _at(parsed: Column, path: Sequence[str]) -> Column:
    out = parsed
    for key in path:
        out = out.getField(key)
    return out


def list_at(body: Column, path: Sequence[str], element: str = RECORD) -> Column:
    """The list at ``path`` as ``array<element>``; NULL when the body does not
    parse or holds no list there. List elements that are not JSON objects
    become NULL elements (their position is kept)."""
    direct = _at(F.from_json(body, _nest(path, f"array<{element}>")), path)
    if element == "string":
        return direct
    if element == RECORD:
        typed = _at(F.from_json(body, _nest(path, f"array<{TYPED_RECORD}>")), path)
        direct = _as_sent(direct, typed)
    # A list mixing objects with other values fails the direct parse as a
    # whole; only then read element by element.
    return F.coalesce(direct, _one_by_one(body, path, element))


def _one_by_one(body: Column, path: Sequence[str], element: str) -> Column:
    elements = _at(F.from_json(body, _nest(path, "array<variant>")), path)
    typed = F.transform(elements, lambda e: F.when(json_type(e).startswith("OBJECT"), F.try_variant_get(e, "$", TYPED_RECORD)))
    if element == TYPED_RECORD:
        return typed
    return F.transform(typed, lambda record: F.transform_values(record, lambda _, value: value.cast("string")))


def _as_sent(records: Column, typed: Column) -> Column:
    """Records in which a key repeated with one spelling keeps its last value and
    numbers are written out (``12345678.9``, not ``1.23456789E7``). The typed
    parse is only made for lists that hold such a number."""

    def written_out(pair: Column) -> Column:
        def value(e: Column) -> Column:
            sent = F.try_element_at(pair["typed"], e["key"])
            number = e["value"].rlike(_SCIENTIFIC) & (json_type(sent) != "STRING")
            return F.struct(e["key"], F.when(number, sent.cast("string")).otherwise(e["value"]))

        return F.when(pair["record"].isNotNull(), F.map_from_entries(F.transform(F.map_entries(pair["record"]), value)))

    scientific = F.exists(records, lambda r: F.exists(F.map_values(r), lambda v: v.rlike(_SCIENTIFIC)))
    pairs = F.arrays_zip(records.alias("record"), typed.alias("typed"))
    return F.when(F.coalesce(scientific, F.lit(False)), F.transform(pairs, written_out)).otherwise(
        F.transform(records, lambda r: F.map_from_entries(F.map_entries(r))))


def parses(body: Column) -> Column:
    """True when the body is one valid JSON value, and nothing else."""
    # In a list, text after the value and quotes of the wrong kind are errors.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return listed.isNotNull() & F.try_variant_get(listed, "$[0]", "variant").isNotNull() & \
        F.try_variant_get(listed, "$[1]", "variant").isNull()


def fold_keys(record: Column) -> Column:
    """Lower-case every key; when two spellings collide the later one wins."""
    return F.transform_keys(record, lambda k, v: F.lower(k))


def get(record: Column, key: str) -> Column:
    """Value of ``key`` in a record map, NULL when absent."""
    return F.try_element_at(record, F.lit(key))


def is_date_like(name: str, extra: Sequence[str] = ()) -> bool:
    """Names whose values are times: they contain 'date' or 'time' (any case).

    It is a substring test, so a field such as ``UPDATED_BY`` qualifies.
    """
    lowered = name.lower()
    return any(word in lowered for word in ("date", "time", *extra))


def date_like_key(key: Column, extra: Sequence[str] = ()) -> Column:
    lowered = F.lower(key)
    cond = lowered.contains("date") | lowered.contains("time")
    for word in extra:
        cond = cond | lowered.contains(word)
    return cond


def cut19(text: Column) -> Column:
    """First 19 characters: drops a zone offset without converting it."""
    return F.substring(text, 1, 19)


def json_type(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, BOOLEAN, ARRAY<...>, ..."""
    return F.schema_of_variant(value)


def list_texts(value: Column) -> Column:
    """Elements of a variant that holds a list, as text; NULL for anything else, such as
    a text that looks like a list."""
    listed = F.when(json_type(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    return F.transform(listed, lambda element: element.cast("string"))


def join_list(text: Column) -> Column:
    """A JSON list of values (such as a user's departments) as one
    comma-separated text; NULL for a missing, non-list or empty list."""
    return F.nullif(F.array_join(F.from_json(text, "array<string>"), ","), F.lit(""))
