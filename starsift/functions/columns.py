"""Scalar column expressions.

All of them are JVM-side built-ins.
None depends on the session time zone: calendar days are taken in UTC.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone is."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a costly value, which is computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def json_value(text: str | Column, path: str = "") -> Column:
    """The single JSON value that a whole text holds, as a variant; NULL for anything else.

    With a ``path``, such as ``.action``, the value at that place in it.

    Parsers stop at the end of the first value, so text after it would go
    unseen. The text is therefore parsed as the first element of an array whose
    second and last element is the text's own checksum: only one whole value
    leaves the checksum in its place.
    """
    c = _col(text)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), F.md5(c), F.lit('"]')))
    value = lambda p: F.when(F.try_variant_get(p["pair"], "$[1]", "string") == p["sum"], F.try_variant_get(p["pair"], "$[0]" + path, "variant"))
    return _once(F.struct(pair.alias("pair"), F.md5(c).alias("sum")), value)


def json_action(payload: str | Column) -> Column:
    """The payload's top-level ``action`` value in compact JSON text.

    A string keeps its double quotes (``"started"``) and a number its digits as
    written (``1.50``). The result is NULL when the payload is NULL, not valid
    JSON, not an object, lacks a top-level action or holds a JSON null there.
    """
    text = _col(payload)
    # most events have no action; a name spelled with escapes holds a backslash
    may_have = text.contains('"action"') | text.contains("\\")

    def as_written(action: Column) -> Column:
        # parsed numbers lose zeros and exponents, so the digits come from the text;
        # of several actions in it, the one with the top-level value counts
        written = F.regexp_extract_all(text, F.lit(r'"action"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        same = F.filter(written, lambda n: n.try_cast("double") == action.try_cast("double"))
        number = F.coalesce(F.try_element_at(same, F.lit(1)), action)
        return F.when(action.rlike("^-?[0-9]"), number).when(action != "null", action)

    return F.when(may_have, _once(F.to_json(json_value(text, ".action")), as_written))


def event_label(event_type: str | Column, payload: str | Column) -> Column:
    """Event type followed by the JSON encoding of the payload's action, if any."""
    return F.concat(_col(event_type), F.coalesce(json_action(payload), F.lit("")))


def is_human_login(login: str | Column, bot_suffix: str = "[bot]") -> Column:
    """True for a non-NULL login that does not end in the literal bot suffix."""
    c = _col(login)
    return c.isNotNull() & ~c.endswith(F.lit(bot_suffix))
