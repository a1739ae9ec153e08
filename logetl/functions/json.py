"""JSON payload rules as Spark column expressions.

The services bind JSON to typed records leniently: a number may arrive as a
JSON number or as a quoted number, fractions truncate toward zero, and a
missing number reads as 0. Spark's ``from_json`` with an ``int`` field would
turn ``"12"`` or ``1.9`` into NULL, so payloads are parsed to
``map<string,string>`` (which keeps every scalar as text and every nested value
as its JSON text) and each value is then coerced here. A value that cannot be
coerced marks the record bad; the parsers reject such records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from logetl.functions.text import DECIMAL, INT_MAX, INT_MIN, PLAIN_INT, snake_case_col

STRING_MAP = "map<string,string>"
STRING_ARRAY = "array<string>"

_SQL_TYPES = {"int": "int", "long": "bigint", "double": "double", "text": "string"}


def _whole(text: Column, kind: str) -> Column:
    """``text`` parsed as ``kind``; NULL if anything but white space follows the value.

    Spark's parser stops behind a complete value. Inside an object with one more
    member after it, the value must end where the text does for that member to be read.
    """
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"~end":1}'))
    parsed = F.from_json(wrapped, f"struct<v:{kind},`~end`:int>", {"allowSingleQuotes": "false"})
    # an array of one, so that the parse stands in the plan once
    ended = F.filter(F.array(parsed), lambda p: (p["~end"] == 1) & (F.size(F.json_object_keys(wrapped)) == 2))
    return F.get(ended, 0)["v"]


def json_object(text: Column, trailing: bool = False) -> Column:
    """The JSON object in ``text`` as ``map<string,string>``; NULL if it is none.

    With ``trailing``, text after a complete object is ignored.
    """
    return F.from_json(text, STRING_MAP) if trailing else _whole(text, STRING_MAP)


def json_array(text: Column, trailing: bool = False) -> Column:
    """The JSON array in ``text`` with each element as text; NULL unless an array.

    Objects become their JSON text, JSON ``null`` elements stay NULL. With
    ``trailing``, text after a complete array is ignored.
    """
    return F.from_json(text, STRING_ARRAY) if trailing else _whole(text, STRING_ARRAY)


def written_text(value: Column, member: str, payload: Column) -> Column:
    """The text ``value`` of a member, with a number spelt as in ``payload``.

    The parser rewrites fractions and exponents: ``12345678.0`` becomes ``1.2345678E7``.
    """
    spelt = F.regexp_extract_all(payload, F.lit(f'"{member}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelt, lambda s: s.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"\A-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"), F.coalesce(F.get(same, 0), value)).otherwise(value)


def json_long(value: Column) -> Column:
    """A 64-bit integer from a JSON number or quoted number, truncating fractions."""
    return F.when(value.rlike(PLAIN_INT), value.try_cast("bigint")).when(
        value.rlike(DECIMAL), value.try_cast("double").try_cast("bigint")
    )


def json_int(value: Column) -> Column:
    """A 32-bit integer from a JSON number or quoted number, truncating fractions."""
    wide = json_long(value)
    return F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))


def json_double(value: Column) -> Column:
    """A double from a JSON number or quoted number; NaN and infinities included."""
    return (
        F.when(value.rlike(DECIMAL), value.try_cast("double"))
        .when(value.isin("NaN", '"NaN"'), F.lit(float("nan")))
        .when(value.isin("Infinity", '"Infinity"'), F.lit(float("inf")))
        .when(value.isin("-Infinity", '"-Infinity"'), F.lit(float("-inf")))
    )


_COERCE = {"int": json_int, "long": json_long, "double": json_double}


@dataclass(frozen=True)
class Field:
    """One typed output column read from a JSON member.

    ``kind`` is ``int``, ``long``, ``double`` or ``text``; ``key`` is the JSON
    member name when it differs from the column name.
    """

    name: str
    kind: str
    key: str | None = None

    @property
    def member(self) -> str:
        return self.key or self.name

    @property
    def sql_type(self) -> str:
        return _SQL_TYPES[self.kind]


def coerce(value: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, bad flag) for one JSON member value.

    Missing or null numbers read as 0 and text stays NULL; a present value
    that is not a number of the right range makes the flag true.
    """
    if kind == "text":
        return value, F.lit(False)
    parsed = _COERCE[kind](value)
    typed = F.when(value.isNull(), F.lit(0).cast(_SQL_TYPES[kind])).otherwise(parsed)
    return typed, value.isNotNull() & parsed.isNull()


def typed_fields(obj: Column, fields: list[Field]) -> tuple[list[Column], Column]:
    """Typed, aliased columns for ``fields`` of a parsed object, and one bad flag."""
    columns = []
    bad = F.lit(False)
    for field in fields:
        value, is_bad = coerce(obj[field.member], field.kind)
        columns.append(value.alias(field.name))
        if field.kind != "text":
            bad = bad | is_bad
    return columns, bad


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_INT_SQL = sql_literal(PLAIN_INT)
_DECIMAL_SQL = sql_literal(DECIMAL)


def coerce_sql(value: str, kind: str) -> tuple[str, str]:
    """``coerce`` as SQL text over the SQL expression ``value``: (typed value, bad flag)."""
    if kind == "text":
        return value, "false"
    if kind == "double":
        parsed = (
            f"CASE WHEN {value} RLIKE {_DECIMAL_SQL} THEN try_cast({value} AS DOUBLE) "
            f"WHEN {value} IN ('NaN', '\"NaN\"') THEN double('NaN') "
            f"WHEN {value} IN ('Infinity', '\"Infinity\"') THEN double('Infinity') "
            f"WHEN {value} IN ('-Infinity', '\"-Infinity\"') THEN double('-Infinity') END"
        )
        zero = "CAST(0 AS DOUBLE)"
    else:
        wide = (
            f"CASE WHEN {value} RLIKE {_INT_SQL} THEN try_cast({value} AS BIGINT) "
            f"WHEN {value} RLIKE {_DECIMAL_SQL} THEN try_cast(try_cast({value} AS DOUBLE) AS BIGINT) END"
        )
        if kind == "long":
            parsed, zero = wide, "CAST(0 AS BIGINT)"
        else:
            parsed = f"CASE WHEN ({wide}) BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST(({wide}) AS INT) END"
            zero = "CAST(0 AS INT)"
    typed = f"CASE WHEN {value} IS NULL THEN {zero} ELSE {parsed} END"
    return typed, f"({value} IS NOT NULL AND ({parsed}) IS NULL)"


def typed_struct_sql(obj: str, fields: list[Field], extra: tuple[tuple[str, str], ...] = ()) -> str:
    """SQL for ``named_struct(<extra>..., '_bad', <any bad value>, <field>, <typed value>, ...)``
    read from the parsed object ``obj`` (a SQL expression).

    Built as one expression so a wide record costs one call to the JVM.
    """
    parts = [f"{sql_literal(name)}, {sql}" for name, sql in extra]
    bads = []
    for field in fields:
        value, bad = coerce_sql(f"{obj}[{sql_literal(field.member)}]", field.kind)
        parts.append(f"{sql_literal(field.name)}, {value}")
        if field.kind != "text":
            bads.append(bad)
    flag = " OR ".join(bads) if bads else "false"
    parts.insert(len(extra), f"'_bad', ({flag})")
    return f"named_struct({', '.join(parts)})"


def typed_struct(obj: str, fields: list[Field]) -> Column:
    """Typed fields of the parsed object column ``obj`` as one struct column with ``_bad``."""
    return F.expr(typed_struct_sql(f"`{obj}`", fields))


def snake_entries(obj: Column) -> Column:
    """A parsed object's members as ``(k, key, v)`` with ``k`` the snake_case name.

    First stage of ``snake_map``; kept separate so the renaming is evaluated
    once per member rather than once per looked-up column.
    """
    return F.transform(
        F.map_entries(obj),
        lambda e: F.struct(
            snake_case_col(e["key"]).alias("k"), e["key"].alias("key"), e["value"].alias("v")
        ),
    )


def _as_map(entries: Column) -> Column:
    return F.map_from_entries(F.transform(entries, lambda n: F.struct(n["k"].alias("key"), n["v"].alias("value"))))


def snake_map(named: Column) -> Column:
    """Object re-keyed by snake_case member name, from ``snake_entries`` output.

    When two members map to the same name, the one whose own name differs
    from it wins (``teacherId`` beats ``teacher_id``); among equals the last
    wins. Objects without such clashes take a single pass.
    """
    unique = F.size(F.array_distinct(F.transform(named, lambda n: n["k"]))) == F.size(named)
    ordered = F.concat(
        F.filter(named, lambda n: n["k"] == n["key"]), F.filter(named, lambda n: n["k"] != n["key"])
    )
    keys_from_end = F.reverse(F.transform(ordered, lambda n: n["k"]))
    last = F.filter(ordered, lambda n, i: F.size(ordered) - F.array_position(keys_from_end, n["k"]) == i)
    return F.when(unique, _as_map(named)).otherwise(_as_map(last))


def first_index(flags: Column) -> Column:
    """Zero-based position of the first true flag, or the array size when none."""
    pos = F.array_position(flags, True)
    return F.when(pos == 0, F.size(flags)).otherwise(pos - 1)
