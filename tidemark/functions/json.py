"""JSON expressions for change envelopes and row images.

Spark's JSON readers re-render nested values (``4.00`` becomes ``4.0``), so
the exact text of a row image is cut from the raw message with regular
expressions that understand JSON strings.  Possessive quantifiers keep the
match linear in the message length.  An image nested too deeply for a pattern
is followed bracket by bracket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, with escapes.
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _bracketed(depth: int) -> str:
    """A JSON object or array that holds others up to ``depth`` levels deep."""
    inner = "" if not depth else "|" + _bracketed(depth - 1)
    return r"[{\[](?:[^{}\[\]\"]++|" + _STRING + inner + r")*+[}\]]"


# Most row images are flat or nearly so.
_NEAR, _DEEP = _bracketed(1), _bracketed(12)

# Strings, brackets and what lies between them.
_PIECE = _STRING + r"|[{}\[\]]|[^{}\[\]\"]++"

# A number that is the value of a top-level member, after all that precedes it
# since the last one.  Quoted, it keeps its spelling in a parse.
_TOP_LEVEL_NUMBER = r"((?:\G(?!\A)|\A\s*+\{)(?:[^\"{\[0-9\-]++|" + _STRING + "|" + _DEEP + r")*+)(-?[0-9][0-9.eE+\-]*+)"

# Identifiers that may become column names: a letter or underscore, then
# letters, digits or underscores.
SAFE_IDENTIFIER_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"


def _leading_value(text: Column) -> Column:
    """The object or array that ``text`` starts with: all up to the bracket that closes
    the first one."""
    def step(state: Column, piece: Column) -> Column:
        depth = state["depth"] + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        return F.when(state["closed"], state).otherwise(
            F.struct(depth.alias("depth"), (state["length"] + F.length(piece)).alias("length"), (depth == 0).alias("closed")))
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"), F.lit(False).alias("closed"))
    return F.substring(text, F.lit(1), F.aggregate(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), start, step)["length"])


def raw_member_text(raw: Column, member: str, parsed: Column) -> Column:
    """Exact text of the object value of ``member`` inside ``raw``.

    ``parsed`` is the value as Spark's JSON reader renders it.  Members of the
    same name may occur elsewhere in the message, so only text that renders to
    ``parsed`` counts.  NULL when there is none.
    """
    name = r'(?s)"' + member + r'"\s*+:\s*+'
    same = lambda texts: F.get(F.filter(texts, lambda text: F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"] == parsed), F.lit(0))
    near = same(F.regexp_extract_all(raw, F.lit(name + r"(?=(" + _NEAR + "))"), F.lit(1)))
    rest = F.regexp_extract_all(raw, F.lit(name + r"(?=([{\[].*))"), F.lit(1))
    return F.when(parsed.isNotNull(), F.coalesce(near, same(F.transform(rest, _leading_value))))


def image_map(image_text: Column) -> Column:
    """A row image (JSON object text) as ``map<string,string>``.

    Strings come unquoted, numbers as written, booleans as text, JSON null as
    NULL.  Keys keep their case.  Malformed or non-object text gives NULL.
    """
    return F.from_json(F.regexp_replace(image_text, _TOP_LEVEL_NUMBER, '$1"$2"'), "map<string,string>")


def safe_identifier(name: Column) -> Column:
    """True when ``name`` can be used as a column name as written."""
    return name.rlike(rf"\A{SAFE_IDENTIFIER_PATTERN}\z")


def parsed_once(parsed: Column) -> Column:
    """``parsed`` as a generated column, evaluated exactly once per row.

    Catalyst pushes filters below projections and then re-derives every
    referenced field with its own pruned ``from_json``, parsing each message
    once per field.  A filter cannot move below a generator, so emitting the
    parse result through ``explode(array(...))`` (always one row out per row
    in) keeps it to a single parse.
    """
    return F.explode(F.array(parsed))
