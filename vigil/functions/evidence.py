"""Reading and writing the JSON evidence stored with each verdict.

Older verdicts used upper-case key names (``MAX_DATE``, ``NUM_DUPLICADOS``,
``CLAVES``...); current ones use lower case. Readers match key names
case-insensitively and map the old names to the current ones.
"""

from __future__ import annotations

import json
import re
import secrets

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Older evidence key names and the current names they map to.
LEGACY_KEYS = {"num_duplicados": "duplicate_keys", "claves": "key_columns"}


def details_map(details: Column) -> Column:
    """The top-level entries of a JSON object as ``map<string,string>``;
    nested values keep their JSON text. NULL when not a valid JSON object."""
    return F.when(is_json_object(details), F.from_json(details, "map<string,string>"))


_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "maxNestingDepth": str((1 << 31) - 1),
}

#: Texts below this length are within all the parser's limits.
_SHORT = 1000


def _shortened(text: Column) -> Column:
    """``text`` with long runs of digits, spaces and other characters cut short. It
    is JSON exactly when ``text`` is, and its numbers and names are within the
    parser's limits."""
    text = F.regexp_replace(text, r"([0-9]{40})[0-9]+", "$1")
    text = F.regexp_replace(text, r" {2,}", " ")
    # Outside of a string no valid run is as long.
    return F.regexp_replace(text, r'([^"\\,:{}\[\]\x00-\x1f]{9})[^"\\,:{}\[\]\x00-\x1f]{191,}', "$1")


#: The name of a member that no text can foresee.
_GUARD = secrets.token_hex(16)


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object (RFC 8259); false for NULL.

    The parser stops at the end of the first value. So the text becomes the first
    of two objects in a list: it has to end where its value does for the second to
    be found there.
    """
    small = F.when(F.length(text) < _SHORT, text).otherwise(_shortened(text))
    both = F.concat(F.lit("["), small, F.lit(f',{{"{_GUARD}":1}}]'))
    found = F.from_json(both, f"array<struct<`{_GUARD}`: int>>", _STRICT)
    whole = F.array_position(found[_GUARD], 1) == 2
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))


def field(m: Column, name: str) -> Column:
    """Value of key ``name`` in an evidence map, matched case-insensitively,
    older names included; NULL when absent or JSON null."""
    names = [name] + [old for old, new in LEGACY_KEYS.items() if new == name]
    wanted = F.array(*[F.lit(n) for n in names])
    hits = F.filter(F.map_entries(m), lambda e: F.array_contains(wanted, F.lower(e["key"])))
    return F.get(hits, 0)["value"]


#: Older names of an evidence object's own members, and of those of each metric.
_OLD_MEMBERS = {"MAX_DATE": "max_date", "SLA_MINUTES": "sla_minutes", "TOTAL_ROWS": "total_rows"} | {
    old.upper(): new for old, new in LEGACY_KEYS.items()
}
_OLD_METRIC_MEMBERS = {"SOURCE_VALUE": "source_value", "TARGET_VALUE": "target_value", "REL_DIFF": "rel_diff"}
#: A string, with a colon behind it if it is a member's name, or a bracket.
_JSON_TOKEN = re.compile(r'''("(?:[^"\\]++|\\.)*+")(?=\s*(?:(:)\s*(\{)?)?)|[\[\]{}]''', re.DOTALL)


def _with_current_names(text: str) -> str:
    """A JSON object with its older names replaced and nothing else touched."""
    inside, kept, at = "", [], 0
    for token in _JSON_TOKEN.finditer(text):
        string, names, holds_object = token.groups()
        if string is None:
            inside = inside + token[0] if token[0] in "[{" else inside[:-1]
        elif names and inside in ("{", "{{"):
            # Members of the whole that hold an object are metrics, and keep their name.
            older = _OLD_METRIC_MEMBERS if inside == "{{" else {} if holds_object else _OLD_MEMBERS
            if new := older.get(json.loads(string)):
                kept += [text[at : token.start()], f'"{new}"']
                at = token.end()
    return "".join(kept) + text[at:]


@F.pandas_udf(StringType())
def _current_names(texts: pd.Series) -> pd.Series:
    return texts.map(_with_current_names, na_action="ignore")


def current_names(details: Column) -> Column:
    """Evidence with the current member names in place of the older upper-case ones.

    Members that hold an object are metrics: they keep their name, and the names
    inside them change. All else stays as it is, character by character, and so do
    texts that aren't a JSON object. Only texts that may hold an older name leave the
    JVM: its functions can rename members, but write numbers anew.
    """
    # An escaped letter may be part of an older name.
    older = "|".join([*_OLD_MEMBERS, *_OLD_METRIC_MEMBERS])
    concerned = details.rlike(rf'"(?:{older})"|\\u') & is_json_object(details)
    return F.coalesce(_current_names(F.when(concerned, details)), details)


def as_long(text: Column) -> Column:
    return F.trim(text).try_cast("decimal(38,0)").try_cast("long")


def as_instant(text: Column) -> Column:
    """A timestamp text with a space or a ``T`` between date and time."""
    return F.trim(text).try_cast("timestamp")


def evidence_json(struct_col: Column) -> Column:
    """JSON object text of a struct, timestamps with microseconds."""
    return F.to_json(struct_col, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
