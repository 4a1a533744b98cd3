"""Parse JSON objects more strictly than ``from_json``, entirely within the JVM.

Two workarounds use the input's digest as a sentinel, since the input cannot contain its own digest:

- ``from_json`` ignores trailing content after the first value. The input is therefore parsed as the first element of
  an array, followed by a sentinel element. The sentinel is in second position only if the input is a single value.
- ``from_json`` reformats numbers and limits their length. Each number is therefore first converted to a string
  delimited by the digest, which preserves its original text and distinguishes it from a real string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unreadable')"

# Match the next numeric value, starting at the end of the previous match and skipping strings and non-numeric text.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,\]}])"
)
_DIGEST_LENGTH = 32


def parse_json_object(text: str, keys: Sequence[str], result_sql: str) -> Column:
    """Evaluate ``result_sql`` if ``text`` is exactly one standard JSON object; otherwise return null.

    The expression can use ``OBJECT_KEYS_SQL`` and apply the helpers below to any of ``keys``.
    For duplicate keys, the last value is used.
    """
    digest = f"md5({text})"
    marked_json = f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', concat('$1"\\\\', {digest}, '$2\\\\', {digest}, '"'))"""
    wrapped_json = f"""concat('{{"items":[', source.marked, ',{{"{keys[0]}":"', source.digest, '"}}]}}')"""
    fields = ", ".join(f"{key} STRING" for key in keys)
    return F.expr(f"""
        transform(array(named_struct('digest', {digest}, 'marked', {marked_json})), source -> transform(
            array(from_json({wrapped_json}, 'items ARRAY<STRUCT<{fields}>>, unreadable STRING', {_STRICT_JSON_OPTIONS})),
            doc -> CASE WHEN doc.unreadable IS NULL AND get(doc.items, 0) IS NOT NULL
                         AND get(doc.items, 1).{keys[0]} = source.digest THEN {result_sql} END
        )[0])[0]""")


OBJECT_KEYS_SQL = "json_object_keys(source.marked)"


def _field_sql(key: str) -> str:
    return f"get(doc.items, 0).{key}"


def as_text(key: str) -> str:
    """Build SQL that extracts a string's content, or the compact JSON text of any other value."""
    unquoted = f"""replace(replace({_field_sql(key)}, concat('"', source.digest)), concat(source.digest, '"'))"""
    return f"if(contains({_field_sql(key)}, source.digest), replace({unquoted}, source.digest), {_field_sql(key)})"


def as_number(key: str, sql_type: str) -> str:
    """Build SQL that casts a number's original text to ``sql_type``. Non-numbers and failed casts yield null."""
    digits = f"substr({_field_sql(key)}, {_DIGEST_LENGTH + 1}, length({_field_sql(key)}) - {2 * _DIGEST_LENGTH})"
    return f"CASE WHEN startswith({_field_sql(key)}, source.digest) THEN try_cast({digits} AS {sql_type}) END"


def is_number_or_null(key: str, sql_type: str) -> str:
    return f"({_field_sql(key)} IS NULL OR {as_number(key, sql_type)} IS NOT NULL)"
