"""Normalize ids and names that cameras format inconsistently."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sha2,
    translate,
    trim,
    when,
)

from floorstream.functions import ColumnOrName, as_column, is_true

_HYPHENATED_UUID = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_UUID_DIGITS = r"\A\p{XDigit}{32}\z"
_UUID_GROUPS = "(.{8})(.{4})(.{4})(.{4})(.{12})"
_URL_WITH_CREDENTIALS = r"(?s)\A(?>.*?://)[^/]*@"
_SAFE_FOLDER_NAME = r"\A[A-Za-z0-9_-]{1,200}\z"


def canonical_id(text: ColumnOrName) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 form, or return null if it is invalid.

    Case, hyphens, outer braces, ``urn:`` and ``uuid:`` are ignored; whitespace is not. Most ids
    are already hyphenated and need only a single regex match.
    """
    text, digits = as_column(text), _extract_uuid_digits(text)
    hyphenated = regexp_replace(digits, _UUID_GROUPS, "$1-$2-$3-$4-$5")
    uuid = when(text.rlike(_HYPHENATED_UUID), text).when(
        digits.rlike(_UUID_DIGITS), hyphenated
    )
    return lower(uuid)


def is_uuid(text: ColumnOrName) -> Column:
    """Check if :func:`canonical_id` accepts a string without normalizing it. Never returns null."""
    return is_true(
        as_column(text).rlike(_HYPHENATED_UUID)
        | _extract_uuid_digits(text).rlike(_UUID_DIGITS)
    )


def class_label(text: ColumnOrName) -> Column:
    """Trim spaces from a class name and lowercase its ASCII letters. Empty results become null."""
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))


def has_login(address: Column) -> Column:
    """Check a URL for credentials: an ``@`` between its first ``://`` and the next ``/``."""
    return address.rlike(_URL_WITH_CREDENTIALS)


def topic_folder(topic: Column) -> Column:
    """Return a topic's folder name: the topic if it is filesystem-safe, otherwise its digest."""
    digest = concat(lit("~"), sha2(topic, 256))
    return when(topic.rlike(_SAFE_FOLDER_NAME), topic).otherwise(digest)


def _extract_uuid_digits(text: ColumnOrName) -> Column:
    stripped = btrim(replace(replace(text, lit("urn:")), lit("uuid:")), lit("{}"))
    return replace(stripped, lit("-"))
