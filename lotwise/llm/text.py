"""Column expressions for text and URLs."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

from lotwise.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Spark otherwise recomputes it on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment. Empty if there is no `://`."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)
