"""Parse and normalize user-entered names and lists."""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, for use inside a regex character class.
_WHITESPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Matches one item of a comma-separated list, excluding surrounding whitespace.
_LIST_ITEM = f"[^,{_WHITESPACE}](?:[^,]*[^,{_WHITESPACE}])?"


def parse_names(names: str | Iterable[str] | None) -> list[str]:
    """Convert names to a list. A comma-separated string is split and trimmed, and its blank items are dropped."""
    return (
        re.findall(_LIST_ITEM, names) if isinstance(names, str) else list(names or [])
    )


def split_names(names: str) -> Column:
    """Split a comma-separated string column as in `parse_names` and deduplicate the names."""
    return F.array_distinct(F.regexp_extract_all(names, F.lit(_LIST_ITEM), 0))


def normalize_name(name: str) -> Column:
    """Lowercase ASCII letters, then trim and collapse spaces. Other whitespace is preserved."""
    return F.regexp_replace(
        F.trim(F.translate(name, ascii_uppercase, ascii_lowercase)), " {2,}", " "
    )


def invoice_series(invoice: str) -> Column:
    """Extract the series identifying the till: the invoice name before its last hyphen, or the full name if none."""
    return F.regexp_replace(invoice, r"-[^-]*\z", "")


def invoice_number(invoice: str) -> Column:
    """Extract the trailing sequence number from an invoice name. Null if there is none."""
    return F.regexp_extract(invoice, r"-([0-9]{1,18})\z", 1).try_cast("bigint")


def safe_folder_name(name: str) -> Column:
    """Build a readable folder name that is safe on any file system. Null maps to 'none'.

    A hash of the full name avoids collisions between names that differ only in case, punctuation or script.
    """
    slug = F.substring(F.regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.lower(F.hex(F.xxhash64(name)))), F.lit("none")
    )
