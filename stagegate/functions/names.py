"""Item naming: the cross-source identity of an item is its *name key*."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a display name: the Unicode
# White_Space characters plus the ASCII information separators 0x1C-0x1F,
# the set that string stripping in most scripting languages removes.
# Spark's own ``trim`` only removes the ASCII space.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_space(c: Column) -> Column:
    """Remove all surrounding white space (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def name_key(display_name: Column) -> Column:
    """Lower-cased display name without surrounding white space; '' for NULL.

    Items are matched across the workspace listings, the deployment history
    and the commit history by this key alone, so a report and a semantic model
    with the same name share history.
    """
    return F.coalesce(F.lower(strip_space(display_name)), F.lit(""))


def item_type(raw_type: Column) -> Column:
    """Item type with every 'Synapse' removed; '' when the type is missing."""
    return F.coalesce(F.replace(raw_type, F.lit("Synapse"), F.lit("")), F.lit(""))


def space_trimmed_lower(c: Column) -> Column:
    """lower(trim(c)) where trim removes ASCII spaces only.

    This is the looser matching used by the deployment status view, which
    compares raw display names rather than name keys.
    """
    return F.lower(F.trim(c))
