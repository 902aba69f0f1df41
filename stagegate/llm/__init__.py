"""Operators that prepare large text corpora: deduplication, filtering, mixing, archives.

Nothing outside this subpackage imports it.
"""
