"""Profile which JSON fields occur in landed responses.

Field paths join object keys with '.', and array elements add '[]'
(``changes[].itemMetadata.displayName``); the root path is ''.  Nesting depth
is data-dependent, so each readable body is walked once in an Arrow-batched
``mapInPandas`` step that already combines its batch per (table, path, type)
-- counting each document once per path and type and rendering one sample.
Spark then sums the partial counts across partitions.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.sources import landed as L

# The walker runs in Python workers; ship this module's functions by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_DDL = "table_name string, field_path string, json_type string, documents bigint, sample string"
SAMPLE_CHARS = 120


def json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def field_occurrences(doc) -> dict[tuple[str, str], object]:
    """Distinct (path, type) pairs of one document, each with its first value."""
    seen: dict[tuple[str, str], object] = {}
    stack = [("", doc)]
    while stack:
        path, value = stack.pop()
        seen.setdefault((path, json_type(value)), value)
        if isinstance(value, dict):
            for key, child in value.items():
                stack.append((key if path == "" else f"{path}.{key}", child))
        elif isinstance(value, list):
            for child in value:
                stack.append((f"{path}[]", child))
    return seen


def _refuse_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[tuple[str, str, str], list] = {}
        for table, body in zip(batch["table_name"], batch["body"]):
            try:
                doc = json.loads(body, parse_constant=_refuse_constant)
            except ValueError:
                continue
            for (path, kind), value in field_occurrences(doc).items():
                key = (table, path, kind)
                if key in counts:
                    counts[key][0] += 1
                else:
                    counts[key] = [1, value]
        rows = [(t, p, k, n, json.dumps(v, ensure_ascii=False, separators=(",", ":"))[:SAMPLE_CHARS])
                for (t, p, k), (n, v) in counts.items()]
        yield pd.DataFrame(rows, columns=["table_name", "field_path", "json_type", "documents", "sample"])


def payload_profile(landed: L.LandedTables) -> DataFrame:
    """One row per (table, field path, JSON type) with the documents carrying it."""
    bodies = reduce(DataFrame.unionByName, [
        L.readable(landed.docs(t), L.BODIES[t]).select(F.lit(t).alias("table_name"), "body") for t in L.DOC_TABLES])
    partial = bodies.mapInPandas(_profile_batches, PROFILE_DDL)
    return (partial.groupBy("table_name", "field_path", "json_type")
            .agg(F.sum("documents").cast("bigint").alias("documents"), F.min("sample").alias("sample")))
