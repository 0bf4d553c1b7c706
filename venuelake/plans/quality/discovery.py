"""Discover the nested schema of the Bronze lines, including undeclared fields."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.functions.json_text import skeleton
from venuelake.schemas import DAY_COLUMN

# Maps the Python type name of a parsed value to its JSON type.
JSON_KINDS = {
    "dict": "object",
    "list": "array",
    "str": "string",
    "int": "number",
    "bool": "boolean",
    "NoneType": "null",
}

TOO_DEEP = "nested_too_deeply"


def discover_json_paths(lines: DataFrame) -> DataFrame:
    """Report occurrences, record count and first and last date seen for each ``json_path`` and ``json_kind``.

    Lines that differ only in their values are first grouped by JSON skeleton. Nesting depth is unbounded, so
    skeletons are traversed in Python, but only once per distinct skeleton. Lines that exceed Python's recursion
    limit (several thousand levels) are counted under the kind ``nested_too_deeply``.
    """
    skeletons = lines.groupBy(skeleton("line_text").alias("skeleton")).agg(
        F.count("*").alias("lines"),
        F.min(DAY_COLUMN).alias("first_date"),
        F.max(DAY_COLUMN).alias("last_date"),
    )
    # Repartition explicitly: skeletons compress so well that AQE would coalesce them into a few tasks.
    skeletons = skeletons.repartition(
        lines.sparkSession.sparkContext.defaultParallelism
    )
    paths = skeletons.select(
        "lines", "first_date", "last_date", F.inline(_paths(F.col("skeleton")))
    )
    return paths.groupBy("json_path", "json_kind").agg(
        F.sum(F.col("times") * F.col("lines")).alias("occurrences"),
        F.sum("lines").alias("records"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _paths(skeletons: Column) -> Column:
    """Count each path and kind in a skeleton as ``times``. Return an empty array unless it is a single JSON object."""

    def extract_paths(text: str) -> list[tuple[str, str, int]]:
        try:
            # int() rejects NaN and Infinity, which Python would otherwise accept as JSON.
            record = json.loads(text, parse_constant=int)
        except ValueError:
            return []
        except RecursionError:
            return [("", TOO_DEEP, 1)]
        stack = list(record.items()) if isinstance(record, dict) else []
        paths = []
        while stack:
            path, value = stack.pop()
            paths.append((path, JSON_KINDS[type(value).__name__]))
            if isinstance(value, dict):
                stack += [(f"{path}.{name}", member) for name, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        return [
            (path.encode(errors="replace").decode(), kind, count)
            for (path, kind), count in Counter(paths).items()
        ]

    @F.arrow_udf("array<struct<json_path: string, json_kind: string, times: bigint>>")
    def extract_paths_udf(texts: pa.Array) -> pa.Array:
        element_type = pa.struct(
            {"json_path": pa.string(), "json_kind": pa.string(), "times": pa.int64()}
        )
        return pa.array(
            [extract_paths(text or "") for text in texts.to_pylist()],
            pa.list_(element_type),
        )

    return extract_paths_udf(skeletons)
