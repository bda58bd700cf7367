"""API feed properties: a Python-literal list of dicts per event.

Values may be ``True``/``False``/``None``, which JSON readers reject, so the
literal is read by Python's own literal evaluator inside an Arrow-batched
helper.  The helper only returns the ``topic_`` keys; counting and grouping
happen on the JVM.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

PROPERTIES_TYPE = StructType([
    StructField("parsed", BooleanType()),
    StructField("topic_keys", ArrayType(StringType())),
])

TOPIC_PREFIX = "topic_"


def topic_keys_of(literal: str | None) -> tuple[bool, list[str] | None]:
    """(parsed, topic keys with one entry per dict holding the key)."""
    if literal is None:
        return False, None
    try:
        value = ast.literal_eval(literal)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False, None
    if not isinstance(value, list) or not all(isinstance(d, dict) for d in value):
        return False, None
    keys = [k for d in value for k in d if isinstance(k, str) and k.startswith(TOPIC_PREFIX)]
    return True, keys


@pandas_udf(PROPERTIES_TYPE)
def _parse(literals: pd.Series) -> pd.DataFrame:
    parsed, keys = [], []
    for value in literals:
        ok, found = topic_keys_of(None if value is None or value is pd.NA else value)
        parsed.append(ok)
        keys.append(found)
    return pd.DataFrame({"parsed": parsed, "topic_keys": keys})


# Spark would otherwise parse again for each filter on the result.
parse_properties = _parse.asNondeterministic()
