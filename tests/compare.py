"""Comparing Spark results with reference results as multisets of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (int, np.integer)) and not isinstance(value, (bool, np.bool_)):
        return round(float(value), 9)
    if isinstance(value, (float, np.floating)):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = df[columns].astype(object).itertuples(index=False, name=None)
    return sorted((tuple(_norm(v) for v in record) for record in rows), key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
