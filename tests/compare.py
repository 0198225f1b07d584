"""Order-insensitive row comparison helpers."""

import datetime
import math


def _value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def rows(values):
    return sorted((tuple(_value(v) for v in r) for r in values), key=repr)


def assert_same_rows(spark_df, expected_rows):
    got = rows(tuple(r) for r in spark_df.collect())
    exp = rows(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
