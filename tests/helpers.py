"""Row normalization for comparing Spark results with DuckDB results."""

import datetime
import math
from collections import Counter


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_multiset(a, b):
    return Counter(a) == Counter(b)


def diff(a, b, n=5):
    ca, cb = Counter(a), Counter(b)
    return {"only_left": list((ca - cb).elements())[:n], "only_right": list((cb - ca).elements())[:n]}
