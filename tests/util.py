"""Comparing DataFrame results with expected rows as multisets."""

from collections import Counter


def _key(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_key(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_key(v) for v in r) for r in rows)


def collect(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
