import math


def norm(v):
    """Comparable form of a value: floats to 9 significant digits, NaN as None."""
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((norm(tuple(r)) for r in records), key=repr)


def assert_same_rows(df, duck_rows):
    got, want = rows_of(df.collect()), rows_of(duck_rows)
    assert len(got) == len(want)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:3]
        only_want = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"rows differ; only in Spark: {only_got}; only in the statement: {only_want}")
