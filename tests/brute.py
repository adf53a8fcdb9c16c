"""Plain-Python versions of the keyed merges, applied one row at a time."""

import math
import re

import pandas as pd

from kvartal import schemas as S

ID = re.compile(r"/([0-9]+)/?\Z")


def listing_id(url):
    if url is None or (isinstance(url, float) and math.isnan(url)):
        return 0
    m = ID.search(url)
    if not m:
        return 0
    value = int(m.group(1))
    return value if value <= 2**63 - 1 else 0


def clean(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def record(row) -> dict:
    return {c: clean(row[c]) if c in row else None for c in S.LISTING_COLUMNS}


def passes(state) -> bool:
    area, price, rooms = state["total_meters"], state["price"], state["rooms_count"]
    return area is not None and price is not None and rooms is not None and area <= 90 and price <= 55_000_000 and rooms != -1


def apply_row(raw: dict, row: dict, load_date) -> None:
    k = listing_id(row["url"])
    if k in raw:
        for c in S.UPDATED_ON_CONFLICT:
            raw[k][c] = row[c]
    else:
        raw[k] = {"load_date": load_date, **row}


def refresh(raw: dict, processed: dict) -> None:
    for k, r in raw.items():
        if passes(r):
            processed[k] = {c: r[c] for c in ("rooms_count", "floor", "floors_count", "total_meters", "price")}


def load_tables(store: pd.DataFrame, processed: pd.DataFrame):
    raw = {}
    for _, r in store.iterrows():
        raw[int(r["url_id"])] = {"load_date": r["load_date"], **record(r)}
    proc = {}
    for _, r in processed.iterrows():
        proc[int(r["url_id"])] = {c: clean(r[c]) for c in ("rooms_count", "floor", "floors_count", "total_meters", "price")}
    return raw, proc
