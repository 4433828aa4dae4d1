"""Foreign access history: the Spark mapping equals a plain-Python reading of the same rows."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from helpers import frame, norm
from querylens.config import DEFAULT_AS_OF
from querylens.plans.usage import foreign_table_usage
from querylens.sources.foreign import adapt_access_history


def split_name(name):
    """Split at dots outside double quotes; quoted parts keep case, others are lower-cased."""
    if name is None:
        return None
    parts, cur, quoted = [], "", False
    for ch in name:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "." and not quoted:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    out = []
    for p in parts:
        if len(p) >= 2 and p.startswith('"') and p.endswith('"'):
            out.append(p[1:-1])
        else:
            out.append(p.lower())
    if len(out) != 3 or any(len(p) == 0 for p in out):
        return None
    return out


def expected_rows(rows):
    out = []
    for r in rows:
        for key, is_output in (("direct_objects_accessed", False), ("objects_modified", True)):
            for obj in r[key] or []:
                parts = split_name(obj["object_name"])
                if parts is None:
                    continue
                usr = r["user_name"].lower() if r["user_name"] is not None else None
                out.append((r["query_id"], r["query_start_time"], usr, *parts, is_output, obj["object_domain"]))
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_adapt_matches_python(spark, data_root, data):
    path = os.path.join(data_root, data, "access_history.parquet")
    rows = pq.read_table(path).to_pylist()
    want = Counter(tuple(norm(x) for x in r) for r in expected_rows(rows))
    df = adapt_access_history(spark.read.parquet(path))
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    assert got == want


def test_foreign_usage_matches_python(spark, data_root):
    path = os.path.join(data_root, "odd", "access_history.parquet")
    rows = expected_rows(pq.read_table(path).to_pylist())
    start = DEFAULT_AS_OF - dt.timedelta(days=180)
    kept = [r for r in rows if r[7] == "Table" and start <= r[1] <= DEFAULT_AS_OF]
    want = {}
    for qid, ts, usr, c, s, t, out, _ in kept:
        g = want.setdefault((c, s, t), {"q": set(), "u": set(), "w": 0, "r": 0, "min": ts, "max": ts})
        g["q"].add(qid)
        if usr is not None:
            g["u"].add(usr)
        g["w" if out else "r"] += 1
        g["min"], g["max"] = min(g["min"], ts), max(g["max"], ts)
    got = {(r.catalog_name, r.schema_name, r.table_name): r for r in foreign_table_usage(spark.read.parquet(path), DEFAULT_AS_OF).collect()}
    assert set(got) == set(want)
    for k, g in want.items():
        r = got[k]
        assert (r.total_query_count, r.unique_users, r.write_count, r.read_count) == (len(g["q"]), len(g["u"]), g["w"], g["r"])
        assert (r.first_accessed, r.last_accessed) == (g["min"].date(), g["max"].date())


def test_quoted_parts_keep_case(spark):
    # made-up exported rows for the test
    rows = [{
        "query_id": "x1", "query_start_time": dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc), "user_name": "ANN",
        "direct_objects_accessed": [
            {"object_name": 'WH.SALES."Mixed.Case"', "object_domain": "Table"},
            {"object_name": "WH..T", "object_domain": "Table"},
            {"object_name": "ONLY.TWO", "object_domain": "View"},
        ],
        "objects_modified": None,
    }]
    got = [(r.catalog_name, r.schema_name, r.table_name) for r in adapt_access_history(frame(spark, "access_history", rows)).collect()]
    assert got == [("wh", "sales", "Mixed.Case")]
