"""Request-log jobs against an independent pure-Python reading of the rules."""

from __future__ import annotations

import json
import math
import unicodedata

import duckdb
import pytest

from cardiorisk.plans import scoring

FIELDS = ["age", "sex", "is_smoking", "cigsPerDay", "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes",
          "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose", "education"]
DEFAULTS = {"cigsPerDay": 0.0, "BPMeds": 0.0, "prevalentStroke": 0.0, "prevalentHyp": 0.0, "diabetes": 0.0, "education": 2.0}
RANGES = {"age": (20, 100), "sex": (0, 1), "is_smoking": (0, 1), "cigsPerDay": (0, 100), "totChol": (100, 700),
          "sysBP": (80, 300), "diaBP": (40, 200), "BMI": (10, 60), "heartRate": (30, 200), "glucose": (40, 500), "education": (1, 4)}
FLAGS = ["BPMeds", "prevalentStroke", "prevalentHyp", "diabetes"]


def _records(route, body):
    class Num(str):
        pass

    def bad(_):
        raise ValueError

    try:
        doc = json.loads(body, parse_int=Num, parse_float=Num, parse_constant=bad, object_pairs_hook=lambda p: ("obj", dict(p)))
    except (ValueError, TypeError):
        return [None]
    if route == "/predict" and isinstance(doc, tuple):
        return [doc[1]]
    if route == "/predict/batch" and isinstance(doc, list):
        return [el[1] if isinstance(el, tuple) else None for el in doc]
    return [None]


def _number(v):
    import re

    if v is None or isinstance(v, (tuple, list, bool)):
        return None
    s = str(v)
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s) else None


def _coded(v, ones, zeros):
    if v is None:
        return None
    if isinstance(v, bool):
        v = "true" if v else "false"
    n = None if type(v) is str else _number(v)  # a string counts only as an alias
    if n is not None:
        return 1 if n == 1 else 0 if n == 0 else None
    f = unicodedata.normalize("NFKC", str(v)).strip().lower()
    return 1 if f in ones else 0 if f in zeros else None


def _normalize(obj):
    out = {}
    for f in FIELDS:
        if f not in obj:
            out[f] = DEFAULTS.get(f)
            continue
        v = obj[f]
        if f == "sex":
            out[f] = _coded(v, {"1", "m", "male"}, {"0", "f", "female"})
        elif f == "is_smoking":
            out[f] = _coded(v, {"1", "yes", "y", "true"}, {"0", "no", "n", "false"})
        else:
            out[f] = None if isinstance(v, bool) else _number(v)
    return out


def _errors(rec):
    errs = []
    for f in FIELDS:
        v = rec[f]
        if f in FLAGS:
            ok = v in (0, 1)
        else:
            lo, hi = RANGES[f]
            ok = v is not None and lo <= v <= hi
        if not ok:
            errs.append(f)
    return errs


@pytest.fixture(scope="module")
def reference(sf0001):
    rows = duckdb.sql(
        f"SELECT request_id, received_at, sent_at, site_code, route, client, body FROM '{sf0001}/score_requests.parquet'"
    ).fetchall()
    first = {}
    for r in rows:
        key = tuple((x is not None, x) for x in r[1:])
        if r[0] not in first or key < first[r[0]][0]:
            first[r[0]] = (key, r)
    out = []
    for _, r in first.values():
        for obj in _records(r[4], r[6]):
            out.append((r, obj))
    return out


def test_rejection_summary(spark, sf0001, reference):
    want = {}
    for r, obj in reference:
        reasons = ["unparsable"] if obj is None else _errors(_normalize(obj))
        for reason in reasons:
            want[(r[3], reason)] = want.get((r[3], reason), 0) + 1
    got = {(x["site_code"], x["reason"]): x["records"] for x in scoring.request_rejection_summary(spark, sf0001).collect()}
    assert got == want


def test_feature_drift_new_means(spark, sf0001, reference):
    valid = [_normalize(obj) for _, obj in reference if obj is not None]
    valid = [v for v in valid if not _errors(v)]
    got = {x["feature"]: x for x in scoring.feature_drift(spark, sf0001).collect()}
    for f, row in got.items():
        vals = [v[f] for v in valid if v[f] is not None]
        assert math.isclose(row["new_mean"], sum(vals) / len(vals), rel_tol=1e-12)
        assert row["drifted"] == (row["shift"] > 0.2)


def test_scored_records_are_the_valid_ones(spark, sf0001, reference):
    want = set()
    for r, obj in reference:
        if obj is not None and not _errors(_normalize(obj)):
            want.add(r[0])
    got = scoring.score_requests_batch(spark, sf0001)
    assert {x["request_id"] for x in got.select("request_id").collect()} == want
    n_valid = sum(1 for _, obj in reference if obj is not None and not _errors(_normalize(obj)))
    assert got.count() == n_valid


def test_prediction_drift_by_site_adds_up(spark, sf0001):
    by_site = scoring.prediction_drift_by_site(spark, sf0001).collect()
    by_month = {r["month"]: r for r in scoring.prediction_drift_by_month(spark, sf0001).collect()}
    for month, row in by_month.items():
        parts = [r for r in by_site if r["month"] == month]
        assert sum(r["scored"] for r in parts) == row["scored"]
        mean = sum(r["mean_probability"] * r["scored"] for r in parts) / row["scored"]
        assert math.isclose(mean, row["mean_probability"], rel_tol=1e-9)
