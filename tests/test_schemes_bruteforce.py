"""Schemes and payload checks agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shardflow.plans import record_jobs
from tests import bruteforce as bf


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1e-9
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return a is not None and b is not None and Decimal(a) == Decimal(b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_telemetry_scheme(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = {k[1:]: bf.telemetry(r["data"]) for k, r in bf.distinct_records(tables, "telemetry-ingest").items()}
    got = {(r["shard_id"], r["sequence_number"]): r.asDict() for r in record_jobs.scheme_json_telemetry(spark, tables).collect()}
    assert set(got) == set(expected)
    bad = [(k, f, got[k][f], v) for k, e in expected.items() for f, v in e.items() if not _close(got[k][f], v)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_billing_scheme(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = {k[1:]: bf.billing(r["data"]) for k, r in bf.distinct_records(tables, "billing-audit").items()}
    got = {(r["shard_id"], r["sequence_number"]): r.asDict() for r in record_jobs.scheme_csv_billing(spark, tables).collect()}
    assert set(got) == set(expected)
    bad = [(k, f, got[k][f], v) for k, e in expected.items() for f, v in e.items() if not _close(got[k][f], v)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_quarantine(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = {}
    for k, r in bf.distinct_records(tables).items():
        reason = bf.payload_problem(r["stream_name"], r["data"])
        if reason:
            expected[k] = (reason, len(r["data"]))
    got = {
        (r["stream_name"], r["shard_id"], r["sequence_number"]): (r["reason"], r["size"])
        for r in record_jobs.payload_quarantine(spark, tables).collect()
    }
    assert got == expected
