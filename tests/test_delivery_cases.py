"""Receipt sequences on one shard, retry limit 3: statuses, checkpoints, backlog.

Each case lists receipts in receipt order: E emit, R retry, A ack, F fail,
followed by the sequence number.  A case starting with '+' continues the
receipts of the case before it.
"""

from __future__ import annotations

import pytest

from shardflow.operators import delivery as dv

CASES = [
    # (receipts, expected checkpoint or None, expected retry-due records)
    ("E1 E2 E3 E4", None, []),
    ("+ F1", None, ["1"]),
    ("+ A1", "1", []),
    ("+ A3", "1", []),
    ("+ F2 R2 F2 R2 F2 R2", "1", []),
    ("+ F2", "3", []),
    ("+ A4", "4", []),
    ("E1 F1", None, ["1"]),
    ("+ R1", None, []),
    ("+ F1 R1 F1 R1 F1", "1", []),
    ("+ R1", "1", []),
    ("E1 E2 E3 A2 A1", "2", []),
    ("E1 E2 A1", "1", []),
    ("E1 A1", "1", []),
    ("E1 E2 E3 A3 A2", None, []),
    ("E1 E2 E3 A2", None, []),
    ("E1 E2 A2", None, []),
    ("E1 E2 E3 E4 A2 A4 A3", None, []),
    ("E1 E2 E3 E4 A2 A3", None, []),
    ("E1 E2 E3 A2 A3", None, []),
    ("A01 E01 A02", None, []),
    ("E01 E02 E03 A02 A01", "02", []),
    ("E01 E02 E03 E04 A01", "01", []),
    ("+ A03 A04", "01", []),
    ("+ A02", "04", []),
    ("F01 R01 F02", None, []),
    ("E101 E125 E132 A125", None, []),
    ("+ A101", "125", []),
    ("+ A132", "132", []),
]

KINDS = {"E": "emit", "R": "retry", "A": "ack", "F": "fail"}


def _expanded():
    out, current = [], []
    for i, (text, ck, due) in enumerate(CASES, start=1):
        tokens = text.split()
        if tokens[0] == "+":
            tokens = current + tokens[1:]
        current = tokens
        out.append((i, list(tokens), ck, due))
    return out


def receipts_frame(spark, tokens, app="app", shard="shardId-0"):
    rows = [
        (app, "s", shard, tok[1:], KINDS[tok[0]], n, 0, None)
        for n, tok in enumerate(tokens, start=1)
    ]
    from shardflow.sources.tables import SCHEMAS

    return spark.createDataFrame(rows, SCHEMAS["delivery_receipts"])


@pytest.mark.parametrize("case", _expanded(), ids=lambda c: f"case{c[0]}")
def test_case(spark, case):
    _, tokens, expected_ck, expected_due = case
    status = dv.delivery_status(receipts_frame(spark, tokens), 3)
    ck = dv.safe_checkpoint(status).collect()
    got = ck[0]["checkpoint"] if ck else None
    assert got == expected_ck
    due = sorted(r["sequence_number"] for r in status.filter("status = 'retry_due'").collect())
    assert due == sorted(expected_due)


def test_retry_limit_zero_skips_on_first_fail(spark):
    status = dv.delivery_status(receipts_frame(spark, "E1 E2 F1 A2".split()), 0)
    got = {r["sequence_number"]: (r["status"], r["retries"]) for r in status.collect()}
    assert got == {"1": ("skipped", 0), "2": ("acked", 0)}
    assert dv.safe_checkpoint(status).collect()[0]["checkpoint"] == "2"


def test_repeated_fail_gives_one_backlog_row(spark):
    receipts = receipts_frame(spark, "E1 F1 F1".split())
    status = dv.delivery_status(receipts, 3)
    backlog = dv.retry_backlog(status, receipts, spark.createDataFrame([], "stream_name string, shard_id string, sequence_number string, partition_key string, data binary"))
    rows = backlog.collect()
    assert len(rows) == 1 and rows[0]["fail_no"] == 3 and rows[0]["position"] == 1
    assert rows[0]["partition_key"] is None


def test_ack_after_skip_changes_nothing(spark):
    tokens = "E1 F1 R1 F1 R1 F1 R1 F1 A1".split()
    row = dv.delivery_status(receipts_frame(spark, tokens), 3).collect()[0]
    assert (row["status"], row["retries"], row["resolved_no"]) == ("skipped", 3, 8)


def test_descending_emit_is_an_order_violation(spark):
    receipts = receipts_frame(spark, "E5 E3 E7 E3 E6".split())
    rows = dv.order_violations(receipts).collect()
    got = sorted((r["sequence_number"], r["previous_max"]) for r in rows)
    assert got == [("3", "5"), ("6", "7")]


def test_empty_input(spark):
    receipts = receipts_frame(spark, [])
    status = dv.delivery_status(receipts, 3)
    assert status.count() == 0
    assert dv.safe_checkpoint(status).count() == 0


def test_previous_checkpoint_stands_without_resolved_records(spark):
    status = dv.delivery_status(receipts_frame(spark, "E5 E6 A6".split()), 3)
    prev = spark.createDataFrame([("app", "s", "shardId-0", "4")], "app_name string, stream_name string, shard_id string, checkpoint string")
    row = dv.safe_checkpoint(status, prev).collect()[0]
    assert (row["checkpoint"], row["gap"], row["resolved"], row["unresolved"]) == ("4", "5", 1, 1)


def test_duplicates_and_late_receipts_are_ignored(spark):
    # the same ack logged twice, and an ack that precedes the emit
    tokens = "A1 E1 E2 A2 A2".split()
    receipts = receipts_frame(spark, tokens)
    receipts = receipts.unionByName(receipts.filter("receipt_no = 4"))
    status = {r["sequence_number"]: r["status"] for r in dv.delivery_status(receipts, 3).collect()}
    assert status == {"1": "in_flight", "2": "acked"}
    ignored = dv.ignored_receipts(dv.receipt_trace(receipts, 3)).collect()
    got = sorted((r["receipt_no"], r["reason"], r["copies"]) for r in ignored)
    assert got == [(1, "before_emit", 1), (5, "after_resolution", 1)]
