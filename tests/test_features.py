"""Feature rules on hand-made rows: four transactions and the boundaries of every rule."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerwatch import schemas
from ledgerwatch.plans import features, warehouse

D = Decimal

# Four made-up transactions, in feed order.
DEMO = [
    (1, 26, "CASH_IN", D("2500.50"), "C11", D("1000.00"), D("3500.50"), "C12", D("800.00"), D("0.00"), 0, 0),
    (2, 10, "CASH_OUT", D("120000.00"), "C21", D("120000.00"), D("0.00"), "C22", D("5.00"), D("120005.00"), 1, 0),
    (3, 48, "TRANSFER", D("2000000.00"), "C31", D("2500000.00"), D("500000.00"), "C32", D("0.00"), D("0.00"), 0, 1),
    (4, 24, "TRANSFER", D("441000.00"), "C41", D("441000.00"), D("0.00"), "C42", D("1.00"), D("441001.00"), 1, 1),
]


@pytest.fixture(scope="module")
def demo(spark):
    return spark.createDataFrame(DEMO, schemas.FEED_SCHEMA)


def test_standard_profile_demo(demo):
    rows = features.engineer_standard(demo).orderBy("line_no").collect()
    got = [(r.Transaction_ID, r.Hour, r.Day, r.Transaction_Size, r.Transaction_Risk, r.Balance_Change,
            r.Account_Drained, r.Risk_Score, r.Priority) for r in rows]
    assert got == [
        ("TXN00000001", 1, 2, "Routine", "Low", D("2500.50"), False, 0, "Low"),
        ("TXN00000002", 9, 1, "Significant", "High", D("-120000.00"), True, 60, "High"),
        ("TXN00000003", 23, 2, "Extreme", "High", D("-2000000.00"), False, 60, "High"),
        ("TXN00000004", 23, 1, "High-Value", "High", D("-441000.00"), True, 85, "Critical"),
    ]
    assert features.engineer_standard(demo).columns[:9] == schemas.STANDARD_FEATURES


def test_extended_and_preview_demo(demo):
    ext = features.engineer_extended(demo).collect()
    got = [(r.Transaction_ID, r.Transaction_Risk, r.Orig_Balance_Error, r.Balance_Inconsistency_Flag,
            r.Account_Drained, r.Risk_Score, r.Priority) for r in sorted(ext, key=lambda r: r.Transaction_ID)]
    assert got == [
        ("TXN_0", "Low", D("2500.50"), 1, 0, 15, "Low"),
        ("TXN_1", "Medium", D("0.00"), 0, 1, 45, "Medium"),
        ("TXN_2", "High", D("0.00"), 0, 0, 65, "High"),
        ("TXN_3", "High", D("0.00"), 0, 1, 90, "Critical"),
    ]
    prev = {r.Transaction_ID: (r.Hour, r.Day) for r in features.preview_features(demo).collect()}
    assert prev == {"TXN00000001": (2, 2), "TXN00000002": (10, 1), "TXN00000003": (0, 3), "TXN00000004": (0, 2)}


def _row(line, step=1, type_="PAYMENT", amount=D("1.00"), old=D("0.00"), new=D("0.00"), flagged=0, fraud=0):
    return (line, step, type_, amount, f"C{line}", old, new, "M1", D("0.00"), D("0.00"), fraud, flagged)


def test_size_band_and_clock_boundaries(spark):
    amounts = [D("-1"), None, D("0"), D("99999.99"), D("100000"), D("441000"), D("1500000")]
    rows = [_row(i + 1, amount=a) for i, a in enumerate(amounts)] + [_row(20, step=0), _row(21, step=None)]
    eng = features.engineer_standard(spark.createDataFrame(rows, schemas.FEED_SCHEMA))
    got = {r.line_no: r for r in eng.collect()}
    assert [got[i + 1].Transaction_Size for i in range(len(amounts))] == [
        "Routine", "Routine", "Routine", "Routine", "Significant", "High-Value", "Extreme"]
    assert (got[20].Hour, got[20].Day) == (23, 0)
    assert (got[21].Hour, got[21].Day) == (None, None)
    report = {r.column_name: r for r in features.validation_report(eng).collect()}
    assert report["Day"].below_min == 1 and report["Day"].null_count == 1
    assert report["Hour"].null_count == 1 and report["Risk_Score"].above_max == 0


def test_drain_rules_and_priority_cutoffs(spark):
    rows = [
        _row(1, type_="TRANSFER", old=D("0.00"), new=D("0.00")),       # nothing to drain
        _row(2, type_="PAYMENT", old=D("50.00"), new=D("0.00")),       # not outgoing
        _row(3, type_="TRANSFER", old=D("50.00"), new=D("0.00")),      # drained
        _row(4, type_="transfer", old=D("50.00"), new=D("0.00")),      # case matters
        _row(5, type_="CASH_OUT ", old=D("50.00"), new=D("0.00")),     # white space matters
        _row(6, type_="TRANSFER", old=None, new=D("0.00")),            # gap counts as false
    ]
    got = {r.line_no: r for r in features.engineer_standard(spark.createDataFrame(rows, schemas.FEED_SCHEMA)).collect()}
    assert [got[i].Account_Drained for i in range(1, 7)] == [False, False, True, False, False, False]
    assert [got[i].Transaction_Risk for i in (3, 4, 5)] == ["High", "Low", "Low"]
    scores = spark.createDataFrame([(s,) for s in (39, 40, 59, 60, 79, 80)], "Risk_Score int")
    from ledgerwatch.functions.features import priority

    assert [r[0] for r in scores.select(priority()).collect()] == ["Low", "Medium", "Medium", "High", "High",
                                                                   "Critical"]


def test_extended_score_is_clipped(spark):
    row = _row(1, type_="TRANSFER", amount=D("2000000.00"), old=D("5000000.00"), new=D("0.00"), flagged=1)
    r = features.engineer_extended(spark.createDataFrame([row], schemas.FEED_SCHEMA)).first()
    assert (r.Account_Drained, r.Balance_Inconsistency_Flag, r.Risk_Score, r.Priority) == (1, 1, 100, "Critical")


def test_balance_error_tolerance(spark):
    rows = [_row(1, old=D("10.00"), new=D("9.99")), _row(2, old=D("10.00"), new=D("9.98"))]
    got = {r.Transaction_ID: r for r in features.engineer_extended(spark.createDataFrame(rows, schemas.FEED_SCHEMA)).collect()}
    assert (got["TXN_0"].Orig_Balance_Error, got["TXN_0"].Balance_Inconsistency_Flag) == (D("0.01"), 0)
    assert (got["TXN_1"].Orig_Balance_Error, got["TXN_1"].Balance_Inconsistency_Flag) == (D("0.02"), 1)


def test_customer_flag_uses_unrounded_mean(spark):
    # Two fraud-free transactions scoring 59 and 60: the stored mean rounds to 60, but the
    # unrounded mean 59.5 is below the threshold, so the customer is not flagged.
    fact = spark.createDataFrame(
        [("T1", "C1", D("10.00"), 59, False, False), ("T2", "C1", D("20.00"), 60, False, False)],
        "transaction_id string, sender_account string, amount decimal(15,2), risk_score int, "
        "is_fraud boolean, account_drained boolean")
    r = warehouse.customer_summary(fact).first()
    assert (r.average_risk_score, r.high_risk_customer_flag, r.average_amount) == (60, False, D("15.00"))
