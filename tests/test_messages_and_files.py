"""Message decoding, message encoding round trips and landed CSV parsing on built rows."""

from __future__ import annotations

import json

import pytest

from creditlake.functions.messages import decode_messages
from creditlake.sources.tables import read_table

GOOD = {
    "LoanID": "6f1c2a9e-0000-4000-8000-000000000001",
    "Age": 30,
    "Income": 50000,
    "LoanAmount": 10000,
    "CreditScore": 650,
    "MonthsEmployed": 24,
    "NumCreditLines": 5,
    "InterestRate": 5.0,
    "LoanTerm": 60,
    "DTIRatio": 30.0,
}


def _with(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


_DROP = object()

# Message bodies below are made up for the test.
CASES = [
    (None, "null_value"),
    (b"\xff\xfe" + json.dumps(GOOD).encode(), "not_utf8"),
    (b"ping", "not_json_object"),
    (b"[]", "not_json_object"),
    (b"null", "not_json_object"),
    (b'{"LoanID": "x", "Age": 3', "not_json_object"),
    (b"{}", "missing_loan_id"),
    (_with(LoanID=123), "missing_loan_id"),
    (_with(LoanID=None), "missing_loan_id"),
    (_with(loanid="lower-case-name", LoanID=_DROP), "missing_loan_id"),
    (_with(Age=_DROP), "missing_field"),
    (_with(Income=None), "missing_field"),
    (_with(Age="30"), "wrong_type"),
    (_with(Age=30.5), "wrong_type"),
    (b'{"LoanID":"a","Age":30.0,"Income":1,"LoanAmount":1,"CreditScore":1,"MonthsEmployed":1,'
     b'"NumCreditLines":1,"InterestRate":1,"LoanTerm":1,"DTIRatio":1}', "wrong_type"),
    (_with(Income=3_000_000_000), "wrong_type"),
    (_with(InterestRate="5.0"), "wrong_type"),
    (_with(Notes="café ✓ " * 200, Channel="web"), "ok"),
    (_with(InterestRate=7, DTIRatio=1e1), "ok"),
    (_with(Age=-5, Income=999999999), "ok"),
    (json.dumps(GOOD, indent=2).encode(), "ok"),
]


def test_decode_reasons(spark):
    rows = [(i, 0, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, partition int, value binary")
    got = {r["offset"]: r for r in decode_messages(df).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i]["reason"] == reason, (i, CASES[i][0])
        assert got[i]["valid"] == (reason == "ok")
        if reason != "ok":
            assert got[i]["loan_id"] is None and got[i]["age"] is None
    ok = got[len(CASES) - 3]
    assert ok["interest_rate"] == 7.0 and ok["dti_ratio"] == 10.0
    assert got[len(CASES) - 2]["age"] == -5


HEADER = "LoanID,Age,Income,LoanAmount,CreditScore,MonthsEmployed,NumCreditLines,InterestRate,LoanTerm,DTIRatio,Education,EmploymentType,MaritalStatus,HasMortgage,HasDependents,LoanPurpose,HasCoSigner,Default"
SHUFFLED = "MonthsEmployed,LoanID,LoanAmount,HasCoSigner,Income,EmploymentType,HasDependents,LoanPurpose,Default,LoanTerm,NumCreditLines,CreditScore,Education,DTIRatio,InterestRate,HasMortgage,Age,MaritalStatus"


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((name, i + 1, line))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_a_message_is_not_searched_for_each_field(spark, sf0001):
    decoded = decode_messages(read_table(spark, sf0001, "application_events"))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("variant_get(") == 3
