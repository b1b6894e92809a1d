"""Input that must not be guessed at: text around a JSON object, and CSV files without a header."""

from __future__ import annotations

import json

import pytest

from creditlake.functions.messages import decode_messages

# an invented application
BODY = json.dumps({
    "LoanID": "x", "Age": 30, "Income": 5, "LoanAmount": 5, "CreditScore": 600, "MonthsEmployed": 1,
    "NumCreditLines": 1, "InterestRate": 5.5, "LoanTerm": 12, "DTIRatio": 10,
})


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (BODY, "ok"),
        (f" {BODY}\n", "ok"),
        (BODY + BODY, "not_json_object"),
        (BODY + "}", "not_json_object"),
        (BODY + "]", "not_json_object"),
        (BODY + " text", "not_json_object"),
        (f"{BODY},{BODY}", "not_json_object"),
        (f'{BODY},"x":1', "not_json_object"),
        (f"[{BODY}]", "not_json_object"),
        (BODY[:-1] + ', "Notes": "a", "Notes": "b"}', "ok"),
    ],
)
def test_one_json_object(spark, text, reason):
    events = spark.createDataFrame([(text.encode(),)], "value binary")
    row = decode_messages(events).first()
    assert (row.reason, row.loan_id) == (reason, "x" if reason == "ok" else None)


def csv(spark, *lines):
    return spark.createDataFrame(list(lines), "file_name string, line_no long, line string")
