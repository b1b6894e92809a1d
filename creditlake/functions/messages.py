"""Application messages: strict JSON decoding with a reason per message, and encoding.

A message is one UTF-8 JSON object with a string ``LoanID`` and nine JSON
numbers; the seven integer fields must be integer literals within 32-bit range.
Decoding goes through Spark's VARIANT type, which keeps the JSON type of every
field, so a number sent as a string or ``1.5`` in an integer field is told
apart from a valid value without any Python on the executors. The same columns
work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.schema import MESSAGE_ID_FIELD, MESSAGE_NUMBER_FIELDS, MESSAGE_SCHEMA

INT_FIELDS = [
    "Age",
    "Income",
    "LoanAmount",
    "CreditScore",
    "MonthsEmployed",
    "NumCreditLines",
    "LoanTerm",
]
DOUBLE_FIELDS = ["InterestRate", "DTIRatio"]

# Decoding outcomes, in the order they are tested.
REASONS = [
    "null_value",
    "not_utf8",
    "not_json_object",
    "missing_loan_id",
    "missing_field",
    "wrong_type",
    "ok",
]

# The parser stops after the first value of a text. What follows it breaks the text
# inside brackets or inside braces, so a text that parses in both is one value.
ONE_VALUE = """CASE WHEN _utf8 AND try_parse_json(concat('[', _text, ']')) IS NOT NULL
THEN variant_get(try_parse_json(concat('{"v":', _text, '}')), '$.v', 'variant') END"""


#: Every field with the type it has in JSON.
SENT_SCHEMA = ", ".join(f"{field}: variant" for field in [MESSAGE_ID_FIELD, *MESSAGE_NUMBER_FIELDS])


def _json_type(field: str) -> Column:
    return F.expr(f"schema_of_variant(_sent.{field})")


def decode_messages(events: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason``, ``valid``, ``loan_id`` and the nine numbers under loan column names.

    Decoded columns are null unless the message is valid; numbers are kept as
    sent (DTIRatio stays in percent). Out-of-bound values are valid here.

    The message is parsed once per row; its reason and its body, read through
    the declared message schema, are produced together by one generator, so
    the optimizer cannot copy the parse and the type checks into every column
    or filter that uses them. An extra field may be repeated, which the session's
    setting for VARIANT has to allow.
    """
    events.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value_col).cast("string")
    parsed = events.withColumns(
        {
            "_text": text,
            "_utf8": F.expr("is_valid_utf8(_text)"),
        }
    ).withColumn("_v", F.expr(ONE_VALUE))
    # Two walks over the object read all fields, once as sent and once as declared.
    read = parsed.withColumns(
        {
            "_sent": F.expr(f"try_variant_get(_v, '$', 'struct<{SENT_SCHEMA}>')"),
            "_body": F.expr(f"try_variant_get(_v, '$', '{MESSAGE_SCHEMA.simpleString()}')"),
        }
    )
    # A text that parses as JSON and starts with '{' is an object.
    typed = read.withColumns(
        {
            "_object": F.coalesce(
                F.col("_v").isNotNull() & F.col("_text").rlike(r"^[ \t\r\n]*\{"), F.lit(False)
            ),
            "_t_id": _json_type(MESSAGE_ID_FIELD),
            **{f"_t_{f}": _json_type(f) for f in MESSAGE_NUMBER_FIELDS},
        }
    )

    missing_field = F.lit(False)
    wrong_type = F.lit(False)
    for field in MESSAGE_NUMBER_FIELDS:
        t = F.col(f"_t_{field}")
        missing_field = missing_field | t.isNull() | (t == F.lit("VOID"))
        if field in INT_FIELDS:
            fits = F.col(f"_body.{field}").isNotNull()
            ok = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") & fits
        else:
            ok = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith(
                "DECIMAL"
            )
        wrong_type = wrong_type | ~ok

    reason = (
        F.when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~F.col("_object"), F.lit("not_json_object"))
        .when(F.coalesce(F.col("_t_id") != F.lit("STRING"), F.lit(True)), F.lit("missing_loan_id"))
        .when(missing_field, F.lit("missing_field"))
        .when(wrong_type, F.lit("wrong_type"))
        .otherwise(F.lit("ok"))
    )
    keep = [c for c in events.columns]
    once = typed.select(
        *keep, F.inline(F.array(F.struct(reason.alias("reason"), F.col("_body"))))
    )
    ok = F.col("reason") == F.lit("ok")
    decoded = [F.when(ok, F.col(f"_body.{MESSAGE_ID_FIELD}")).alias("loan_id")] + [
        F.when(ok, F.col(f"_body.{field}")).alias(column)
        for field, column in MESSAGE_NUMBER_FIELDS.items()
    ]
    return once.select(*keep, "reason", ok.alias("valid"), *decoded)


def encode_application(
    loan_id: str = "loan_id",
    dti_percent: Column | None = None,
) -> Column:
    """UTF-8 JSON bytes of one application: LoanID and the nine numbers.

    Null and NaN values leave their field out; ``dti_percent`` gives DTIRatio
    in percent, as messages carry it.
    """
    fields = [F.col(loan_id).alias(MESSAGE_ID_FIELD)]
    for field, column in MESSAGE_NUMBER_FIELDS.items():
        value = F.col(column)
        if field == "DTIRatio" and dti_percent is not None:
            value = dti_percent
        if field in DOUBLE_FIELDS:
            value = F.when(~F.isnan(value.cast("double")), value.cast("double"))
        fields.append(value.alias(field))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).cast("binary")
