"""Column names, table schemas and the fixed values of the loan domain."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "loan_id"
LABEL = "default_flag"

# The nine numbers every scorer uses, in serving order.
SERVING_NUMBERS = [
    "age",
    "income",
    "loan_amount",
    "credit_score",
    "months_employed",
    "num_credit_lines",
    "interest_rate",
    "loan_term",
    "dti_ratio",
]

# The five numbers the study cleans, fills with medians and band-filters.
STUDY_NUMBERS = ["age", "income", "loan_amount", "credit_score", "months_employed"]

# The six numbers the silver job mean-fills as separate *_filled columns.
SILVER_MEAN_FILLED = [
    "income",
    "months_employed",
    "num_credit_lines",
    "interest_rate",
    "loan_term",
    "dti_ratio",
]

CATEGORY_COLUMNS = [
    "education",
    "employment_type",
    "marital_status",
    "has_mortgage",
    "has_dependents",
    "loan_purpose",
    "has_cosigner",
]

INT_NUMBERS = [
    "age",
    "income",
    "loan_amount",
    "credit_score",
    "months_employed",
    "num_credit_lines",
    "loan_term",
]
DOUBLE_NUMBERS = ["interest_rate", "dti_ratio"]

LOAN_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [
        T.StructField(c, T.DoubleType() if c in DOUBLE_NUMBERS else T.IntegerType())
        for c in SERVING_NUMBERS
    ]
    + [T.StructField(c, T.StringType()) for c in CATEGORY_COLUMNS]
    + [T.StructField(LABEL, T.IntegerType())]
)
LOAN_COLUMNS = [f.name for f in LOAN_SCHEMA.fields]

# Header names of the landed loan CSV files and the loan column each one fills.
CSV_HEADER_TO_COLUMN = {
    "LoanID": "loan_id",
    "Age": "age",
    "Income": "income",
    "LoanAmount": "loan_amount",
    "CreditScore": "credit_score",
    "MonthsEmployed": "months_employed",
    "NumCreditLines": "num_credit_lines",
    "InterestRate": "interest_rate",
    "LoanTerm": "loan_term",
    "DTIRatio": "dti_ratio",
    "Education": "education",
    "EmploymentType": "employment_type",
    "MaritalStatus": "marital_status",
    "HasMortgage": "has_mortgage",
    "HasDependents": "has_dependents",
    "LoanPurpose": "loan_purpose",
    "HasCoSigner": "has_cosigner",
    "Default": "default_flag",
}
CSV_HEADER_NAMES = list(CSV_HEADER_TO_COLUMN)

# Field names of an application message and the loan column each one fills.
MESSAGE_ID_FIELD = "LoanID"
MESSAGE_NUMBER_FIELDS = {
    "Age": "age",
    "Income": "income",
    "LoanAmount": "loan_amount",
    "CreditScore": "credit_score",
    "MonthsEmployed": "months_employed",
    "NumCreditLines": "num_credit_lines",
    "InterestRate": "interest_rate",
    "LoanTerm": "loan_term",
    "DTIRatio": "dti_ratio",
}

# Declared schema of an application message body (field names are case-sensitive).
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(MESSAGE_ID_FIELD, T.StringType())]
    + [
        T.StructField(field, T.DoubleType() if column in DOUBLE_NUMBERS else T.IntegerType())
        for field, column in MESSAGE_NUMBER_FIELDS.items()
    ]
)

# Inclusive bounds of the scoring form's number inputs; dti_ratio is in percent.
FORM_BOUNDS = {
    "age": (18, 100),
    "income": (1000, 100000),
    "loan_amount": (500, 50000),
    "credit_score": (300, 850),
    "months_employed": (0, 600),
    "num_credit_lines": (1, 20),
    "interest_rate": (0, 30),
    "loan_term": (6, 360),
    "dti_ratio": (0, 100),
}

# The scoring form's choice lists.
FORM_CHOICES = {
    "education": ["High School", "Bachelor", "Master", "PhD"],
    "marital_status": ["Single", "Married", "Divorced"],
    "loan_purpose": ["Home", "Other", "Education", "Business", "Auto"],
    "has_mortgage": ["Yes", "No"],
    "has_cosigner": ["Yes", "No"],
}

# The scoring form's default application, in serving order (dti_ratio as a fraction).
FORM_DEFAULT_APPLICATION = [30.0, 50000.0, 10000.0, 650.0, 24.0, 5.0, 5.0, 60.0, 0.30]

# Messages shown for a predicted class.
OUTCOME_DEFAULT = "The borrower did not repay the loan as agreed."
OUTCOME_REPAID = "The borrower successfully repaid the loan as per the terms of the agreement."

APPLICATION_TOPIC = "loan_application"

# Records of the application topic as a Kafka source returns them.
APPLICATION_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MODEL_WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

FORM_SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.DoubleType() if c in DOUBLE_NUMBERS else T.IntegerType())
        for c in SERVING_NUMBERS
    ]
    + [T.StructField(c, T.StringType()) for c in FORM_CHOICES]
)

TABLE_SCHEMAS = {
    "loan_records": LOAN_SCHEMA,
    "loan_csv_lines": CSV_LINE_SCHEMA,
    "application_events": APPLICATION_EVENT_SCHEMA,
    "form_submissions": FORM_SUBMISSION_SCHEMA,
    "model_weights": MODEL_WEIGHT_SCHEMA,
}
