"""Loan schemas and validation rules shared by the batch and streaming jobs."""

from driftloom.operators.gate import QualityGate
from driftloom.operators.validation import Constraint

TRAINING_FEED = "training"
NUMERIC_FEATURES = ("age", "income", "credit_score", "loan_amount")

# Loan record schema. The field order matches the column order of headerless files.
RECORD_FIELDS = {
    "user_id": "bigint",
    "age": "double",
    "income": "double",
    "credit_score": "bigint",
    "loan_amount": "double",
    "approved": "bigint",
    "category": "string",
}
REQUIRED_FIELDS = {
    name: dtype for name, dtype in RECORD_FIELDS.items() if name != "loan_amount"
}

RECORD_CONSTRAINTS = {
    "age": Constraint(required=True, minimum=0, maximum=120),
    "income": Constraint(minimum=0, maximum=1_000_000),
    "credit_score": Constraint(required=True, minimum=300, maximum=850),
    "approved": Constraint(required=True, one_of=(0, 1)),
    "category": Constraint(one_of=("A", "B", "C", "UNKNOWN")),
}

# An application needs a loan ID for traceability and a valid label for training.
APPLICATION_GATE = QualityGate(
    {
        "missing_loan_id": "loan_id IS NULL",
        "invalid_label": "approved IS NULL OR approved NOT IN (0, 1)",
    }
)
