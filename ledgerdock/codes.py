"""Code lists, identifier formats and expected value distributions for Australian retail-bank data."""

from decimal import Decimal

# Allowed values for each categorical column.
CODE_LISTS = {
    "transaction_type": ("DEBIT", "CREDIT"),
    "merchant_state": ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT"),
    "channel": ("EFTPOS", "ATM", "ONLINE", "BPAY"),
    "status": ("SETTLED", "PENDING", "DECLINED"),
    "account_type": ("SAVINGS", "TRANSACTION", "OFFSET"),
}

# Expected fraction of rows for each status and account type.
EXPECTED_SHARES = {
    "status": {"SETTLED": 0.97, "PENDING": 0.02, "DECLINED": 0.01},
    "account_type": {"SAVINGS": 0.4, "TRANSACTION": 0.5, "OFFSET": 0.1},
}

# Regex patterns that identifiers must match in full.
ID_FORMATS = {
    "transaction_id": "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    "account_id": "ACC[0-9]{7}",
    "customer_id": "CUS[0-9]{8}",
    "bsb": "[0-9]{3}-[0-9]{3}",
    "account_number": "[0-9]{10}",
}

# The only credit category, the minimum plausible amount, and the merchant/channel separator in descriptions.
CREDIT_CATEGORY = "Salary"
MIN_AMOUNT = Decimal("0.50")
DESCRIPTION_SEPARATOR = " - "

# Run statuses in the audit log.
SUCCESS = "SUCCESS"
SUCCESS_WITH_WARNINGS = "SUCCESS_WITH_WARNINGS"
FAILED = "FAILED"
