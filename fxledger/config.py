"""Defaults shared by the jobs."""

# Currency every provider reply is quoted against (units of a currency per one USD).
BASE_CURRENCY = "USD"
# Reporting currency the rates are rebased to.
PIVOT_CURRENCY = "SGD"

# Columns of a landed bank statement, in the order the bank's CSV export uses.
STATEMENT_COLUMNS = (
    "txn_id",
    "account_no",
    "txn_date",
    "transaction_details",
    "chq_no",
    "value_date",
    "withdrawal_amt",
    "withdrawal_currency",
    "deposit_amt",
    "deposit_currency",
    "balance_amt",
)

# Columns of a stored rate row, in stored order.
RATE_COLUMNS = (
    "run_date",
    "target_currency",
    "rates_base_sgd",
    "rates_base_usd",
    "updated_at",
    "year",
    "month",
)

# Statement legs: (leg name, amount column, currency column).
LEGS = (
    ("withdrawal", "withdrawal_amt", "withdrawal_currency"),
    ("deposit", "deposit_amt", "deposit_currency"),
)

# Default statement date pattern: two-digit day, English month abbreviation, two-digit year.
STATEMENT_DATE_PATTERN = "dd-MMM-yy"

# Largest lookup table (bytes, written as JSON text) that a join ships to every
# executor.  Rate tables grow with days x currencies, not with transactions.
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Provider request address; {day} is replaced by the yyyy-MM-dd day.  The access
# key is never part of it: the transport adds it at request time.
DEFAULT_URL_TEMPLATE = "https://rates.example.invalid/api/historical/{day}.json?base=USD"
