"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fxledger.config import STATEMENT_COLUMNS


def _strings(names) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Landed bank statement lines: every column is text, as exported.
BANK_TXN = _strings(STATEMENT_COLUMNS)

# Raw statement CSV files, one row per text line.
STATEMENT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# Rate requests made to the provider.
FETCH_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("run_ts", StringType()),
        StructField("source", StringType()),
        StructField("submitted_at", TimestampType()),
    ]
)

# Raw provider replies, one per executed request.
FX_RESPONSES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("run_date", StringType()),
        StructField("received_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetch_error", StringType()),
    ]
)

# One stored rate per day and currency.
RATES = StructType(
    [
        StructField("run_date", StringType()),
        StructField("target_currency", StringType()),
        StructField("rates_base_sgd", DoubleType()),
        StructField("rates_base_usd", DoubleType()),
        StructField("updated_at", StringType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
    ]
)

# One error row per unusable reply; ``reason`` is the reply's route.
RATE_ERRORS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("run_date", StringType()),
        StructField("error", BooleanType()),
        StructField("status", LongType()),
        StructField("message", StringType()),
        StructField("description", StringType()),
        StructField("updated_at", StringType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("reason", StringType()),
    ]
)

# Lines of account ledgers, each with the balance printed after it.
LEDGER_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("account_no", StringType()),
        StructField("currency", StringType()),
        StructField("posted_on", DateType()),
        StructField("withdrawal_amt", StringType()),
        StructField("deposit_amt", StringType()),
        StructField("balance_amt", StringType()),
    ]
)

TABLES = {
    "bank_txn": BANK_TXN,
    "ledger_lines": LEDGER_LINES,
    "statement_lines": STATEMENT_LINES,
    "fetch_requests": FETCH_REQUESTS,
    "fx_responses": FX_RESPONSES,
    "stored_rates": RATES,
}

# Converted statement lines: statement columns with value_date moved last, then
# both legs' rates and converted amounts (32-bit in the compat arithmetic).
CONVERTED = StructType(
    [StructField(n, StringType()) for n in STATEMENT_COLUMNS if n != "value_date"]
    + [
        StructField("value_date", StringType()),
        StructField("withdrawal_sgd", DoubleType()),
        StructField("deposit_sgd", DoubleType()),
        StructField("deposit_sgd_amt", FloatType()),
        StructField("withdrawal_sgd_amt", FloatType()),
    ]
)
