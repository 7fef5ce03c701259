"""Statement cleaning, validation and duplicate handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.config import STATEMENT_DATE_PATTERN
from fxledger.functions.amounts import is_plain_decimal
from fxledger.functions.dates import statement_day
from fxledger.functions.text import blank_to_null, is_blank


def clean_statement(
    statement: DataFrame,
    blank_currencies: tuple[str, ...] = ("withdrawal_currency",),
    date_pattern: str = STATEMENT_DATE_PATTERN,
) -> DataFrame:
    """Parse ``value_date`` to an ISO day (NULL when unreadable) and move it last;
    turn blank currencies in ``blank_currencies`` into NULL, keeping other values
    untrimmed.  Every other column passes unchanged."""
    others = [c for c in statement.columns if c != "value_date"]
    cols = [blank_to_null(F.col(c)).alias(c) if c in blank_currencies else F.col(c) for c in others]
    return statement.select(*cols, statement_day(F.col("value_date"), date_pattern).alias("value_date"))


def split_by_currency(clean: DataFrame, currency: str = "withdrawal_currency") -> tuple[DataFrame, DataFrame]:
    """(rows without ``currency``, rows with it); together they hold every row once."""
    return clean.where(F.col(currency).isNull()), clean.where(F.col(currency).isNotNull())


# Validation rules, in reporting order.
RULES = ("bad_value_date", "bad_withdrawal_amt", "bad_deposit_amt", "blank_currency_with_amount")


def rule_checks(statement: DataFrame) -> dict:
    """Column expressions that are true when a row fails each rule."""
    def bad_amount(c):
        return F.col(c).isNotNull() & ~is_plain_decimal(c)

    def blank_leg(amt, ccy):
        return F.col(amt).isNotNull() & is_blank(ccy)

    return {
        "bad_value_date": statement_day(F.col("value_date")).isNull(),
        "bad_withdrawal_amt": bad_amount("withdrawal_amt"),
        "bad_deposit_amt": bad_amount("deposit_amt"),
        "blank_currency_with_amount": blank_leg("withdrawal_amt", "withdrawal_currency")
        | blank_leg("deposit_amt", "deposit_currency"),
    }


def with_reasons(statement: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the failed rules, in rule order (empty when clean)."""
    checks = rule_checks(statement)
    flags = F.array(*[F.when(checks[r], F.lit(r)) for r in RULES])
    return statement.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def row_copies(statement: DataFrame) -> DataFrame:
    """Distinct rows (all columns, NULL equal to NULL) with ``copies``, their count.
    Aggregated map-side first, so a row repeated many times travels once per task."""
    return statement.groupBy(*statement.columns).agg(F.count(F.lit(1)).alias("copies"))
