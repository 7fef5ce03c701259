"""From raw provider replies to routes, rate rows, error rows and current rates.

Every step is a projection or a map-side-combined aggregation over the reply
table; the JSON body is decoded once per reply by built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.config import PIVOT_CURRENCY
from fxledger.functions.dates import month_part, year_part
from fxledger.functions.replies import body_keys, decode_body, entries_of, error_fields, pivot_value, route_from_parts


def decode_replies(responses: DataFrame, pivot: str = PIVOT_CURRENCY) -> DataFrame:
    """Add ``decoded`` (typed top-level fields), ``rate_entries`` (one entry per
    distinct code, last value kept; NULL when ``rates`` is unusable) and ``route``."""
    # Each stage is its own projection, so the JSON is parsed once per reply and
    # the later expressions read the parsed columns.
    decoded = (
        responses.select("*", decode_body("body").alias("decoded"))
        .select("*", body_keys("body", "decoded").alias("body_keys"), entries_of("decoded.rates").alias("rate_entries"))
    )
    routed = decoded.select(
        "*", route_from_parts("http_status", "body_keys", "rate_entries", pivot).alias("route")
    ).drop("body_keys")
    # Fence: the optimizer would push a later filter on ``route`` below these
    # projections and inline the whole decoding into the filter condition,
    # parsing each body several times.  Filters cannot move below a generator
    # that produces the columns they test, so the decoded row is re-emitted
    # through a one-element ``inline``.
    return routed.select(F.inline(F.array(F.struct(*[F.col(c) for c in routed.columns]))))


def route_replies(responses: DataFrame, pivot: str = PIVOT_CURRENCY) -> DataFrame:
    """``request_id, run_date, route`` for every reply."""
    return decode_replies(responses, pivot).select("request_id", "run_date", "route")


def explode_reply_rates(responses: DataFrame) -> DataFrame:
    """One row per reply and distinct code for replies whose ``rates`` object holds
    only numbers or nulls: ``request_id, run_date, target_currency, rate_usd``."""
    decoded = decode_replies(responses)
    return decoded.where(F.col("rate_entries").isNotNull()).select(
        "request_id",
        "run_date",
        F.inline("rate_entries"),
    ).select("request_id", "run_date", F.col("key").alias("target_currency"), F.col("value").alias("rate_usd"))


def rate_rows(
    replies: DataFrame,
    stamp,
    pivot: str = PIVOT_CURRENCY,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Stored rate rows of decoded ok replies: one row per code, the USD value
    rebased to the pivot (``value / pivot value``, unrounded).  ``stamp`` is the
    ``updated_at`` text (a literal string or a Column).  ``keep`` names reply
    columns to carry in front of the rate columns."""
    stamp_col = F.lit(stamp) if isinstance(stamp, str) else stamp
    with_pivot = replies.select(*keep, "run_date", "rate_entries", pivot_value("rate_entries", pivot).alias("_pivot"), stamp_col.alias("updated_at"))
    exploded = with_pivot.select(*keep, "run_date", "_pivot", "updated_at", F.inline("rate_entries"))
    return exploded.select(
        *keep,
        "run_date",
        F.col("key").alias("target_currency"),
        F.try_divide(F.col("value"), F.col("_pivot")).alias("rates_base_sgd"),
        F.col("value").alias("rates_base_usd"),
        "updated_at",
        year_part("run_date").alias("year"),
        month_part("run_date").alias("month"),
    )


def ok_replies(responses: DataFrame, pivot: str = PIVOT_CURRENCY) -> DataFrame:
    """Decoded replies whose route is ``ok``."""
    return decode_replies(responses, pivot).where(F.col("route") == F.lit("ok"))


def latest_per_day(decoded: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per ``run_date``, ``columns`` of the row with the latest ``received_at``, ties
    broken by the larger ``request_id``.  A partial (map-side) aggregation: no row
    is shuffled whole, only one candidate per day and task."""
    order = F.struct("received_at", "request_id")
    best = F.max_by(F.struct(*columns), order).alias("_best")
    return decoded.groupBy("run_date").agg(best).select("run_date", "_best.*")


def current_replies(responses: DataFrame, pivot: str = PIVOT_CURRENCY) -> DataFrame:
    """Per run_date, the ok reply with the latest ``received_at``, then the larger
    ``request_id``: ``run_date, request_id, received_at, rate_entries``."""
    return latest_per_day(ok_replies(responses, pivot), ("request_id", "received_at", "rate_entries"))


def current_rates(responses: DataFrame, pivot: str = PIVOT_CURRENCY, stamp=None) -> DataFrame:
    """Rate rows of each day's current reply, in stored column order (``updated_at``
    is ``stamp``, or NULL when not given)."""
    stamp_col = F.lit(stamp).cast("string") if stamp is None or isinstance(stamp, str) else stamp
    return rate_rows(current_replies(responses, pivot), stamp_col, pivot)


def error_rows(responses: DataFrame, stamp, pivot: str = PIVOT_CURRENCY) -> DataFrame:
    """One error row per reply whose route is not ``ok``, with the body's error
    fields (NULL when absent or of another type) and the route as ``reason``."""
    return decoded_error_rows(decode_replies(responses, pivot), stamp)


def decoded_error_rows(decoded: DataFrame, stamp) -> DataFrame:
    """:func:`error_rows` of replies that are decoded already."""
    stamp_col = F.lit(stamp) if isinstance(stamp, str) else stamp
    return decoded.where(F.col("route") != F.lit("ok")).select(
        "request_id",
        "run_date",
        *error_fields("body", "decoded"),
        stamp_col.alias("updated_at"),
        year_part("run_date").alias("year"),
        month_part("run_date").alias("month"),
        F.col("route").alias("reason"),
    )
