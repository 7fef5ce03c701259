"""Fetching daily rates from the rate provider on the executors.

The days to fetch are a DataFrame; ``repartition(parallelism)`` bounds how many
requests run at once (one request at a time per task), and ``mapInPandas``
calls the transport for each day's address.  Replies are written once and
read back, so later steps never call the provider again; a retried task may
repeat a request, which is harmless for a read-only endpoint.

A transport is any picklable callable ``(url, attempt) -> (http_status, body,
fetch_error)``.  :class:`HttpTransport` adds the access key to the address at
request time, so the key never appears in a column, a log line or an error
text.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from fxledger.config import DEFAULT_URL_TEMPLATE
from fxledger.operators.requests import request_urls

REPLY_SCHEMA = (
    "run_date string, url string, attempt int, received_at timestamp, "
    "http_status int, body string, fetch_error string"
)

Transport = Callable[[str, int], tuple]


class HttpTransport:
    """HTTP GET with a timeout and bounded retries on transport errors and 5xx/429."""

    def __init__(self, key: str | None = None, key_param: str = "app_id", timeout: float = 10.0, retries: int = 2, backoff: float = 1.0):
        self._key = key
        self.key_param = key_param
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def _with_key(self, url: str) -> str:
        if not self._key:
            return url
        sep = "&" if "?" in url else "?"
        return f"{url}{sep}{urllib.parse.urlencode({self.key_param: self._key})}"

    def _redact(self, text: str) -> str:
        """``text`` without the key, neither as an address spells it nor as given."""
        if not self._key:
            return text
        return text.replace(urllib.parse.quote_plus(self._key), "***").replace(self._key, "***")

    def __call__(self, url: str, attempt: int = 1) -> tuple:
        result = (None, None, "no request made")
        for i in range(self.retries + 1):
            try:
                with urllib.request.urlopen(self._with_key(url), timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace")
                if e.code != 429 and e.code < 500:
                    return e.code, body, None
                result = (e.code, body, None)
            except Exception as e:
                result = (None, None, self._redact(f"{type(e).__name__}: {e}"))
            if i < self.retries:
                time.sleep(self.backoff * (2**i))
        return result


def _fetcher(transport: Transport, attempt: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for day, url in zip(batch["run_date"], batch["url"]):
                status, body, error = transport(url, attempt)
                rows.append((day, url, attempt, pd.Timestamp.now(tz="UTC"), status, body, error))
            out = pd.DataFrame(rows, columns=["run_date", "url", "attempt", "received_at", "http_status", "body", "fetch_error"])
            out["http_status"] = out["http_status"].astype("Int32")
            out["attempt"] = out["attempt"].astype("int32")
            yield out

    return fetch


def fetch_replies(
    days: DataFrame,
    transport: Transport,
    template: str = DEFAULT_URL_TEMPLATE,
    parallelism: int = 8,
    attempt: int = 1,
) -> DataFrame:
    """One reply row per day of ``days`` (``run_date``), fetched on the executors
    with at most ``parallelism`` requests in flight."""
    urls = request_urls(days, template).repartition(parallelism)
    return urls.mapInPandas(_fetcher(transport, attempt), REPLY_SCHEMA)


def fetch_and_store(
    days: DataFrame,
    transport: Transport,
    output: str,
    template: str = DEFAULT_URL_TEMPLATE,
    parallelism: int = 8,
    attempt: int = 1,
) -> DataFrame:
    """Fetch and write the raw replies once to ``output``; returns them read back."""
    fetch_replies(days, transport, template, parallelism, attempt).write.mode("errorifexists").parquet(output)
    spark = days.sparkSession
    return spark.read.schema(REPLY_SCHEMA).parquet(output)
