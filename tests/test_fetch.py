import json

from fxledger.plans import fetch
from fxledger.sources.provider import HttpTransport, fetch_and_store


class ScriptedProvider:
    """Made-up provider for the test: a day ending in 3 fails twice with 429 and
    then succeeds; a day ending in 9 always times out; others succeed at once."""

    def __call__(self, url, attempt=1):
        day = url.rsplit("/", 1)[-1][:10]
        good = json.dumps({"base": "USD", "rates": {"USD": 1, "SGD": 1.25, "EUR": 0.5}})
        if day.endswith("9"):
            return None, None, "timeout"
        if day.endswith("3") and attempt < 3:
            return 429, json.dumps({"error": True, "status": 429, "message": "quota", "description": "x"}), None
        return 200, good, None


def test_fetch_stores_one_reply_per_day(spark, scratch):
    days = spark.createDataFrame([("2017-06-0%d" % i,) for i in range(1, 6)], "run_date string")
    out = fetch_and_store(days, ScriptedProvider(), f"{scratch}/raw", parallelism=3)
    rows = {r.run_date: r for r in out.collect()}
    assert set(rows) == {"2017-06-0%d" % i for i in range(1, 6)}
    assert rows["2017-06-03"].http_status == 429
    assert all("app_id" not in r.url for r in rows.values())


def test_retry_until_success_or_limit(spark, scratch):
    days = spark.createDataFrame([("2017-06-03",), ("2017-06-09",), ("2017-06-04",)], "run_date string")
    out = {r.run_date: r for r in fetch.retry_days(spark, days, ScriptedProvider(), f"{scratch}/retry", max_attempts=4).collect()}
    assert out["2017-06-04"].attempts == 1 and out["2017-06-04"].succeeded
    assert out["2017-06-03"].attempts == 3 and out["2017-06-03"].succeeded
    assert out["2017-06-09"].attempts == 4 and not out["2017-06-09"].succeeded
    assert out["2017-06-09"].route == "fetch_error"


def test_http_transport_keeps_key_out_of_errors():
    # made-up key for the test; the address cannot be reached
    t = HttpTransport(key="made-up-key-123", timeout=0.5, retries=0)
    status, body, error = t("http://127.0.0.1:9/api/historical/2017-06-29.json?base=USD")
    assert status is None and body is None
    assert "made-up-key-123" not in error


def test_key_is_removed_as_given_and_as_an_address_spells_it():
    t = HttpTransport(key="made/up+key", retries=0)
    status, body, error = t("http://127.0.0.1:9/a b")  # the blank makes the address invalid
    assert status is None and "***" in error
    assert "made/up+key" not in error and "made%2Fup%2Bkey" not in error
