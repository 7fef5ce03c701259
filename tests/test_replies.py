import pytest
from pyspark.sql import functions as F

from fxledger.functions.replies import route


def test_error_fields_need_their_json_type(spark, scratch):
    import datetime as dt

    from fxledger.operators.replies import error_rows

    t = dt.datetime(2019, 1, 1)
    # made-up provider replies with mistyped error fields
    replies = spark.createDataFrame(
        [
            (1, "2019-01-01", t, 401, '{"error":true,"status":401,"message":"bad_key","description":"Key refused"}', None),
            (2, "2019-01-02", t, 400, '{"error":"yes","status":"400","message":5,"description":null}', None),
            (3, "2019-01-03", t, 429, '{"error":true,"status":429.0,"message":["x"],"description":{"a":1}}', None),
            (4, "2019-01-04", t, 502, "<html>", None),
            (5, "2019-01-05", t, None, None, "timeout"),
        ],
        "request_id bigint, run_date string, received_at timestamp, http_status int, body string, fetch_error string",
    )
    got = {r.request_id: (r.error, r.status, r.message, r.description, r.reason) for r in error_rows(replies, "s").collect()}
    assert got == {
        1: (True, 401, "bad_key", "Key refused", "provider_error"),
        2: (None, None, None, None, "provider_error"),
        3: (True, None, None, None, "provider_error"),
        4: (None, None, None, None, "malformed_body"),
        5: (None, None, None, None, "fetch_error"),
    }


def test_bodies_that_are_not_one_json_object_are_malformed(spark):
    good = '{"rates": {"SGD": 1.3, "EUR": 0.9}}'
    bodies = {
        good: "ok",
        good + " trailing": "malformed_body",
        good + "," + good: "malformed_body",
        "{'rates': {'SGD': 1.3}}": "malformed_body",
        '{"rates": "{\\"SGD\\": 1.3}"}': "malformed_body",
        '{"error": true, "rates": 5}': "provider_error",
    }
    from fxledger.operators.replies import route_replies

    rows = [(i, "2017-01-01", 200, body) for i, body in enumerate(bodies)]
    routed = route_replies(spark.createDataFrame(rows, "request_id long, run_date string, http_status int, body string"))
    assert [r.route for r in routed.orderBy("request_id").collect()] == list(bodies.values())


def test_text_after_the_object_makes_a_body_malformed(spark):
    good = '{"rates": {"SGD": 1.25, "USD": 1}, "notes": [{"a": 1}]}'
    bodies = [good, good + " \n", good + "] junk", good + "]", good + "} {", good + " []", "[" + good + "]", good + "] {}"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    routes = [r[0] for r in rows.orderBy("i").select(route(F.lit(200), "body")).collect()]
    assert routes == ["ok", "ok"] + ["malformed_body"] * 6
