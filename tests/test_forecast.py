import math

import numpy as np
import pandas as pd

from fxledger.operators import forecast
from fxledger.plans import rates


def test_forecast_adds_a_learned_share_of_the_drift(spark, small_dir):
    hist = rates.rate_history(spark, small_dir).toPandas()
    out = {r.target_currency: r for r in rates.rate_forecast_next_day(spark, small_dir, window=30).collect()}
    hist = hist[hist.rate_sgd > 0].copy()
    hist["x"] = (pd.to_datetime(hist.run_date) - pd.Timestamp("1970-01-01")).dt.days.astype(float)
    for code, g in hist.groupby("target_currency"):
        g = g.sort_values("x").tail(30)
        x, rate = g.x.to_numpy(), g.rate_sgd.to_numpy()
        slope = np.polyfit(x, np.log(rate), 1)[0] if len(g) > 1 else 0.0
        choices = [rate[-1] * math.exp(k * slope) for k in forecast.DRIFT_WEIGHTS]
        assert any(math.isclose(out[code].forecast_rate_sgd, want, rel_tol=1e-9) for want in choices), code
        assert out[code].last_run_date == g.run_date.iloc[-1]


def test_forecast_follows_a_steady_drift_and_no_noise(spark):
    # made-up rates: one currency grows by 1% a day, the other goes up and down
    days = pd.date_range("2020-01-01", periods=120).strftime("%Y-%m-%d")
    rows = [(d, "UP", 1.01**i) for i, d in enumerate(days)] + [(d, "SAW", 1.0 + 0.1 * (i % 2)) for i, d in enumerate(days)]
    out = {r.target_currency: r for r in forecast.next_day(spark.createDataFrame(rows, "run_date string, target_currency string, rate_sgd double")).collect()}
    assert math.isclose(out["UP"].forecast_rate_sgd, 1.01**120, rel_tol=1e-9)
    assert math.isclose(out["SAW"].forecast_rate_sgd, 1.1, rel_tol=0.01)


def test_backtest_is_no_worse_than_naive_on_later_days(spark, small_dir):
    found = forecast.backtest(rates.rate_history(spark, small_dir), window=30).collect()
    assert found
    for r in found:
        assert r.days > 0
        assert r.model_mae <= 1.02 * r.naive_mae + 1e-12, r
