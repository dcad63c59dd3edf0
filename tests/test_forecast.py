"""The trend forecast against a plain least-squares fit per name."""

import numpy as np

from distrilytics.plans import distributors, forecast


def index(label):
    return int(label[:4]) * 12 + int(label[5:7])


def fit_predict(history, end, months=12):
    xs = np.arange(end - months + 1, end + 1, dtype=float)
    ys = np.array([history.get(int(x), 0.0) for x in xs])
    slope, intercept = np.polyfit(xs, ys, 1)
    return intercept + slope * (end + 1)


def test_forecast_matches_least_squares(spark, sf01):
    monthly = distributors.distributor_monthly_revenue(spark, sf01).collect()
    hist = {}
    for r in monthly:
        if r.year_month is not None:
            hist.setdefault(r.distributor_name, {})[index(r.year_month)] = float(r.revenue or 0)
    out = forecast.monthly_revenue_forecast(spark, sf01).collect()
    assert {r.distributor_name for r in out} == set(hist)
    for r in out:
        h = hist[r.distributor_name]
        end = max(h)
        assert index(r.forecast_month) == end + 1
        assert abs(r.forecast_revenue - fit_predict(h, end)) <= 1e-6 * max(1.0, abs(r.forecast_revenue))
        assert abs(r.backtest_forecast - fit_predict(h, end - 1)) <= 1e-6 * max(1.0, abs(r.backtest_forecast))
        assert abs(r.backtest_actual - h.get(end, 0.0)) < 1e-6
