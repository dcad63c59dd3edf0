"""The amount model against a plain per-group computation."""

import math
import statistics

from distrilytics.operators.enrich import attach_distributor
from distrilytics.plans import anomalies
from distrilytics.plans.reports import _inputs
from tests.compare import normalise


def slog(x):
    return math.copysign(math.log1p(abs(x)), x) if x else 0.0


def test_flags_match_brute_force(spark, sf01):
    sales, lookup = _inputs(spark, sf01)
    rows = attach_distributor(sales, lookup).collect()
    groups = {}
    for r in rows:
        if r.amount is not None:
            groups.setdefault((r.distributor_name, r.seller_name), []).append(slog(float(r.amount)))
    model = {}
    for k, xs in groups.items():
        if len(xs) < anomalies.MIN_HISTORY:
            continue
        med = statistics.median(xs)
        devs = [abs(x - med) for x in xs]
        mad = statistics.median(devs)
        mean_dev = sum(devs) / len(devs)
        scale = mad / 0.6745 if mad > 0 else (mean_dev * 1.2533 if mean_dev > 0 else None)
        model[k] = (med, scale)
    expected = []
    for r in rows:
        k = (r.distributor_name, r.seller_name)
        if r.amount is None or k not in model or model[k][1] is None:
            continue
        score = (slog(float(r.amount)) - model[k][0]) / model[k][1]
        if abs(score) > anomalies.THRESHOLD:
            expected.append((r.sale_date, r.distributor_code, r.customer_id, r.seller_name, r.quantity, r.amount,
                             r.distributor_name))
    got = anomalies.seller_amount_anomaly_model(spark, sf01)
    got_rows = [tuple(r)[:7] for r in got.collect()]
    assert 0 < len(expected) < 0.05 * len(rows)
    assert normalise(got_rows) == normalise(expected)
