"""Label propagation against a plain Python run of the same rules."""

from collections import Counter

from distrilytics.operators.enrich import attach_distributor
from distrilytics.plans import communities
from distrilytics.plans.reports import _inputs


def brute_force(edges, max_rounds=1000):
    by_customer, by_name = {}, {}
    for c, n in edges:
        by_customer.setdefault(c, []).append(n)
        by_name.setdefault(n, []).append(c)
    labels = {n: n for n in by_name}

    def pick(votes):
        counts = Counter(votes)
        best = max(counts.values())
        return min(v for v, k in counts.items() if k == best)

    for rounds in range(1, max_rounds + 1):
        cust = {c: pick([labels[n] for n in ns]) for c, ns in by_customer.items()}
        updated = {n: pick([cust[c] for c in cs]) for n, cs in by_name.items()}
        if updated == labels:
            break
        labels = updated
    return labels, cust, rounds


def test_matches_plain_label_propagation(spark, sf01):
    sales, lookup = _inputs(spark, sf01)
    joined = attach_distributor(sales.select("distributor_code", "customer_id"), lookup)
    edges = {(r.customer_id, r.distributor_name) for r in joined.collect()
             if r.customer_id is not None and r.distributor_name is not None}
    labels, cust, rounds = brute_force(edges)
    out = communities.customer_distributor_communities(spark, sf01).collect()
    assert {r.distributor_name: r.community for r in out} == labels
    sizes = Counter(cust.values())
    for r in out:
        assert r.community_distributors == sum(1 for v in labels.values() if v == r.community)
        assert r.community_customers == sizes.get(r.community, 0)
        assert r.rounds == rounds
