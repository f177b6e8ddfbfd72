import pytest

from circulus.operators.similarity import nearest_text
from circulus.plans import matching as X
from oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_town_match_matches_oracle(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(X.town_nearest_match_job(spark, base), X.TOWN_NEAREST_MATCH_SQL, base)


def test_nearest_text_against_brute_force(spark):
    import math
    from collections import Counter

    refs = ["SAINT-AUBIN", "SAINTE-MARIE", "HAUTMOREL", "VAL"]
    qs = ["saint aubin", "St Aubin", "HAUT MOREL", "Zzz", "Sainte Marie", "val"]

    def grams(t):
        t = t.upper()
        out = []
        for w in t.split():
            w = f" {w} "
            out += [w[i:i + 3] for i in range(len(w) - 2)]
        return Counter(out)

    docs = [grams(q) for q in qs] + [grams(r) for r in refs]
    n = len(docs)
    dfc = Counter(g for d in docs for g in d)

    def vec(c):
        v = {g: tf * (math.log((1 + n) / (1 + dfc[g])) + 1) for g, tf in c.items()}
        s = math.sqrt(sum(x * x for x in v.values()))
        return {g: x / s for g, x in v.items()}

    rv = [vec(grams(r)) for r in refs]
    want = {}
    for q in qs:
        v = vec(grams(q))
        scores = [sum(v.get(g, 0) * w for g, w in r.items()) for r in rv]
        best = max(range(len(refs)), key=lambda i: (scores[i], -i))
        want[q] = (refs[best], scores[best]) if scores[best] > 0 else (None, 0.0)

    qdf = spark.createDataFrame([(q,) for q in qs], "text string")
    rdf = spark.createDataFrame(list(enumerate(refs)), "ord long, text string")
    got = {r.query: (r.match, r.score) for r in nearest_text(qdf, rdf).collect()}
    assert set(got) == set(want)
    for q, (m, s) in want.items():
        assert got[q][0] == m
        assert abs(got[q][1] - s) < 1e-9
