import math
import random
from collections import Counter

import pytest

from circulus.operators.similarity import nearest_text
from circulus.plans.addresses import correct_addresses, match_rate, resolve_addresses


def test_resolve_addresses(spark):
    # Made-up register and member addresses.
    register = spark.createDataFrame(
        [("12 RUE DES FLEURS", "VALBRUNE", "V0001", "591230101"),
         ("3 AVENUE JEAN JAURES", "SAINT AUBIN LES PRES", "V0002", "591230102"),
         ("5 PLACE DU MARCHE", "VALBRUNE", "V0003", "591230103"),
         ("5 PLACE DU MARCHE", "VALBRUNE", "V0004", "591230104")],
        "address string, town string, street_id string, census_area string")
    members = spark.createDataFrame(
        [(1, "12 RUE DES FLEURS", "VALBRUNE", "V0001", "591230101"),
         (2, "12 r. des fleurs  ", "Valbrune", "V0009", None),
         (3, "3 av. Jean-Jaurès", "ST AUBIN LES PRES", None, None),
         (4, "5 place du marché", "VALBRUNE", "V0003", "591230103"),
         (5, "9 rue inconnue", "VALBRUNE", "V0005", "591230105"),
         (6, None, "VALBRUNE", "V0006", None)],
        "borrowernumber long, address string, city string, state string, altcontactcountry string")
    got = {r.borrowernumber: (r.match, r.street_id, r.proposed_street_id, r.proposed_census_area,
                              r.ambiguous)
           for r in resolve_addresses(members, register).collect()}
    assert got == {
        1: ("exact", "V0001", None, None, False),
        2: ("normalised", "V0001", "V0001", "591230101", False),
        3: ("normalised", "V0002", "V0002", "591230102", False),
        4: ("normalised", "V0003", None, None, True),
        5: ("none", None, None, None, False),
    }
    rates = {r.match: (r.members, r.share) for r in match_rate(resolve_addresses(members, register)).collect()}
    assert rates == {"exact": (1, 20.0), "normalised": (3, 60.0), "none": (1, 20.0)}


def test_addresses_are_corrected_within_the_town(spark):
    # Members and register are made up for the test.
    register = spark.createDataFrame(
        [(10, "A", "12 rue des Lilas", "V1", "591"), (11, "A", "12 RUE DES LILAS", "V2", "592"), (12, "A", "14 rue des Lilas", "V3", None),
         (13, "B", "3 place du Marché", "V4", "594"), (14, "A", "quai", "V5", "595")],
        "address_id long, town string, address string, street_id string, iris string")
    members = spark.createDataFrame(
        [(1, "A", "12 RUE DES LILAS", "V2", "592"), (2, "A", "12  rue/des Lilas ", "V1", "591"), (3, "A", "14 rue de Lilas", "V3", None),
         (4, "B", "12 rue des Lilas", None, None), (5, "B", "zzz", "V9", None), (6, None, "quai", None, None)],
        "borrowernumber long, town string, address string, state string, altcontactcountry string")
    rows = {r.borrowernumber: r for r in correct_addresses(members, register).collect()}
    assert {i: (r["pass"], r.address_id, r.changed) for i, r in rows.items()} == {
        1: ("exact", 11, False), 2: ("cleaned", 10, False), 3: ("similar", 12, False), 4: ("none", None, None), 5: ("none", None, None)}
    assert 0 < rows[3].score < 1 and rows[1].score == 1 and rows[5].score == 0


def test_pruned_search_finds_the_nearest_of_all(spark):
    draw = random.Random(1)
    words = ["RUE", "DES", "DE", "LA", "LILAS", "LILLE", "MOULIN", "MOULINS", "GARE", "GARENNE", "EGLISE"]
    text = lambda: f"{draw.randint(1, 40)} " + " ".join(draw.choices(words, k=draw.randint(1, 4)))
    refs, queries = [(i, text()) for i in range(300)], sorted({text() for _ in range(150)})

    def grams(t):
        return Counter(f" {w} "[i:i + 3] for w in t.split() for i in range(len(w)))

    docs = [grams(t) for _, t in refs] + [grams(t) for t in queries]
    df = Counter(g for d in docs for g in d)
    weights = lambda d: {g: n * (math.log((1 + len(docs)) / (1 + df[g])) + 1) for g, n in d.items()}
    unit = lambda v: {g: x / math.sqrt(sum(y * y for y in v.values())) for g, x in v.items()}
    vectors = [(i, t, unit(weights(grams(t)))) for i, t in refs]
    found = nearest_text(spark.createDataFrame([(q,) for q in queries], "text string"), spark.createDataFrame(refs, "ord long, text string"))
    for r in found.collect():
        own = unit(weights(grams(r.query)))
        scores = [(sum(x * v.get(g, 0) for g, x in own.items()), -i, t) for i, t, v in vectors]
        top = max(s for s, _, _ in scores)
        assert r.score == pytest.approx(top) and (-r.ord, r.match) == max((i, t) for s, i, t in scores if s >= top - 1e-9)
