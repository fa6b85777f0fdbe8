"""Which partner names count as one partner, and which do not (made-up names)."""

from supplylint.plans.resolution import name_identities


def test_variants_meet_and_others_stay_apart(spark):
    same = [("Müller GmbH", "Mueller"), ("Nordic Parts A/S", "nordic parts"), ("Acme Tools Inc.", "Tools Acme"), ("株式会社 山田", " 株式会社  山田")]
    apart = [("Supplier 1", "Supplier 11"), ("Завод", "Мотор"), ("Line 100", "Line 1000")]
    names = sorted({n for pair in same + apart for n in pair} | {"***", " "})
    found = {r.partner_name: r.partner_id for r in name_identities(spark.createDataFrame([(n,) for n in names], "partner_name string")).collect()}
    assert set(found) == set(names) - {" "}
    for a, b in same:
        assert found[a] == found[b], (a, b)
    for a, b in apart:
        assert found[a] != found[b], (a, b)
