"""A hot occupation holding a third of all ratings (re-rated many times, with
many tied values) gives the same answers as a brute-force computation."""

import random
from collections import Counter, defaultdict

from careerlens import schemas
from careerlens.plans import occupations as O


def skewed_ratings(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1200):
        hot = i % 3 == 0
        occ = "55-9999.00" if hot else f"11-10{rng.randint(10, 40)}.00"
        el = rng.randint(1, 15)
        v = rng.choice([None, 1.0, 2.5, 2.5, 3.0, 3.0, 4.5, 5.0]) if hot else round(rng.uniform(0, 7), 1)
        month, year = rng.randint(1, 12), rng.randint(2003, 2017)
        rows.append((occ, rng.choice(["Skills", "Knowledge"]), f"e{el}", f"Element {el}",
                     rng.choice(["LV", "IM"]), v, rng.choice([None, 5, 9]), None, None, None, None, "N",
                     f"{month:02d}/{year}", "Analyst"))
    rows += rows[:50]  # exact repeats
    return rows, spark.createDataFrame(rows, schemas.RATINGS).repartition(4)


def test_top_elements_on_a_hot_occupation(spark):
    rows, df = skewed_ratings(spark)
    got = Counter(tuple(r) for r in O.top_elements(df).collect())
    groups = defaultdict(list)
    for r in rows:
        if r[4] == "LV" and r[5] is not None:
            groups[(r[0], r[1])].append(r)
    want = Counter()
    for g in groups.values():
        for r in g:
            rank = 1 + sum(1 for o in g if o[5] > r[5])
            if rank <= 10:
                want[(r[0], r[1], r[2], r[3], r[5], r[12], rank)] += 1
    assert got == want


def test_latest_ratings_on_a_hot_occupation(spark):
    rows, df = skewed_ratings(spark)
    got = {(r.occ_code, r.element_id, r.scale_id): (r.rated_on, r.data_value, r.n_resp)
           for r in O.latest_ratings(df).collect()}

    def key(r):
        m, y = r[12].split("/")
        return (int(y) * 100 + int(m), r[5] is not None, r[5] or 0.0, r[6] is not None, r[6] or 0)

    best = {}
    for r in rows:
        k = (r[0], r[2], r[4])
        if k not in best or key(r) > key(best[k]):
            best[k] = r
    assert got == {k: (r[12], r[5], r[6]) for k, r in best.items()}
