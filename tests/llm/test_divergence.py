"""Divergence of sources against brute force, on texts made up for these tests."""

import random
from collections import Counter

from careerlens.llm import divergence as D


def brute_force(rows, least_docs, top):
    counts, docs = {}, {}
    for text, lang, source in rows:
        own = [x.decode() for x in D.terms(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(own)
        docs.setdefault(lang or "", Counter()).update({*own})
    pairs, terms = [], []
    for lang in docs:
        kept = [x for x, n in docs[lang].items() if n >= least_docs]
        sources = {s: c for (a, s), c in counts.items() if a == lang}

        def shares(own):
            total = sum(own[x] for x in kept) + D.ADDED * len(kept)
            return [1 + D.ONE * (own[x] + D.ADDED) // total for x in kept]

        whole = shares(sum(sources.values(), Counter()))
        for s, own in sources.items():
            pairs += [(lang, s, o, sum(abs(a - b) for a, b in zip(shares(own), shares(c)))) for o, c in sources.items() if o != s]
            over = sorted((q - p, x.encode(), x) for x, p, q in zip(kept, shares(own), whole) if own[x] and p > q)
            terms += [(lang, s, x, -value, n + 1) for n, (value, _, x) in enumerate(over[:top])]
    return sorted(pairs), sorted(terms)


def test_terms_are_letters_in_lower_case():
    assert [x.decode() for x in D.terms("Don't STOP, Ünï-x2y\u007f 汉字。  ")] == ["don", "t", "stop", "Ünï", "x", "y", "汉字。", " "]


def test_divergence_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    rows = [(" ".join(rng.choices(words[k % 3 * 9:], [1 / (n + 1) for n in range(300 - k % 3 * 9)], k=rng.randrange(60))),
             rng.choice(["en", "en", None]), rng.choice(["a", "b", "c", None])) for k in range(400)]
    rows += [(None, "en", "a"), ("", "en", "only empty"), ("rare", "xx", "one"), ("words", "xx", "two"), ("x " * 50_000, "en", "a")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    pairs, terms = D.divergence(table, least_docs=4, top_terms=10)
    want = brute_force(rows, 4, 10)
    assert ("xx", "one", "two", 0) in want[0]
    assert sorted(map(tuple, pairs.select("lang", "source", "other", "value").collect())) == want[0]
    assert sorted(map(tuple, terms.select("lang", "source", "term", "value", "rank").collect())) == want[1]


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert [x.count() for x in D.divergence(none)] == [0, 0]
