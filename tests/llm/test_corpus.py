"""Corpus operators against brute force, on small texts made up for these tests."""

import hashlib
import json
import os
import random
import textwrap
import zlib
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careerlens.llm import (bpe, embedding_dedup, exact_dedup, licences, packing, passages, sharding, simhash,
                            token_counts, toxicity)
from careerlens.llm.tables import components, numbered

DOCS = "doc_id long, text string, name string, row int"  # the last two clash with names that operators use
ODD = [(1, None), (2, ""), (3, "  \n"), (4, "Straße Ünï"), (5, "straße Ünï"), (6, "x" * 40_000), (7, "x" * 40_000),
       (8, "x" * 39_999 + "y"), (8, "repeated doc_id"), (None, "no id"), (None, "NO ID"), (9, "a b c"), (9, "a b c"), (10, "ÜNÏ")]


def docs(spark, rows):
    return spark.createDataFrame([(i, x, "n", 0) for i, x in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return docs(spark, ODD)


def lower(text):
    return "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")


def words(text):
    return (text or "").encode().split()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("bucket", [F.xxhash64, lambda x: F.lit(1).cast("long")])
def test_exact_groups_hold_equal_texts(odd, bucket):
    got = exact_dedup.duplicate_groups(odd, 64, bucket).collect()
    groups = {}
    for i, x in ODD:
        groups.setdefault(hashlib.sha256(lower(x).encode()).hexdigest(), []).append(i)
    assert len(got) == len(ODD)
    for r in got:
        ids = groups[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
        assert r.doc_id == r.keep_id or not r.kept
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(groups)  # one row of each group


def test_dropping_copies_keeps_the_columns_and_one_of_each(odd):
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(lower(r.text) for r in left.collect()) == sorted({lower(x) for _, x in ODD})


def test_every_difference_within_the_distance_starts_a_chain():
    rng = random.Random(1)
    for distance in (0, 1, 2, 4, 7):
        ring = simhash.chains(distance, 4)
        for _ in range(500):
            bits = sum({1 << rng.randrange(64) for _ in range(distance)})
            assert any(not bits & key and all((bits & m).bit_count() <= b for m, b in budgets) for key, budgets in ring)


def test_simhash_components(spark, odd):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(300)) for _ in range(6)]
    rows = ODD + [(100 + k, base[k % 6] + " end" * (k // 6)) for k in range(30)]
    got = simhash.near_duplicates(docs(spark, rows)).collect()
    prints = np.array([simhash.fingerprint(x or "") for _, x in rows], np.uint64)
    group = np.arange(len(rows))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            group[group == group[j]] = group[i]
    lowest = {g: min((rows[k][0] for k in np.flatnonzero(group == g) if rows[k][0] is not None), default=None) for g in group}
    want = sorted((str(i), f"{p:016x}", str(lowest[g])) for (i, _), p, g in zip(rows, prints, group))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want


def test_repeated_passages_are_cut_from_later_documents(spark):
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = fresh(70)
    rows = [(k, " ".join(fresh(30) + shared[k % 3:] + fresh(20)) + "\n") for k in range(12)]
    rows += [(20, "a " * 200), (21, "a " * 120), (22, None), (23, ""), (None, " ".join(shared)), (24, " ".join(shared[:49]))]
    left = passages.drop_repeated_passages(docs(spark, rows))
    seen, want = {}, []
    for i, x in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        own = words(x)
        gone = set()
        for k in range(len(own) - 49 if i is not None else 0):
            if seen.setdefault(b" ".join(own[k:k + 50]), i) < i:
                gone |= {*range(k, k + 50)}
        want.append((str(i), [w for k, w in enumerate(own) if k not in gone]))
    assert left.columns == ["doc_id", "text", "name", "row"]
    assert sorted((str(r.doc_id), words(r.text)) for r in left.collect()) == sorted(want)


def test_word_bpe_matches_the_library(spark, odd):
    file = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    extra = ["It's <|endoftext|>'TIS ΑΣ é 12,5", "aaaa" * 50, "ha" * 41, "don't  'll"]
    rows = ODD + [(50 + k, x) for k, x in enumerate(extra)]
    texts = {(i, len((x or "").encode())): x or "" for i, x in rows}
    for r in token_counts.token_counts(docs(spark, rows), file, chunk_chars=7).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id, r.n_bytes], add_special_tokens=False).ids)
    want = sorted((str(i), tuple(library.encode(x or "", add_special_tokens=False).ids)) for i, x in rows)
    got = bpe.decoded(bpe.encoded(docs(spark, rows), file), file).collect()
    assert sorted((str(r.doc_id), tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    for r in got:
        assert r.text == library.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False)


def test_usual_words_are_merged_side_by_side_like_one_by_one(monkeypatch):
    file = vocabulary("word_bpe_49k.json")
    library, own = Tokenizer.from_file(file), bpe.Vocabulary(bpe.read(file))
    rng = random.Random(7)
    # Made-up words; those of more than 64 bytes are merged by the queue.
    words = ["".join(rng.choice("aaehnorst'é1中") for _ in range(rng.randint(1, 20))) for _ in range(2000)]
    texts = [" ".join(words), "\n".join(words[:300]), "", "  ", "a" * 64 + " " + "a" * 65 + " b", "a <|endoftext|>"]
    queued = []
    merge = bpe.Vocabulary.merge
    monkeypatch.setattr(bpe.Vocabulary, "merge", lambda self, symbols: queued.append(len(symbols)) or merge(self, symbols))
    monkeypatch.setattr(bpe, "PIECES", 700)
    got = own.encode_texts(texts)
    assert got[-1] is None
    for text, ids in zip(texts[:-1], got):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert queued == [65]


def test_packed_tokens_are_those_of_the_library(spark):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choice(["the", "Zürich", "x1", "<|endoftext|>"]) for _ in range(rng.randint(0, 90)))) for k in range(60)]
    rows += [(100, None), (101, ""), (102, "word " * 900)]
    got = packing.pack_documents(docs(spark, rows), vocabulary("byte_bpe_50k.json"), window=64).collect()
    ids, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert len(own) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        ids.setdefault(r.doc_id, []).extend(own)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: library.encode(x or "", add_special_tokens=False).ids + [0] for i, x in rows}
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) * 64 < 1.1 * sum(map(len, ids.values()))


def test_shards_are_even_and_keep_equal_texts_together(spark, odd):
    rng = random.Random(5)
    rows = [(k, "z" * rng.randint(0, 200) + str(k % 400)) for k in range(600)] + [(1000 + k, "copy" * 60) for k in range(100)]
    got = sharding.shard_documents(docs(spark, rows), 6).collect()
    sizes, places, texts = {}, {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        places.setdefault(r.shard, []).append(r.slot)
        texts.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(x) == 1 for x in texts.values())
    assert all(sorted(x) == [*range(len(x))] for x in places.values())
    even = sorted(sizes.values())[:-1]  # the copies alone exceed a shard
    assert len(sizes) == 6 and max(even) < 1.2 * min(even)
    assert sharding.shard_documents(odd).count() == len(ODD)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((30, 16))
    rows = [(k, (base[k % 30] + rng.standard_normal(16) * 0.03 * (k % 7)).tolist(), k % 2) for k in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0),
             (304, [None] * 16, 0), (305, rows[0][1], None), (306, [], 1), (307, [1.0], 1)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows[:301]]
    units = np.array([r[1] for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    want = near.sum(axis=1) - 1
    found = np.array([got[r[0]].n_links for r in good])
    assert len(got) == len(rows) and (found <= want).all() and found.sum() >= 0.99 * want.sum()
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(301, 308))


def test_few_pairs_at_the_least_cosine_share_no_cap():
    rng = np.random.default_rng(1)
    codes = [embedding_dedup.Code(64, seed=k) for k in range(embedding_dedup.CODES)]
    missed = 0
    for _ in range(4):
        a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 5000, 64)))
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b *= np.sqrt(1 - 0.93 ** 2) / np.linalg.norm(b, axis=1, keepdims=True)
        (row, cap), (other, its) = (embedding_dedup.caps_of(x, codes) for x in (a, 0.93 * a + b))
        missed += 5000 - len({r for r, _ in {*zip(row, cap)} & {*zip(other, its)}})
    assert missed < 0.0015 * 20_000


def test_toxic_texts_are_told_from_clean_ones(spark):
    rng = random.Random(7)
    bad = ["blarg", "snorf", "gunkel"]  # made-up insults
    rows = [(k, " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + rng.sample(bad, 2) * (k % 8 == 0))) for k in range(1600)]
    table = docs(spark, rows + [(5000, None), (5001, "")])
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(0, 1600)] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    got = table.select("doc_id", toxicity.held_out().alias("held"), toxicity.score("text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held and r.doc_id < 5000]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 8 == 0) for r in held]) > 0.97
    assert 0 <= toxicity.train(table.limit(0), labels.limit(0)).bias + 99  # an untrained model still scores


def test_licences_are_found_in_other_spellings(spark):
    mit = dict(licences.KNOWN[:1])["MIT"]
    rows = [(1, "Copyright (c) 2020 Someone Made Up\n" + mit.upper().replace("LICENSE", "LICENCE")),
            (2, "text\nreleased under the MIT licence\nmore\nLicensed under CC BY 4.0"), (3, None), (4, "©\n--"), (5, mit + " but not for you")]
    got = {r.doc_id: (r.licence_id, r.notices) for r in licences.licence_scan(
        docs(spark, rows), licences.known_licences(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["CC-BY-4.0", "MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_full_licence_texts_are_found(spark):
    kinds = {}
    for kind in json.loads(files("careerlens.llm").joinpath("licences.json").read_text("utf-8")):
        kinds.setdefault(kind["licence_id"], kind)
    assert {"MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only",
            "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-3.0"} <= {*kinds}
    holder = "Copyright (c) 2020 Someone Made Up\n\n"
    want, rows = [], []
    for licence, kind in kinds.items():
        paragraphs = [*kind["text"], *kind.get("endings", [[]])[0]]
        for title, width in ((kind["openings"][0], 60), (kind["openings"][0], 79), ("", 72), ("", 100_000)):
            want.append(licence)
            rows.append((len(rows), title + "\n\n" + holder + "\n\n".join(textwrap.fill(x, width) for x in paragraphs)))
    mit, bsd = ("\n".join(kinds[x]["text"]) for x in ("MIT", "BSD-3-Clause"))
    want += ["MIT", "BSD-3-Clause", None]
    rows += [(len(rows), "The MIT License (MIT)\n" + holder + mit),
             (len(rows) + 1, holder + "All rights reserved.\n" + bsd.replace("the copyright holder nor", "Made Up Inc. nor").replace("3. ", "* ")),
             (len(rows) + 2, bsd.replace("Neither the name", "Either the name"))]
    got = {r.doc_id: r.licence_id for r in licences.licence_scan(docs(spark, rows), licences.known_licences(spark)).collect()}
    assert [got[k] for k, _ in rows] == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    file = vocabulary("word_bpe_49k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for made in (exact_dedup.drop_duplicates(none), simhash.drop_near_duplicates(none), passages.drop_repeated_passages(none),
                 token_counts.token_counts(none, file), bpe.encoded(none, file), sharding.shard_documents(none),
                 packing.pack_documents(none, vocabulary("byte_bpe_50k.json")), embedding_dedup.near_duplicates(vectors),
                 licences.licence_scan(none, licences.known_licences(spark))):
        assert made.count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def test_numbers_are_gapless_within_groups(spark):
    rows = spark.range(500).selectExpr("id", "id % 3 = 0 AS g")
    for _, own in [(g, sorted(r.position for r in numbered(rows, ["g"], ["id"], 40).where(f"g = {g}").collect())) for g in (True, False)]:
        assert own == [*range(len(own))]
