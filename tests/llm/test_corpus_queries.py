"""Queries over a folder of tables against the tokenizer libraries and brute force, on texts made up for these tests."""

import hashlib
import os
import random
import re
import struct
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careerlens.llm import licences, packing
from careerlens.llm import queries as Q
from careerlens.llm.bpe import Vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    shared = [f"w{rng.randrange(10**6)}" for _ in range(60)]
    rows = [(k, " ".join([f"w{rng.randrange(10**6)}" for _ in range(20)] + shared + ["Σ", "՘"])) for k in range(5)]
    rows += [(10, None), (11, ""), (12, "word " * 3000), (13, "ǅ Ᲊxᲊ"), (14, " ".join(shared)), (14, "\t".join(shared) + " more")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_encoded_documents_and_token_counts(spark, corpus):
    folder, rows = corpus
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want, counts = [], []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(library.decode(ids, skip_special_tokens=False).encode())))
        counts.append((i, len((text or "").encode()), len(ids), len(ids) > 2048))
    assert sorted(map(tuple, Q.encoded_documents(spark, folder).collect())) == sorted(want)
    assert sorted(map(tuple, Q.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect())) == sorted(counts)


def test_documents_that_share_an_id_keep_their_own_rows(spark, corpus):
    folder, rows = corpus
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 49):
            first[tuple(words[k:k + 50])] = min(i, first.get(tuple(words[k:k + 50]), i))
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = {k + n for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for n in range(50)}
        want.append((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone).encode())))
    assert sorted(map(tuple, Q.repeated_passages(spark, folder).collect())) == sorted(want)


def test_every_character_gets_the_librarys_ids():
    library, own = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), Vocabulary(open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read())
    points = [c for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(points), 8):
        text = "".join(f"a{chr(c)}b1 " for c in points[at:at + 8])
        assert [n for w in own.words(text) for n in own.encode(w)] == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x\t" + " \n" * 70_000 + "<|endoftext|>b" + " " * 100_000 + ".",
                                  " " * 99_999 + "b"])
def test_very_long_white_space(text):
    file = vocabulary("byte_bpe_50k.json")
    want = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, open(file, encoding="utf-8").read()).tolist() == want


def test_a_licence_after_an_essay_is_no_licence_text(spark):
    mit, bsd = (dict(licences.full_texts())[x] for x in ("MIT", "BSD-3-Clause"))
    essays = ["An essay about made up things.", "Сочинение о выдуманных вещах.", "关于虚构事物的文章。"]
    rows = [(k, essay + "\n\nCopyright (c) 2020 Someone Made Up\n" + mit) for k, essay in enumerate(essays)]
    rows += [(3, "*** Copyright (c) 2020 Someone Made Up ***\r\n" + mit), (4, re.sub("the copyright holder nor", "Made Up " * 60 + "nor", bsd))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.licence_id for r in licences.licence_scan(docs, licences.known_licences(spark)).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "MIT", 4: "BSD-3-Clause"}


def test_canonical_form_takes_linear_time(spark):
    canonical = F.length(licences.canonical(F.col("x"))).alias("n")
    texts = ["\n" * 1_000_000, "\r" * 1_000_000, "neither the name of " * 50_000]
    spark.range(1).select(F.lit("warm").alias("x")).select(canonical).collect()
    for text in texts:
        table, start = spark.createDataFrame([(text,)], "x string"), time.monotonic()
        table.select(canonical).collect()
        assert time.monotonic() - start < 10
