"""Licence scans by canonical digest.

A text is brought into a canonical form: copyright lines go, letters become lower
case, everything but letters and digits becomes one space, and words that licence
texts spell in different ways get one spelling.  Two texts carry the same licence
if their canonical forms have the same digest, so known licences are found by a
hash join.  A document is looked up as a whole and line by line, which finds
licence files and the notices that other documents carry.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.tables import texts

# Spellings that don't change a licence, and the one used here.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center", "emphasised": "emphasized",
    "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "licenced": "licensed", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "offence": "offense", "optimise": "optimize", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "signalling": "signaling", "sub licence": "sublicense", "sub license": "sublicense", "sublicence": "sublicense",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

# What follows the word copyright, or a clause's letter (c), where a line goes on with a sentence.
_NO_HOLDER = (r"(?:notices?|holders?|owners?|ownership|laws?|licen[cs]es?|line|disclaimer|interest|treaty|permission|statement"
              r"|protection|doctrines|convention|also|and|or|on|in|if|are|those|like|patent|representations|you must|under patent"
              r"|the (?:software|library|program|licen[cs]es))")


# Anything on a line but letters and digits of any language.
_MARKS = r"[^\p{L}\p{N}\n\r\u0085\u2028\u2029]"


def full_texts() -> Iterator[tuple[str, str]]:
    """(SPDX identifier, text) of the licences in licences.json, each with every opening, ending and wording in use.

    A licence is its ``text`` between one of its ``openings`` (titles, or none) and one
    of its ``endings``.  Of each list in ``wordings`` the text has the first one, and
    copies of it may have another.
    """
    for kind in json.loads(files("careerlens.llm").joinpath("licences.json").read_text("utf-8")):
        wordings = kind.get("wordings", [])
        for opening, ending in product(kind["openings"], kind.get("endings", [[]])):
            whole = "\n".join([opening, *kind["text"], *ending])
            for chosen in product(*wordings):
                yield kind["licence_id"], reduce(lambda x, pair: x.replace(pair[0][0], pair[1]), zip(wordings, chosen), whole)


#: (SPDX identifier, text) of common licences and notices.
KNOWN = [
    *full_texts(),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]


def canonical(text: Column) -> Column:
    """The words of a text in one spelling, without its copyright lines and holder's name."""
    kept = F.regexp_replace(text, rf"(?im)^{_MARKS}*(?:copyright\b|\(c\)|©)(?!{_MARKS}+{_NO_HOLDER}\b).*$", " ")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    # Two spaces between words, so that neighbours are both replaced.
    one = reduce(lambda x, pair: F.replace(x, F.lit(f" {pair[0].replace(' ', '  ')} "), F.lit(f" {pair[1]} ")),
                 SPELLINGS.items(), words)
    # Some licences name the holder in a clause too.
    one = F.regexp_replace(one, "neither  the  name  of (?:(?!neither  the  name  of ).)+? nor  the  names  of",
                           "neither  the  name  nor  the  names  of")
    return F.trim(F.regexp_replace(one, " +", " "))


def digest(text: Column) -> Column:
    # Never null: else an inner join first filters out nulls, which computes the digest a second time.
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """licence_id and text of the licences and notices above."""
    return spark.createDataFrame(KNOWN, "licence_id string, text string")


def licence_scan(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """doc_id, licence_id and notices for each row of ``docs``.

    licence_id is the licence whose text the whole document is, else null;
    notices lists the licences that single lines state, sorted, each once.
    ``licences`` (licence_id, text) is a short list that fits on every executor.
    Of licences with equal canonical texts the first id counts.  A text without
    words, or a missing one, matches nothing.
    """
    known = (licences.where(F.length(canonical(F.col("text"))) > 0).groupBy(digest(F.col("text")).alias("digest"))
             .agg(F.min("licence_id").alias("licence")))
    rows = texts(docs).withColumn("row", F.monotonically_increasing_id())
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    found = (lines.withColumn("digest", digest(F.col("line"))).join(F.broadcast(known), "digest")
             .groupBy("row").agg(F.array_sort(F.collect_set("licence")).alias("found")))
    whole = rows.select("row", "doc_id", digest(F.col("text")).alias("digest")).join(F.broadcast(known), "digest", "left")
    return whole.join(found, "row", "left").select(
        "doc_id", F.col("licence").alias("licence_id"), F.coalesce("found", F.array().cast("array<string>")).alias("notices"))
