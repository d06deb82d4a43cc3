"""Licence detection by ordered signature rules.

A rule is a regular expression over the text's words, tried only on texts that
hold its keyword.  Where detections overlap, one that lies inside another of
greater length, or of the same place and lesser rank, is suppressed: "gnu
general public license version 3" is reported as that version and not also as
the unversioned licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: ASCII other than digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_L = "licen[cs]e"

# label, keyword that every match holds, pattern of the licence's name in words
LICENCES = [
    ("mit", "mit licen", f"mit {_L}"),
    ("mit-0", "mit no attribution", f"mit no attribution(?: {_L})?"),
    ("isc", "isc licen", f"isc {_L}"),
    ("x11", "x11 licen", f"x11 {_L}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_L}"),
    ("bsd", "bsd", f"(?:modified |new |simplified |revised )?bsd(?: style)? {_L}"),
    ("bsd-2", "bsd", f"(?:bsd (?:2|two) clause(?: {_L})?|(?:2|two) clause bsd(?: {_L})?)"),
    ("bsd-3", "bsd", f"(?:bsd (?:3|three) clause(?: {_L})?|(?:3|three) clause bsd(?: {_L})?)"),
    ("0bsd", "bsd", f"(?:zero clause bsd|0bsd|bsd zero clause)(?: {_L})?"),
    ("apache", "apache", f"apache(?: software)? {_L}"),
    ("apache-1.1", "apache", f"apache(?: software)? {_L} (?:version |v)?1 1"),
    ("apache-2", "apache", f"apache(?: software)? (?:{_L} )?(?:version 2|v2|2)(?: 0)?(?: {_L})?"),
    ("gpl", "general public", f"(?:gnu )?general public {_L}"),
    ("gpl-2", "general public", f"(?:gnu )?general public {_L} (?:version |v)2(?: 0)?(?: or(?: any)? later(?: version)?)?"),
    ("gpl-3", "general public", f"(?:gnu )?general public {_L} (?:version |v)3(?: 0)?(?: or(?: any)? later(?: version)?)?"),
    ("gpl-2", "gpl", "gpl ?(?:version |v)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", "gpl ?(?:version |v)?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser general", f"(?:gnu )?lesser general public {_L}"),
    ("lgpl-2.1", "lesser general", f"(?:gnu )?lesser general public {_L} (?:version |v)2 1(?: or later)?"),
    ("lgpl-3", "lesser general", f"(?:gnu )?lesser general public {_L} (?:version |v)3(?: 0)?(?: or later)?"),
    ("agpl", "affero", f"(?:gnu )?affero general public {_L}"),
    ("agpl-3", "affero", f"(?:gnu )?affero general public {_L} (?:version |v)3(?: 0)?(?: or later)?"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_L}"),
    ("mpl", "mozilla public", f"mozilla public {_L}"),
    ("mpl-1.1", "mozilla public", f"mozilla public {_L} (?:version |v)?1 1"),
    ("mpl-2", "mozilla public", f"mozilla public {_L} (?:version |v)?2(?: 0)?"),
    ("epl", "eclipse public", f"eclipse public {_L}"),
    ("epl-2", "eclipse public", f"eclipse public {_L} (?:version |v)?2(?: 0)?"),
    ("eupl", "european union public", f"european union public {_L}"),
    ("cddl", "common development and distribution", f"common development and distribution {_L}"),
    ("cpl", "common public licen", f"common public {_L}"),
    ("artistic", "artistic licen", f"artistic {_L}"),
    ("artistic-2", "artistic licen", f"artistic {_L} (?:version )?2(?: 0)?"),
    ("boost", "boost software", f"boost software {_L}(?: version 1(?: 0)?)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("psf", "python software foundation", f"python software foundation {_L}"),
    ("postgresql", "postgresql licen", f"postgresql {_L}"),
    ("openssl", "openssl licen", f"openssl {_L}"),
    ("ofl", "open font", f"(?:sil )?open font {_L}(?: (?:version )?1 1)?"),
    ("odbl", "open database", f"open database {_L}"),
    ("ms-pl", "microsoft public", f"microsoft public {_L}"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", " cc by ", r"cc by(?: [1-4] \d)?"),
    ("cc-by-sa", " cc by sa ", r"cc by sa(?: [1-4] \d)?"),
    ("cc-by-nd", " cc by nd ", r"cc by nd(?: [1-4] \d)?"),
    ("cc-by-nc", " cc by nc ", r"cc by nc(?: [1-4] \d)?"),
    ("cc-by-nc-sa", " cc by nc sa ", r"cc by nc sa(?: [1-4] \d)?"),
    ("cc-by-nc-nd", " cc by nc nd ", r"cc by nc nd(?: [1-4] \d)?"),
    ("cc-by", "creative commons", rf"creative commons attribution(?: [1-4] \d)?(?: international)?(?: {_L})?"),
    ("cc-by-sa", "creative commons", rf"creative commons attribution share ?alike(?: [1-4] \d)?(?: international)?(?: {_L})?"),
    ("cc-by-nc", "creative commons", rf"creative commons attribution non ?commercial(?: [1-4] \d)?(?: international)?(?: {_L})?"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
]

# What stands before the name, from a clear grant to a bare mention: rank, certainty, pattern
CONTEXTS = [
    (1, 0.99, r"(?:licensed|released|distributed|published|available|provided|shared|made available) under (?:the )?"),
    (2, 0.97, r"(?:under|subject to|governed by) the terms (?:and conditions )?of (?:the )?"),
    (3, 0.95, r"spdx license identifier "),
    (4, 0.90, r"(?:a )?copy of (?:the )?"),
    (5, 0.85, r"(?:see|under|read) (?:the )?"),
    (6, 0.70, r""),
]

# Phrases that always give their label, wherever their words stand together.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """First and last word of every match, for a text written as ' word word ... '."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    pairs = F.arrays_zip(
        F.split(words, whole, F.lit(-1)).alias("gap"), F.regexp_extract_all(words, whole, F.lit(0)).alias("match")
    )
    start = F.struct(
        F.lit(0).cast("long").alias("passed"),
        F.array().cast("array<struct<first:bigint,last:bigint>>").alias("found"),
    )

    def step(state: Column, pair: Column) -> Column:
        opened = state["passed"] + _spaces(pair["gap"])
        length = _spaces(pair["match"])
        place = F.struct((opened - 1).alias("first"), (opened - 1 + length).alias("last"))
        return F.when(pair["match"].isNull(), state).otherwise(
            F.struct((opened + length).alias("passed"), F.concat(state["found"], F.array(place)).alias("found"))
        )

    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _labelled(places: Column, label: str) -> Column:
    return F.transform(
        places, lambda place: F.struct(place["first"].alias("first"), place["last"].alias("last"), F.lit(label).alias("label"))
    )


def _text_rules() -> Column:
    """The rules as one array, licence by licence, each with its keyword."""
    return F.array(
        *[
            F.struct(
                F.lit(keyword).alias("keyword"),
                F.lit(context + name).alias("pattern"),
                F.lit(label).alias("label"),
                F.lit(rank).alias("rank"),
                F.lit(certainty).alias("score"),
            )
            for label, keyword, name in LICENCES
            for rank, certainty, context in CONTEXTS
        ]
    )


def _detections(words: Column) -> Column:
    rules = F.filter(_text_rules(), lambda rule: F.contains(words, rule["keyword"]))
    return F.flatten(
        F.transform(
            rules,
            lambda rule: F.transform(
                _places(words, rule["pattern"]),
                lambda place: F.struct(
                    place["first"].alias("first"),
                    place["last"].alias("last"),
                    rule["rank"].alias("rank"),
                    rule["label"].alias("label"),
                    rule["score"].alias("score"),
                ),
            ),
        )
    )


def _outranked(one: Column, other: Column) -> Column:
    """Whether ``one`` lies inside ``other`` and is shorter, or has the same place and a lesser rank."""
    inside = (other["first"] <= one["first"]) & (other["last"] >= one["last"])
    same = (other["first"] == one["first"]) & (other["last"] == one["last"])
    return inside & (~same | (other["rank"] < one["rank"]))


def detected(documents: DataFrame) -> DataFrame:
    """Licences of every document.

    Columns: doc_id, n_words, phrases (places of the fixed phrases: first, last,
    label), detections (first and last word, rank, label, score of what the
    rules found and nothing suppressed).  A null text has no words; a text
    without a keyword has empty lists; other columns are ignored.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    joined = F.trim(F.regexp_replace(lower, _BETWEEN, " "))
    keywords = sorted({keyword for _, keyword, _ in LICENCES} | {f" {phrase} " for phrase, _ in PHRASES})
    # one keyword stands for all that hold it
    tests = [word for word in keywords if not any(other != word and other in word for other in keywords)]
    gate = F.lit(False)
    for keyword in tests:
        gate = gate | F.contains("_words", F.lit(keyword))
    phrases = F.concat(*[_labelled(_places(F.col("_words"), F.lit(phrase)), label) for phrase, label in PHRASES])
    found = _detections(F.col("_words"))
    return (
        documents.select("doc_id", F.concat(F.lit(" "), joined, F.lit(" ")).alias("_words"))
        .withColumn("n_words", F.when(F.col("_words") == "  ", 0).otherwise(_spaces(F.col("_words")) - 1).cast("long"))
        .withColumn("_gate", gate)
        .withColumn("phrases", F.when(F.col("_gate"), phrases).otherwise(F.array().cast("array<struct<first:bigint,last:bigint,label:string>>")))
        .withColumn("_found", F.when(F.col("_gate"), found))
        .withColumn(
            "detections",
            F.coalesce(
                F.filter("_found", lambda one: ~F.exists("_found", lambda other: _outranked(one, other))),
                F.array().cast("array<struct<first:bigint,last:bigint,rank:int,label:string,score:double>>"),
            ),
        )
        .select("doc_id", "n_words", "phrases", "detections")
    )
