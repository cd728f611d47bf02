"""License statements in texts: ordered signature rules, tried only where one of their keywords occurs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordstats.llm.tables import ROW, numbered
from recordstats.session import checkpointed


class Rule(NamedTuple):
    """A signature over the words of a text, lower-cased and joined by single spaces. It starts with a whole word."""

    label: str
    pattern: str
    #: 3: a notice that puts the text under the license, 2: the license's full name or identifier, 1: a family or short name.
    priority: int
    #: Reported wherever it stands, also inside a more telling one.
    always: bool = False


#: Phrases that are always reported.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label: names of the license, most telling first, and its short identifier as a pattern (None: too common a word to look for).
LICENSES = {
    "0bsd": (("zero clause bsd license", "bsd zero clause license"), "0bsd"),
    "afl-3": (("academic free license( v| version)?( 3( 0)?)?",), "afl 3 0"),
    "agpl-3": (("gnu affero general public licen[sc]e( v| version)?( ?3( 0)?)?", "affero general public licen[sc]e"), "agpl( v)? ?3( 0)?"),
    "apache-1": (("apache (software )?licen[sc]e( v| version)? 1( [01])?",), "apache 1 [01]"),
    "apache-2": (("apache (software )?licen[sc]e( v| version)? ?2( 0)?", "apache 2( 0)? licen[sc]e"), "apache 2 0"),
    "apsl-2": (("apple public source licen[sc]e( version)?( 2( 0)?)?",), "apsl 2 0"),
    "artistic-2": (("artistic licen[sc]e( v| version)? 2( 0)?", "the artistic licen[sc]e"), "artistic 2 0"),
    "beerware": (("the beer ware licen[sc]e", "beerware licen[sc]e"), "beerware"),
    "bsd-2": (("bsd 2 clause( simplified)? licen[sc]e", "simplified bsd licen[sc]e", "freebsd licen[sc]e", "2 clause bsd licen[sc]e"), "bsd 2 clause"),
    "bsd-3": (("bsd 3 clause( new| revised)? licen[sc]e", "new bsd licen[sc]e", "modified bsd licen[sc]e", "3 clause bsd licen[sc]e"), "bsd 3 clause"),
    "bsd-4": (("bsd 4 clause licen[sc]e", "original bsd licen[sc]e", "4 clause bsd licen[sc]e"), "bsd 4 clause"),
    "bsl-1": (("boost software licen[sc]e( v| version)?( 1( 0)?)?",), "bsl 1 0"),
    "busl-1": (("business source licen[sc]e( v| version)?( 1( 1)?)?",), "busl 1 1"),
    "cc-by": (("creative commons attribution( [1-4] [0-5])?( international| unported| generic)?( public)? licen[sc]e",), "cc by( [1-4] [0-5])?"),
    "cc-by-nc": (("creative commons attribution non ?commercial( [1-4] [0-5])?( international| unported| generic)?( public)? licen[sc]e",), "cc by nc( [1-4] [0-5])?"),
    "cc-by-nc-nd": (("creative commons attribution non ?commercial no ?deriv(ative|s|atives)( works)?( [1-4] [0-5])?( international| unported)?",), "cc by nc nd( [1-4] [0-5])?"),
    "cc-by-nc-sa": (("creative commons attribution non ?commercial share ?alike( [1-4] [0-5])?( international| unported)?",), "cc by nc sa( [1-4] [0-5])?"),
    "cc-by-nd": (("creative commons attribution no ?deriv(ative|s|atives)( works)?( [1-4] [0-5])?( international| unported)?",), "cc by nd( [1-4] [0-5])?"),
    "cc-by-sa": (("creative commons attribution share ?alike( [1-4] [0-5])?( international| unported)?",), "cc by sa( [1-4] [0-5])?"),
    "cc0": (("creative commons zero( v?1 0)?", "cc0 1 0 universal", "creative commons public domain dedication"), "cc0( 1 0)?"),
    "cddl-1": (("common development and distribution licen[sc]e",), "cddl( 1 [01])?"),
    "cecill-2": (("cecill free software licen[sc]e( agreement)?",), "cecill 2 [01]"),
    "cpal-1": (("common public attribution licen[sc]e",), "cpal 1 0"),
    "cpl-1": (("common public licen[sc]e",), "cpl 1 0"),
    "ecl-2": (("educational community licen[sc]e",), "ecl 2 0"),
    "efl-2": (("eiffel forum licen[sc]e",), "efl 2 0"),
    "epl-1": (("eclipse public licen[sc]e( v| version)? 1( 0)?",), "epl 1 0"),
    "epl-2": (("eclipse public licen[sc]e( v| version)? 2( 0)?", "eclipse public licen[sc]e"), "epl 2 0"),
    "eupl-1": (("european union public licen[sc]e( v)?( 1 [0-2])?",), "eupl 1 [0-2]"),
    "gfdl": (("gnu free documentation licen[sc]e( v| version)?( 1 [1-3])?",), "gfdl( 1 [1-3])?"),
    "gpl": (("gnu general public licen[sc]e", "gnu gpl"), "gpl"),
    "gpl-2": (("gnu general public licen[sc]e( as published by the free software foundation)?( either)?( v| version)? ?2( 0)?( only| or later)?",), "gpl( v)? ?2( 0)?"),
    "gpl-3": (("gnu general public licen[sc]e( as published by the free software foundation)?( either)?( v| version)? ?3( 0)?( only| or later)?",), "gpl( v)? ?3( 0)?"),
    "hpnd": (("historical permission notice and disclaimer",), None),
    "imagemagick": (("imagemagick licen[sc]e",), None),
    "ipl-1": (("ibm public licen[sc]e",), "ipl 1 0"),
    "isc": (("isc licen[sc]e", "internet systems consortium licen[sc]e"), None),
    "json": (("json licen[sc]e",), None),
    "lgpl": (("gnu (lesser|library) general public licen[sc]e", "gnu lgpl"), "lgpl"),
    "lgpl-2": (("gnu (lesser|library) general public licen[sc]e( v| version)? ?2( [01])?( only| or later)?",), "lgpl( v)? ?2( [01])?"),
    "lgpl-3": (("gnu lesser general public licen[sc]e( v| version)? ?3( 0)?( only| or later)?",), "lgpl( v)? ?3( 0)?"),
    "lppl-1": (("latex project public licen[sc]e",), "lppl 1 [0-3]"),
    "mit": (("mit licen[sc]e", "expat licen[sc]e"), None),
    "mpl-1": (("mozilla public licen[sc]e( v| version)? 1( [01])?",), "mpl 1 [01]"),
    "mpl-2": (("mozilla public licen[sc]e( v| version)? 2( 0)?", "mozilla public licen[sc]e"), "mpl 2 0"),
    "ms-pl": (("microsoft public licen[sc]e",), "ms pl"),
    "ms-rl": (("microsoft reciprocal licen[sc]e",), "ms rl"),
    "ncsa": (("university of illinois ncsa open source licen[sc]e",), None),
    "odbl-1": (("open database licen[sc]e", "open data commons open database licen[sc]e"), "odbl( 1 0)?"),
    "ofl-1": (("sil open font licen[sc]e", "open font licen[sc]e"), "ofl 1 1"),
    "openssl": (("openssl licen[sc]e",), None),
    "osl-3": (("open software licen[sc]e( v| version)?( 3( 0)?)?",), "osl 3 0"),
    "php-3": (("php licen[sc]e",), "php 3 01?"),
    "postgresql": (("postgresql licen[sc]e",), None),
    "psf-2": (("python software foundation licen[sc]e",), "psf 2 0"),
    "qpl-1": (("q public licen[sc]e",), "qpl 1 0"),
    "sspl-1": (("server side public licen[sc]e",), "sspl( 1 0)?"),
    "unlicense": (("the unlicen[sc]e",), None),
    "upl-1": (("universal permissive licen[sc]e",), "upl 1 0"),
    "vim": (("vim licen[sc]e",), None),
    "w3c": (("w3c software( notice and)? licen[sc]e",), None),
    "wtfpl": (("do what the fuck you want to public licen[sc]e",), "wtfpl"),
    "x11": (("x11 licen[sc]e",), None),
    "zlib": (("zlib licen[sc]e", "zlib libpng licen[sc]e"), None),
    "zpl-2": (("zope public licen[sc]e",), "zpl 2 [01]"),
}

#: Notices without a license's name: label and pattern.
NOTICES = {
    "all-rights-reserved": "all rights reserved",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy",
    "isc-text": "permission to use copy modify and( or)? distribute this software for any purpose",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted",
    "public-domain": "released into the public domain",
    "public-domain-dedication": "dedicated to the public domain",
    "zlib-text": "this software is provided as is without any express or implied warranty",
}

#: What precedes a license's name in a notice.
UNDER = ("under( the)?( terms( and conditions)? of( the)?)?", "subject to( the)?( terms of( the)?)?", "according to( the)?( terms of( the)?)?")

#: Every signature has one of these; only texts with it are matched.
KEYWORDS = ("licen", "gpl", "gfdl", " cc", "creative commons", "cddl", "cecill", "public domain", "permission", "redistribution", "rights reserved", "warranty")
#: Longest signature, in words.
REACH = 24


def _keyword(pattern: str) -> str:
    """The keyword that every match of a signature has; those with no own one have a license's word before them."""
    return next((k for k in KEYWORDS if k in f" {pattern}"), "licen")


def _rules() -> list[Rule]:
    rules = [Rule(label, phrase, 3, always=True) for phrase, label in PHRASES.items()]
    for label, (names, short) in LICENSES.items():
        named = [*names, *([short] if short else [])]
        rules += [Rule(label, f"{under} {name}", 3) for name in named for under in UNDER]
        rules += [Rule(label, name, 2) for name in names]
        if short:
            rules += [Rule(label, f"spdx license identifier {short}( only| or later)?", 3), Rule(label, f"license {short}", 2)]
            if " " in short:
                rules.append(Rule(label, short, 1))
    return rules + [Rule(label, pattern, 2) for label, pattern in NOTICES.items()]


#: In order: of two signatures at one place with equal priority the earlier one counts.
RULES = _rules()

#: The highest priority, of a notice that names its license.
PLAINEST = 3
#: What is reported of a statement.
HITS = "array<struct<label: string, start: int, end: int, priority: int, always: boolean>>"


def _rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """The rules by their first word; their number does not depend on the data."""
    rows = [(r.pattern.split(" ")[0].split("(")[0], _keyword(r.pattern), f"^{r.pattern}(?= |$)", at, r.label, r.priority, r.always) for at, r in enumerate(rules)]
    return spark.createDataFrame(rows, "word string, keyword string, pattern string, rule int, label string, priority int, always boolean")


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """The licenses that each text states.

    Words are runs of ASCII letters and digits and of all other characters outside ASCII; A-Z are lower-cased. The
    signatures that start with a word are matched at each of its places, but only in texts that have the
    signature's keyword. A match inside another one of the same or a higher priority is dropped, unless its rule is ``always`` reported.

    Returns one row per row of ``docs``: ``id``, ``n_words`` and ``found``, an array of (label, start, end, priority, always) in
    the order of the text, in words from 0, ``end`` exclusive. Null and empty texts have no words. Repeated rows are
    each reported; an empty table gives an empty result. Other columns are not read.
    """
    rules = rules or RULES
    known = _rule_table(docs.sparkSession, rules)
    starts = sorted({r.pattern.split(" ")[0].split("(")[0] for r in rules})
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    texts = numbered(docs).select(ROW, F.col(id_col).alias("id"), plain.alias("plain"))
    present = F.filter(F.array(*map(F.lit, KEYWORDS)), lambda k: F.contains(F.concat(F.lit(" "), "plain"), k))
    texts = texts.select(ROW, "id", "plain", present.alias("keywords"))
    words = texts.select(ROW, "id", "keywords", F.length("plain").alias("chars"), (
        F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    ).alias("spaces"), F.when(F.size("keywords") > 0, F.split("plain", " ")).otherwise(F.array().cast("array<string>")).alias("words"))
    places = F.filter(F.transform("words", lambda w, at: F.when(w.isin(starts), at)), lambda at: at.isNotNull())
    placed = words.withColumn("places", places)
    windows = F.transform("places", lambda at: F.struct(
        at.alias("start"), F.get("words", at).alias("word"), F.array_join(F.slice("words", at + 1, REACH), " ").alias("text")
    ))
    n_words = F.when(F.col("chars") == 0, 0).otherwise(F.col("spaces") + 1).cast("long").alias("n_words")
    read = checkpointed(placed.select(ROW, "id", n_words, "keywords", windows.alias("windows")))

    tried = read.select(ROW, "keywords", F.explode("windows").alias("w")).select(ROW, "keywords", "w.*").join(F.broadcast(known), "word")
    match = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    matched = tried.where(F.array_contains("keywords", F.col("keyword"))).withColumn("match", F.get(match, F.lit(0))).where("match is not null")
    hits = matched.withColumn("end", F.col("start") + F.size(F.split("match", " ")))
    before = Window.partitionBy(ROW).orderBy("start", F.desc("end"), F.desc("priority"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    inside = [F.coalesce(F.max(F.when(F.col("priority") >= p, F.col("end"))).over(before), F.lit(0)).alias(f"end_{p}") for p in (1, 2, 3)]
    reached = F.get(F.array("end_1", "end_2", "end_3"), F.col("priority") - 1)
    told = hits.select("*", *inside).where(F.col("always") | (reached < F.col("end")))
    hit = F.struct("start", "end", "label", "priority", "always")
    found = told.groupBy(ROW).agg(F.sort_array(F.collect_list(hit)).alias("found"))
    ordered = F.transform("found", lambda h: F.struct(*(h[name].alias(name) for name in ("label", "start", "end", "priority", "always"))))
    return read.select(ROW, "id", "n_words").join(found, ROW, "left").select(
        "id", "n_words", F.coalesce(ordered, F.array().cast(HITS)).alias("found")
    )
