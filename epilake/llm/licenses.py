"""License scans: signature rules over the words of a text.

Every license has a hand-written pattern for its name, and every name is looked
for in the settings in which texts give it: an identifier tag, a grant, a
notice, a link, a mere mention. Short identifiers such as MIT mean other things
too, so they count only after a tag, a grant or a notice. License texts that
don't name themselves are known by their characteristic sentences. A rule's keyword must be in the text before its
pattern is tried. Where detections overlap, one that lies inside another of no
lower priority is dropped, so that "licensed under the MIT License" counts once.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.frames import column, read_table

#: Phrases whose every place is reported, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: (label, keyword, name). Names are patterns over lower-case words with one space between them.
LICENSES = (
    ("AGPL-3.0", "affero", r"(?:gnu )?affero general public license(?: (?:version |v)?3(?: 0)?)?"),
    ("AGPL-3.0", "agpl", r"agpl(?: ?v?3)?(?: 0)?(?: only| or later)?"),
    ("Apache-1.1", "apache", r"apache(?: software)? license(?: version)? 1 1"),
    ("Apache-2.0", "apache", r"apache(?: software)? license(?: version)?(?: 2(?: 0)?)?"),
    ("Apache-2.0", "apache", r"apache 2(?: 0)?"),
    ("Artistic-2.0", "artistic", r"artistic license(?: 2(?: 0)?)?"),
    ("BSD-2-Clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("BSD-3-Clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("BSD-4-Clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("BSD", "bsd", r"bsd(?: style)? license"),
    ("BSL-1.0", "boost", r"boost software license(?: version)?(?: 1(?: 0)?)?"),
    ("BUSL-1.1", "business", r"business source license(?: 1 1)?"),
    ("CC0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("CC-BY", "cc", r"cc by(?: [1-4] [05])?"),
    ("CC-BY-NC", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("CC-BY-ND", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("CC-BY-SA", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("CC-BY-NC-SA", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("CC-BY-NC-ND", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("CC-BY", "creative", r"creative commons attribution(?: [1-4] [05])?(?: international)?(?: license)?"),
    ("CC-BY-NC", "creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international)?(?: license)?"),
    ("CC-BY-SA", "creative", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international)?(?: license)?"),
    ("CDDL-1.0", "distribution", r"common development and distribution license(?: 1 [01])?"),
    ("CPL-1.0", "common", r"common public license(?: 1 0)?"),
    ("ECL-2.0", "educational", r"educational community license(?: 2 0)?"),
    ("EPL-1.0", "eclipse", r"eclipse public license(?: v| version)?(?: 1(?: 0)?)"),
    ("EPL-2.0", "eclipse", r"eclipse public license(?: v| version)?(?: 2(?: 0)?)?"),
    ("EUPL-1.2", "european", r"european union public licen[cs]e(?: 1 [12])?"),
    ("GFDL-1.3", "documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("GPL-2.0", "general", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?(?: or later| only)?"),
    ("GPL-3.0", "general", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?(?: or later| only)?"),
    ("GPL", "general", r"(?:gnu )?general public license"),
    ("GPL-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: or later| only)?"),
    ("GPL-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: or later| only)?"),
    ("ISC", "isc", r"isc license"),
    ("LGPL-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("LGPL-3.0", "lesser", r"(?:gnu )?lesser general public license(?: (?:version |v)?3(?: 0)?)?"),
    ("LGPL", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23])?(?: [01])?"),
    ("MIT", "mit", r"(?:the )?mit license"),
    ("MIT-0", "mit", r"mit no attribution(?: license)?"),
    ("MPL-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1(?: [01])?"),
    ("MPL-2.0", "mozilla", r"mozilla public license(?:(?: version| v)? ?2(?: 0)?)?"),
    ("MS-PL", "microsoft", r"microsoft public license"),
    ("ODbL-1.0", "database", r"open (?:data commons open )?database license(?: v?1 0)?"),
    ("OFL-1.1", "font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("PostgreSQL", "postgresql", r"postgresql license"),
    ("PSF-2.0", "python", r"python software foundation license(?: version)?(?: 2)?"),
    ("Unlicense", "unlicense", r"(?:the )?unlicense"),
    ("WTFPL", "wtfpl", r"wtfpl"),
    ("Zlib", "zlib", r"zlib(?: libpng)? license"),
    ("Proprietary", "proprietary", r"proprietary(?: and confidential)?(?: software)? license"),
)
#: (setting, priority, pattern around a name).
SETTINGS = (
    ("tag", 5, r"spdx license identifier {name}"),
    ("grant", 4, r"(?:is |are )?(?:re)?(?:licensed|released|distributed|published|available|provided|covered) "
                 r"(?:under|by|subject to) (?:the )?(?:terms of )?(?:the |an? )?{name}"),
    ("reference", 3, r"(?:see|read|refer to) (?:the )?{name}(?: for (?:more )?details)?"),
    ("notice", 3, r"license {name}"),
    ("mention", 1, r"{name}"),
)
#: Identifiers that count only in SHORT_SETTINGS.
SHORT = (
    ("Artistic-2.0", "artistic", r"artistic 2(?: 0)?"),
    ("BSD", "bsd", r"bsd"),
    ("BSL-1.0", "bsl", r"bsl 1 0"),
    ("BUSL-1.1", "busl", r"busl 1 1"),
    ("CDDL-1.0", "cddl", r"cddl(?: 1 [01])?"),
    ("CPL-1.0", "cpl", r"cpl 1 0"),
    ("ECL-2.0", "ecl", r"ecl 2 0"),
    ("EPL-1.0", "epl", r"epl ?v?1(?: 0)?"),
    ("EPL-2.0", "epl", r"epl ?v?2(?: 0)?"),
    ("EUPL-1.2", "eupl", r"eupl(?: ?v?1 [12])?"),
    ("GFDL-1.3", "gfdl", r"gfdl(?: ?v?1 [123])?(?: only| or later)?"),
    ("GPL", "gpl", r"gpl"),
    ("GPL", "gnu", r"gnu gpl"),
    ("ISC", "isc", r"isc"),
    ("MIT", "mit", r"mit"),
    ("MIT-0", "mit", r"mit 0"),
    ("MPL-1.1", "mpl", r"mpl ?v?1(?: [01])?"),
    ("MPL-2.0", "mpl", r"mpl ?v?2(?: 0)?"),
    ("MS-PL", "ms", r"ms pl"),
    ("ODbL-1.0", "odbl", r"odbl(?: ?v?1 0)?"),
    ("OFL-1.1", "ofl", r"ofl(?: ?v?1 1)?"),
    ("PostgreSQL", "postgresql", r"postgresql"),
    ("PSF-2.0", "psf", r"psf 2 0"),
    ("PSF-2.0", "python", r"python 2 0"),
    ("Zlib", "zlib", r"zlib"),
)
#: "Provided by MIT" names the institute, so a grant has to say "under".
SHORT_SETTINGS = (
    ("tag", 5, r"spdx license identifier {name}"),
    ("grant", 4, r"(?:is |are )?(?:re)?(?:licensed|released|distributed|published|available|provided|covered) "
                 r"under (?:the )?(?:terms of )?(?:the |an? )?{name}"),
    ("notice", 3, r"license {name}"),
)
#: (label, keyword, sentence): what only the text of that license says.
SENTENCES = (
    ("MIT", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("BSL-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("BSD", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("BSD-3-Clause", "endorse", r"may (?:not )?be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("ISC", "permission", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("PostgreSQL", "permission", r"permission to use copy modify and distribute this software and its documentation for any purpose "
                                 r"without fee and without a written agreement is hereby granted"),
    ("Zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("Apache-2.0", "perpetual", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("Unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
)
#: What a detection of each priority says about the text's license.
CONFIDENCE = {0: 0.5, 1: 0.6, 3: 0.8, 4: 0.95, 5: 1.0}
#: Whatever a rule matches holds one of these, which few texts do.
HINTS = ("licen", "gpl", "cc", "apache", "bsd", "wtfpl", "creative commons", "proprietary", "attribution",
         "hereby", "redistribution", "endorse", "advertising", "misrepresented", "unencumbered")
#: Or it is a grant of a short identifier.
SHORT_HINT = r"under[^0-9a-z]+(?:(?:the|terms|of|an?)[^0-9a-z]+)*+(?:" + "|".join(sorted({k for _, k, _ in SHORT})) + ")"
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Keywords as they stand among the words, each with its rules.
KEYWORDS = "array<struct<word:string,rules:array<struct<label:string,priority:int,pattern:string,base:boolean>>>>"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: str
    base: bool = False


def license_rules() -> tuple[Rule, ...]:
    """All rules: the phrases, each name in each setting, and the sentences of license texts."""
    phrases = [Rule(label, 0, phrase.split()[0], phrase, True) for phrase, label in PHRASES.items()]
    names = [Rule(label, priority, keyword, around.format(name=name))
             for settings, licenses in ((SETTINGS, LICENSES), (SHORT_SETTINGS, SHORT))
             for _, priority, around in settings for label, keyword, name in licenses]
    return (*phrases, *names, *[Rule(label, 4, keyword, sentence) for label, keyword, sentence in SENTENCES])


def _places(words: Column, rule: Column) -> Column:
    """Detections of one rule: its pattern's places among the words, counted from 0.

    The text is searched and cut once; each part but the first begins with a place, which ends at "\\x02".
    """
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )")), F.lit("\x01$0\x02"))
    empty = F.array().cast("array<struct<start:int,minus_end:int,minus_priority:int,label:string,base:boolean>>")

    def step(state, part):
        start = state["before"] - 1
        end = start + F.size(F.split(F.substring_index(part, "\x02", 1), " "))
        place = F.struct(start.alias("start"), (-end).alias("minus_end"), (-rule["priority"]).alias("minus_priority"),
                         rule["label"].alias("label"), rule["base"].alias("base"))
        spaces = F.length(part) - F.length(F.replace(part, F.lit(" ")))
        return F.struct((state["before"] + spaces).alias("before"), F.when(
            F.contains(part, F.lit("\x02")), F.concat(state["found"], F.array(place))).otherwise(state["found"]).alias("found"))

    return F.aggregate(F.split(marked, "\x01"), F.struct(F.lit(0).alias("before"), empty.alias("found")), step)["found"]


def _outermost(found: Column) -> Column:
    """Detections that lie in no other of the same or a higher priority; ``found`` is sorted."""
    levels = sorted(CONFIDENCE)
    reach = F.struct(*[F.lit(-1).alias(f"p{p}") for p in levels])
    kept = F.filter(found, lambda f: F.lit(False))

    def step(state, d):
        inside = F.greatest(*[F.when(F.lit(-p) <= d["minus_priority"], state["reach"][f"p{p}"]).otherwise(-1)
                              for p in levels]) >= -d["minus_end"]
        now = F.struct(*[F.when(d["minus_priority"] == -p, F.greatest(state["reach"][f"p{p}"], -d["minus_end"]))
                         .otherwise(state["reach"][f"p{p}"]).alias(f"p{p}") for p in levels])
        return F.struct(now.alias("reach"), F.when(inside, state["kept"]).otherwise(
            F.concat(state["kept"], F.array(d))).alias("kept"))

    return F.aggregate(found, F.struct(reach.alias("reach"), kept.alias("kept")), step)["kept"]


def scan_licenses(df: DataFrame, text: str = "text", keep: list[str] | None = None,
                  rules: tuple[Rule, ...] | None = None, hints: tuple[str, ...] = HINTS) -> DataFrame:
    """``row`` (the kept columns), ``n_words``, ``found`` and ``kept``.

    ``found`` holds all detections with start, minus_end (the negative of the
    word after the last), minus_priority, label and base; ``kept`` those that no
    other suppresses. Rules apply only to texts that hold one of the lower-case
    ``hints`` or grant a short identifier. Null texts count as empty; repeated rows are scanned each.
    """
    rules = license_rules() if rules is None else rules
    keep = df.columns if keep is None else keep
    value = F.coalesce(column(text).cast("string"), F.lit(""))
    keywords = F.from_json(F.lit(json.dumps([
        {"word": f" {keyword}", "rules": [asdict(r) for r in rules if r.keyword == keyword]}
        for keyword in dict.fromkeys(r.keyword for r in rules)])), KEYWORDS)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    low = F.lower("text")
    hinted = reduce(or_, [F.contains(low, F.lit(h)) for h in hints]) | F.rlike(low, F.lit(SHORT_HINT))
    rows = df.select(F.struct(*[column(c) for c in keep]).alias("row"), value.alias("text")).select(
        "row", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(hinted, F.concat(F.lit(" "), F.trim(F.regexp_replace(
            F.translate("text", upper, lower), BETWEEN, " ")), F.lit(" "))).alias("words"))
    none = F.array().cast("array<struct<start:int,minus_end:int,minus_priority:int,label:string,base:boolean>>")
    tried = F.flatten(F.transform(F.filter(keywords, lambda k: F.contains("words", k["word"])), lambda k: k["rules"]))
    found = F.flatten(F.transform(tried, lambda r: _places(F.col("words"), r)))
    rows = rows.select("row", "n_words", F.when(F.col("words").isNull(), none).otherwise(F.array_sort(found)).alias("found"))
    return rows.select("*", F.when(F.size("found") == 0, none).otherwise(_outermost(F.col("found"))).alias("kept"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names, with the places of the plain phrases and a confidence."""
    found = scan_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])
    base = F.filter("found", lambda f: f["base"])
    starts = F.transform("phrases", lambda f: f["start"].cast("long"))

    def labels(*arrays):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(
            *[F.transform(a, lambda f: f["label"]) for a in arrays]))), ",")

    best = F.array_max(F.transform("kept", lambda f: -f["minus_priority"]))
    score = F.lit(0.0)
    for priority, confidence in CONFIDENCE.items():
        score = F.when(best == priority, confidence).otherwise(score)
    return found.withColumn("phrases", base).select(
        "row.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "kept").alias("labels"), score.alias("score"))
