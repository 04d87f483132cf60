"""Licence recognition from known sentences and ordered rules, in DataFrame functions only.

Sentences are normalised and looked up among known licence sentences; the identifiers
found, in order, are matched against rules that say which sequence makes which licence.
Short notices ("this project is licensed under the MIT License") and titles are split
into their wording and the name of a licence, so any wording goes with any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.common import read_documents

# Identifier: the sentence in lower case, words separated by single spaces, without punctuation.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-notice-next": "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software",
    "apache-comply": "you may not use this file except in compliance with the license",
    "bsd-redistribution": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense-domain": "this is free and unencumbered software released into the public domain",
    "gnu-appendix": "how to apply these terms to your new programs",
    "gnu-appendix-libraries": "how to apply these terms to your new libraries",
}

# Identifier: regular expression of a whole sentence that holds a name or comes in several wordings.
PATTERNS = {"bsd-endorse": r".*\bused to endorse or promote products derived from .*prior written permission"}

# Licence: the sentence identifiers that make it, in this order and with nothing known between them.
RULES = [
    ("MIT", "mit-grant mit-notice(?:-next)?"),
    ("BSD-2-Clause", "bsd-redistribution bsd-source bsd-binary(?! bsd-endorse| bsd-advertising)"),
    ("BSD-3-Clause", "bsd-redistribution bsd-source bsd-binary bsd-endorse"),
    ("BSD-4-Clause", "bsd-redistribution bsd-source bsd-binary bsd-advertising bsd-endorse"),
    ("ISC", "isc-grant(?:-and)?"),
    ("0BSD", "0bsd-grant"),
    ("Zlib", "zlib-grant"),
    ("Unlicense", "unlicense-domain"),
]

# Identifier of a notice: the licence, and a regular expression of the ways to write its name.
NAMES = {
    "mit-name": ("MIT", r"(?:mit|expat)(?: x11| expat)?(?: style)?"),
    "apache-name": ("Apache-2.0", r"(?:apache(?: software)?(?: license)?|asl) ?(?:version |v ?)?2(?: 0)?"),
    "bsd2-name": ("BSD-2-Clause", r"(?:(?:simplified|freebsd|2 clause|two clause) bsd|freebsd|bsd 2(?: clause)?|bsd two clause)"),
    "bsd3-name": ("BSD-3-Clause", r"(?:(?:new|modified|revised|3 clause|three clause)(?: or revised)? bsd|bsd 3(?: clause)?|bsd three clause)"),
    "0bsd-name": ("0BSD", r"(?:0bsd|(?:bsd )?zero clause(?: bsd)?)"),
    "isc-name": ("ISC", r"isc"),
    "zlib-name": ("Zlib", r"zlib(?: libpng)?"),
    "unlicense-name": ("Unlicense", r"unlicense"),
    "mpl11-name": ("MPL-1.1", r"(?:mozilla public license|mpl)(?: mpl)? ?(?:version |v ?)?1 1"),
    "mpl-name": ("MPL-2.0", r"(?:mozilla public license|mpl)(?: mpl)? ?(?:version |v ?)?2(?: 0)?"),
    "epl1-name": ("EPL-1.0", r"(?:eclipse public license|epl)(?: epl)? ?(?:version |v ?)?1(?: 0)?"),
    "epl-name": ("EPL-2.0", r"(?:eclipse public license|epl)(?: epl)? ?(?:version |v ?)?2(?: 0)?"),
    "boost-name": ("BSL-1.0", r"(?:boost(?: software)?(?: license)?|bsl)(?: (?:version |v ?)?1(?: 0)?)?"),
    "gfdl12-name": ("GFDL-1.2", r"(?:gnu )?(?:free documentation license|g?fdl)(?: g?fdl)? ?(?:version |v ?)?1 2"),
    "gfdl-name": ("GFDL-1.3", r"(?:gnu )?(?:free documentation license|g?fdl)(?: g?fdl)? ?(?:version |v ?)?1 3"),
    "artistic-name": ("Artistic-2.0", r"artistic(?: license)? (?:version |v ?)?2(?: 0)?"),
    "cc0-name": ("CC0-1.0", r"(?:creative commons )?(?:cc0|cc zero|zero)(?: (?:version |v ?)?1(?: 0)?)?(?: universal)?(?: public domain dedication)?"),
}

# GNU licences: how their names begin, their abbreviation and their versions.
GNU = {"gpl": ("", "1", "2", "3"), "lgpl": ("(?:lesser|library) ", "2.1", "2", "3"), "agpl": ("affero ", "3")}
LATER = r"(?: or)?(?: at your option)?(?: any)? (?:later|newer|higher)(?: versions?)?"
for short, (kind, *versions) in GNU.items():
    name = rf"(?:gnu )?(?:{kind}general public license|{short})(?: gnu)?(?: {short})?"
    terms = rf"(?:.* )?you (?:can|may) (?:redistribute|distribute|copy) .*under the terms of the gnu {kind}general public license"
    foundation = r"(?: as published by the free software foundation(?: inc)?)?"
    PATTERNS[f"{short}-terms"] = terms + foundation
    for v in versions:
        number, spdx = v.replace(".", " "), f"{short.upper()}-{v if '.' in v else v + '.0'}"
        digits, tag = number if "." in v else f"{number}(?: 0)?", short + v.replace(".", "")
        version = rf"(?: ?(?:version |v ?)?{digits})"
        NAMES[f"{tag}-name"] = (spdx, rf"(?:{name}{version}|version {digits} of the {name})(?: only)?")
        NAMES[f"{tag}-later-name"] = (f"{spdx}-or-later", rf"(?:{name}{version}{LATER}|version {digits}{LATER} of the {name}|{name} either version {digits}(?: of the license)?{LATER})")
        PATTERNS[f"{tag}-free"] = rf"{terms}{foundation} (?:either )?version {digits}(?: of the license)?{LATER}"
        PATTERNS[f"{tag}-only"] = rf"{terms}(?: version {digits}(?: only)?{foundation}|{foundation} version {digits}(?: of the license)?(?: only)?)"
        # the wording that the full text of a licence recommends for other programs licenses nothing
        own = r"(?<!gnu-appendix )(?<!gnu-appendix-libraries )"
        RULES += [(f"{spdx}-or-later", f"{own}(?:{tag}-free|{short}-terms version{number.replace(' ', '')}-later)"),
                  (spdx, f"{own}(?:{tag}-only|{short}-terms version{number.replace(' ', '')}-only)")]
        PATTERNS[f"version{number.replace(' ', '')}-later"] = rf"either version {digits} of the license{LATER}"
        PATTERNS[f"version{number.replace(' ', '')}-only"] = rf"(?:only )?version {digits} of the license(?: only)?"

# Creative Commons: each term's long form.
TERMS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
for short in ("by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd"):
    full = " ".join(TERMS[t] for t in short.split())
    for v in ("4.0", "3.0", "2.5", "2.0", "1.0"):
        tag = f"cc {short}" + ("" if v == "4.0" else f" {v}")
        NAMES[tag.replace(" ", "-").replace(".", "") + "-name"] = (
            f"CC-{short.upper().replace(' ', '-')}-{v}",
            rf"(?:cc|creative commons) (?:{short}|{full})(?: license)?(?: (?:cc )?{short})? ?(?:version |v ?)?{v.replace('.', ' ')}(?: (?:international|unported|generic))?(?: public)?")

# What stands before and after the name in a notice. Sentences that deny or condition a licence are none.
NOTICE = (r"^(?!.*\b(?:not|no|none|never|cannot|if|unless|whether|unlike)\b.* (?:under|by|to) )"
          r"(?:(?:.* )?(?:(?:licensed|released|distributed|redistributed|available|provided|published|offered|shared|open sourced|free software)(?: \w+){0,4}? under|(?:covered|governed) by|subject to)|(?:spdx )?license(?: identifier)?(?: is)?)"
          r" (?:both |either )?(?:of )?(?:the |an? )?(?:(?:terms|conditions)(?: and conditions)? of )?(?:both |either )?(?:of )?(?:the |an? )?(.+)$")
MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
AFTER = rf"(?: (?:the license|see|https?|copyright|as (?:described|found|specified|stated)|for (?:details|more)|that can be|which can be|a copy|at your (?:option|choice)$|license(?: md| txt)?$|(?:\d+ )?(?:{MONTHS}) )\b.*)?"
# Between two licences of one notice, but not before "or later".
AND = r" (?:and or|and|or) (?:the )?(?=(?:mit|apache|asl|gnu|l?gpl|agpl|bsd|mpl|mozilla|isc|cc|cc0|creative|boost|zlib|unlicense|epl|eclipse)\b|l?gplv|agplv)"

# Every known sentence contains one of these stems, so other texts need no closer look.
STEMS = r"licen|permission|redistribut|general\s+public|cc[\s-]by|permitted|gpl|mpl|fdl|cc0|creative\s+commons|unencumbered|under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:mit|isc|apache|bsd|\dbsd|new|zlib|boost|epl|asl)\b"

# A mark before white space, but not in "License: MIT" and "v. 2.0"; a line without letters or digits.
SENTENCE_END = r"(?<![.:;])(?!(?<=(?i:license|licence|identifier)):|(?<=[\s(]v)\.)[.:;]+(?:\s+|$)|\n[^\p{L}\p{N}]*\n"
# The same, or any line feed but one before "or later".
LINE_END = SENTENCE_END + r"|\n(?![^\p{L}\p{N}]*(?i:or|at your option|any later)\b)"
# Copyright lines are sentences of their own, also right above the text of a licence.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:(?:copyright|c\)).*\d{4}.*|all rights reserved[^\p{L}\p{N}\n]*)$"


def first_match(text: Column, patterns: dict[str, str]) -> Column:
    """Identifier of the first pattern that the whole text matches, or null."""
    (name, pattern), *rest = patterns.items()
    start = F.when(text.rlike(f"^(?:{pattern})$"), F.lit(name))
    return reduce(lambda case, p: case.when(text.rlike(f"^(?:{p[1]})$"), F.lit(p[0])), rest, start)


def sentence_ids(text: Column, boundary: str) -> Column:
    """Identifiers of the known sentences between boundaries, in order."""
    def normal(sentence: Column) -> Column:
        # without list markers such as "(a)"; those such as "1." are sentences of their own
        plain = F.regexp_replace(F.lower(sentence), r"^[^\p{L}\p{N}]*[a-z0-9]{1,3}\)\s", "")
        plain = F.regexp_replace(plain, r"(?<=\d)\+", " or later")
        return F.regexp_replace(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), r"\blicence", "license")

    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    names = {tag: rf"(?:{name})(?: (?:open source |public |software )?licenses?)?(?: (?:{name}))?{AFTER}" for tag, (_, name) in NAMES.items()}

    def identify(sentence: Column) -> Column:
        named = F.regexp_extract(sentence, NOTICE, 1)
        # a title is a licence's name with the word "license" and nothing before it
        title = F.when(sentence.rlike(r"\blicense\b|^cc0 "), F.regexp_replace(sentence, "^the ", ""))
        notice = F.array_compact(F.transform(F.split(named, AND), lambda n: first_match(n, names)))
        other = F.coalesce(first_match(sentence, PATTERNS), first_match(title, names))
        return (F.when(known[sentence].isNotNull(), F.array(known[sentence]))
                .when(~sentence.rlike(STEMS), F.array().cast("array<string>"))
                .when(F.size(notice) > 0, notice).otherwise(F.array_compact(F.array(other))))

    apart = F.regexp_replace(text, COPYRIGHT_LINE, "\n$0\n")
    return F.flatten(F.transform(F.transform(F.split(apart, boundary), normal), identify))


def licences_in(ids: Column) -> Column:
    """Licences that a notice names or whose rule matches somewhere in the sequence of identifiers."""
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    found = F.array_compact(F.array(*[F.when(line.rlike(f" {rule} "), F.lit(name)) for name, rule in RULES]))
    named = F.create_map(*[F.lit(x) for tag, (name, _) in NAMES.items() for x in (tag, name)])
    return F.when(F.size(ids) > 0, F.array_union(found, F.array_compact(F.transform(ids, lambda i: named[i])))).otherwise(ids)


def scan_licences(documents: DataFrame) -> DataFrame:
    """All columns of documents plus ``licence_sentences`` and ``licences``.

    Sentences end at a full stop, colon or semicolon before white space and at blank
    lines, and a text is read twice: once with other line feeds as white space, for wrapped
    licence texts, and once with all line feeds as sentence ends, for one-line notices
    below unfinished lines.
    ``licence_sentences`` is the longer of the two identifier sequences (ties: the
    first), ``licences`` what either of them matches. Null and empty texts give empty arrays.
    """
    text = F.col("text")
    wrapped, lines = (sentence_ids(text, b) for b in (SENTENCE_END, LINE_END))
    none = F.array().cast("array<string>")
    base = documents.drop("licence_sentences", "licences")
    maybe = F.coalesce(F.lower(text).rlike(STEMS), F.lit(False))
    read = base.withColumn("_wrapped", F.when(maybe, wrapped).otherwise(none)).withColumn("_lines", F.when(maybe, lines).otherwise(none))
    return (read.withColumn("licence_sentences", F.when(F.size("_lines") > F.size("_wrapped"), F.col("_lines")).otherwise(F.col("_wrapped")))
            .withColumn("licences", F.array_sort(F.array_union(licences_in(F.col("_wrapped")), licences_in(F.col("_lines")))))
            .drop("_wrapped", "_lines"))


def document_licences(spark: SparkSession, data_root: str) -> DataFrame:
    """Licences named in every document, with the licence sentences that they follow from."""
    return scan_licences(read_documents(spark, data_root).select("doc_id", "text")).select("doc_id", "licence_sentences", "licences")
