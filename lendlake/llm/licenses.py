"""License notices in texts, by ordered signature rules.

One family of notice forms per license, and signatures of license texts that do
not name themselves, each run only on texts that hold its keyword. Notices may
be wrapped over lines and comment markers. Of overlapping finds the
rule of higher priority wins, and a find inside another's interval is dropped.
Three base phrases are counted word by word beside the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.common import text_slices

#: Words of a base phrase and its label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: SPDX-style label, the keyword that gates its rules, and how notices write the license's name.
LICENSES = (
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?1\.1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e,? (?:version |v\.? ?)?2(?:\.0)?"),
    ("mit", "mit", r"(?:the )?mit(?:[ /-]x11)?(?: \(expat\))? licen[cs]e"),
    ("mit-0", "mit", r"mit no attribution(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:2-clause|two-clause|simplified|freebsd) bsd licen[cs]e|bsd[ -]2[ -]clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:3-clause|three-clause|new|modified|revised) bsd licen[cs]e|bsd[ -]3[ -]clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:4-clause|four-clause|original|old) bsd licen[cs]e|bsd[ -]4[ -]clause(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"zero[ -]clause bsd(?: licen[cs]e)?|0bsd"),
    ("gpl-1.0", "gpl|general public", r"(?:gnu )?(?:general public licen[cs]e|gpl),?(?: as published by the free software foundation[;,]?(?: either)?)? ?(?:version |v\.? ?)?1(?:\.0)?"),
    ("gpl-2.0", "gpl|general public", r"(?:gnu )?(?:general public licen[cs]e|gpl),?(?: as published by the free software foundation[;,]?(?: either)?)? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("gpl-3.0", "gpl|general public", r"(?:gnu )?(?:general public licen[cs]e|gpl),?(?: as published by the free software foundation[;,]?(?: either)?)? ?(?:version |v\.? ?)?3(?:\.0)?"),
    ("lgpl-2.0", "lgpl|general public", r"(?:gnu )?(?:library general public licen[cs]e|lgpl),?(?: as published by the free software foundation[;,]?(?: either)?)? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("lgpl-2.1", "lgpl|general public", r"(?:gnu )?(?:lesser general public licen[cs]e|lgpl),?(?: as published by the free software foundation[;,]?(?: either)?)? ?(?:version |v\.? ?)?2\.1"),
    ("lgpl-3.0", "lgpl|general public", r"(?:gnu )?(?:lesser general public licen[cs]e|lgpl),?(?: as published by the free software foundation[;,]?(?: either)?)? ?(?:version |v\.? ?)?3(?:\.0)?"),
    ("agpl-3.0", "agpl|general public", r"(?:gnu )?(?:affero general public licen[cs]e|agpl),?(?: as published by the free software foundation[;,]?(?: either)?)? ?(?:version |v\.? ?)?3(?:\.0)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e(?:,? version 1\.[123])?"),
    ("mpl-1.1", "mpl|mozilla", r"(?:mozilla public licen[cs]e|mpl),? ?(?:version |v\.? ?)?1\.1"),
    ("mpl-2.0", "mpl|mozilla", r"(?:mozilla public licen[cs]e|mpl),? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("epl-1.0", "epl|eclipse", r"(?:eclipse public licen[cs]e|epl)(?: -)?,? ?(?:version |v\.? ?)?1(?:\.0)?"),
    ("epl-2.0", "epl|eclipse", r"(?:eclipse public licen[cs]e|epl)(?: -)?,? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("cddl-1.0", "cddl|common development", r"(?:common development and distribution licen[cs]e|cddl)(?:,? ?(?:version |v\.? ?)?1(?:\.0)?)?"),
    ("eupl-1.2", "eupl|european union", r"(?:european union public licen[cs]e|eupl),? ?(?:version |v\.? ?)?1\.2"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e,? ?(?:version |v\.? ?)?1(?:\.0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e,? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?:,? ?(?:-|version |v\.? ?)? ?1(?:\.0)?)?"),
    ("busl-1.1", "business source", r"business source licen[cs]e(?:,? ?(?:version |v\.? ?)?1\.1)?"),
    ("isc", "isc", r"(?:the )?isc licen[cs]e"),
    ("zlib", "zlib", r"(?:the )?zlib(?:/libpng)? licen[cs]e"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl|what the fuck", r"wtfpl|do what the fuck you want to public licen[cs]e"),
    ("postgresql", "postgresql", r"(?:the )?postgresql licen[cs]e"),
    ("psf-2.0", "python", r"python software foundation licen[cs]e(?:,? ?(?:version |v\.? ?)?2(?:\.0)?)?"),
    ("php-3.01", "php", r"(?:the )?php licen[cs]e(?:,? ?(?:version |v\.? ?)?3\.01)?"),
    ("ruby", "ruby", r"(?:the )?ruby licen[cs]e"),
    ("openssl", "openssl", r"(?:the )?openssl licen[cs]e"),
    ("ofl-1.1", "sil open font|ofl", r"(?:sil open font licen[cs]e|ofl),? ?(?:version |v\.? ?)?1\.1"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[cs]e(?:,? ?(?:version |v\.? ?)?1(?:\.0)?)?"),
    ("odc-by-1.0", "data commons", r"open data commons attribution licen[cs]e"),
    ("cc0-1.0", "cc0|creative commons", r"(?:cc0|creative commons zero)(?: ?1\.0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc|creative commons", r"(?:cc[ -]by[ -]nc[ -]nd|creative commons attribution[ -]non-?commercial[ -]no-?deriv(?:ative)?s)(?:[ -][1-4]\.[05])?"),
    ("cc-by-nc-sa", "cc|creative commons", r"(?:cc[ -]by[ -]nc[ -]sa|creative commons attribution[ -]non-?commercial[ -]share-?alike)(?:[ -][1-4]\.[05])?"),
    ("cc-by-nc", "cc|creative commons", r"(?:cc[ -]by[ -]nc|creative commons attribution[ -]non-?commercial)(?:[ -][1-4]\.[05])?"),
    ("cc-by-nd", "cc|creative commons", r"(?:cc[ -]by[ -]nd|creative commons attribution[ -]no-?deriv(?:ative)?s)(?:[ -][1-4]\.[05])?"),
    ("cc-by-sa", "cc|creative commons", r"(?:cc[ -]by[ -]sa|creative commons attribution[ -]share-?alike)(?:[ -][1-4]\.[05])?"),
    ("cc-by", "cc|creative commons", r"(?:cc[ -]by|creative commons attribution)(?:[ -][1-4]\.[05])?"),
    ("proprietary", "proprietary", r"proprietary licen[cs]e|proprietary and confidential"),
    ("public-domain", "public domain", r"public domain"),
)

#: What every notice by SPDX id holds; the id itself need not hold the license's keyword.
SPDX = "spdx-license-identifier"

#: The forms in which a notice names a license, surest first: priority, confidence, pattern around the name.
FORMS = (
    (5, 1.0, r"spdx-license-identifier: ?{label}(?:-only|-or-later)?"),
    (4, 0.95, r"(?:licen[cs]ed|released|distributed|published|available|made available|provided)(?: to you)?(?: by [^.\n]{{1,40}})? under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})"),
    (3, 0.9, r"(?:subject to|governed by|covered by|see|under) (?:the )?(?:terms of )?(?:the )?(?:{name})"),
    (2, 0.85, r"licen[cs]e: ?(?:{name})"),
    (1, 0.7, r"(?<![a-z0-9])(?:{name})(?![a-z0-9])"),
)


BSD = r"redistribution and use in source and binary forms"
#: Sentences of the license texts themselves: label, keyword, pattern. Of two that start alike the longer wins.
TEXTS = (
    ("mit", "hereby granted", r"permission is hereby granted, free of charge(?:, to any person obtaining a copy)?"),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("ofl-1.1", "font software", r"permission is hereby granted, free of charge, to any person obtaining a copy of the font software"),
    ("0bsd", "hereby granted", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "hereby granted", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("postgresql", "written agreement", r"permission to use, copy, modify,? and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"),
    ("bsd-2-clause", "redistribution", BSD),
    ("bsd-3-clause", "redistribution", BSD + r"(?:(?!all advertising materials)[\s\S]){0,2000}?(?:neither the names? of|may not be used to endorse)"),
    ("bsd-4-clause", "redistribution", BSD + r"[\s\S]{0,2000}?all advertising materials mentioning"),
    ("zlib", "held liable", r"without any express or implied warranty. in no event will the authors? be held liable"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("cc0-1.0", "this deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("artistic-1.0", "verbatim", r"verbatim copies of the source form of the standard version of this package"),
    ("artistic-2.0", "establishes", r"this license establishes the terms under which a given free software package may be copied"),
    ("ruby", "verbatim", r"verbatim copies of the source form of the software without restriction"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("busl-1.1", "non-production", r"redistribute, and make non-production use of the licensed work"),
    ("proprietary", "prohibited", r"unauthori[sz]ed copying of this file, via any medium,? is strictly prohibited"),
)
#: A gap between words: white space, and comment markers after it. It never gives back what it took.
SPACED = r"\s[\s*#/;%!>|-]*+"


class Rule(NamedTuple):
    priority: int
    confidence: float
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern


class Find(NamedTuple):
    start: int
    end: int
    label: str
    confidence: float


def signature(pattern: str) -> re.Pattern:
    """Compile a pattern in which every space stands for any gap."""
    gaps = re.sub(r"\[ ([^\]]+)\]", lambda m: f"(?:[{m[1]}]| )", pattern)
    return re.compile(gaps.replace(" ", f"(?:{SPACED})"))


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """Every form of every license, highest priority first, then in the order of the tables."""
    made = [
        Rule(priority, confidence, label, (SPDX,) if SPDX in form else tuple(keyword.split("|")), signature(form.format(label=re.escape(label), name=name)))
        for priority, confidence, form in FORMS
        for label, keyword, name in LICENSES
    ]
    made += [Rule(4, 0.95, label, (keyword,), signature(pattern)) for label, keyword, pattern in TEXTS]
    return sorted(made, key=lambda rule: -rule.priority)


@lru_cache(maxsize=1)
def keywords() -> frozenset[str]:
    """Every keyword of every rule; texts without one need no rule."""
    return frozenset(k for rule in rules() for k in rule.keywords)


def scan(text: str) -> list[Find]:
    """License finds in a lower-cased text, by start; overlaps go to the rule that comes first.

    Among rules of one priority a longer find replaces those inside it.
    """
    present = {k for k in keywords() if all(word in text for word in k.split())}
    if not present:
        return []
    taken: list[tuple[int, Find]] = []
    for rule in rules():
        if not any(k in present for k in rule.keywords):
            continue
        for match in rule.pattern.finditer(text):
            find = Find(*match.span(), rule.label, rule.confidence)
            overlaps = [t for t in taken if t[1].start < find.end and find.start < t[1].end]
            inner = [t for t in overlaps if t[0] == rule.priority and find.start <= t[1].start and t[1].end <= find.end]
            longer = all(find.end - find.start > t[1].end - t[1].start for t in inner)
            if len(inner) == len(overlaps) and longer:
                taken = [t for t in taken if t not in inner]
                taken.append((rule.priority, find))
    return sorted(find for _, find in taken)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and leave every other character."""
    return text.encode().lower().decode()


@lru_cache(maxsize=1)
def base_patterns() -> list[tuple[list[str], re.Pattern, str]]:
    inside = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
    return [
        (phrase.split(), re.compile(f"(?<!{inside}){GAP.join(phrase.split())}(?!{inside})"), label)
        for phrase, label in BASE_PHRASES.items()
    ]


def base_places(text: str) -> list[tuple[int, str]]:
    """First word and label of each base phrase in a lower-cased text, words counted from 0."""
    found = sorted(
        (m.start(), label)
        for words, pattern, label in base_patterns() if all(w in text for w in words)
        for m in pattern.finditer(text)
    )
    places, word, at = [], 0, 0
    for start, label in found:
        word += sum(1 for _ in WORD.finditer(text, at, start))
        at = start
        places.append((word, label))
    return places


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``license`` struct to every row, replacing a column of that name.

    Fields: ``n_words``; ``places`` (word, label) of the base phrases; ``finds``
    (start, end, label, confidence; characters) of the rules. Only A-Z are
    lower-cased. Null and empty texts have no words and no finds.
    """
    schema = "struct<n_words:long,places:array<struct<word:long,label:string>>,finds:array<struct<start:long,end:long,label:string,confidence:double>>>"
    shape = pa.struct([
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
        ("finds", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())]))),
    ])

    def read(text: str | None) -> dict:
        low = lower_ascii(text or "")
        return {
            "n_words": len(WORD.findall(low)),
            "places": [{"word": w, "label": label} for w, label in base_places(low)],
            "finds": [find._asdict() for find in scan(low)],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = pa.array([read(t) for t in part.column("text").to_pylist()], shape)
            yield pa.RecordBatch.from_arrays([part.column("rest"), found], ["rest", "license"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "license"]
    rows = docs.select(F.struct(*rest).alias("rest"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(run, f"rest {rows.schema['rest'].dataType.simpleString()}, license {schema}").select("rest.*", "license")
