"""License notices in texts, by ordered signature rules on Spark's own functions.

A text becomes its lower-case words with single blanks between.  Only the stretches that
hold the start of a rule's license name or text are searched, and only for such rules.
Where detections overlap, one that lies within another of the same or a higher priority
is dropped.
"""

from __future__ import annotations

import json
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a license by themselves, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, and the forms of the name as a pattern over words.  After optional groups, a pattern
# begins with plain words or with a group of alternatives that do; rules are looked up by these.
LICENSES = [
    ("gpl-2.0", r"(?:gnu )?(?:gpl|general public license)(?: gpl)?(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3.0", r"(?:gnu )?(?:gpl|general public license)(?: gpl)?(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl-2.1", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?2 1"),
    ("lgpl-3.0", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?3(?: 0)?"),
    ("agpl-3.0", r"(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?v?3(?: 0)?"),
    ("gfdl", r"gnu free documentation license"),
    ("apache-1.1", r"apache (?:software )?license(?: version| v)? ?v?1 1"),
    ("apache-2.0", r"apache (?:software )?(?:license(?: version| v)? ?v?2(?: 0)?|version 2(?: 0)?|v?2(?: 0)? license)"),
    ("mit", r"mit license"),
    ("mit-0", r"mit no attribution"),
    ("x11", r"x11 license"),
    ("bsd-2-clause", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd-4-clause", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("isc", r"isc license"),
    ("mpl-1.1", r"(?:mpl|mozilla public license)(?: version| v)? ?v?1 1"),
    ("mpl-2.0", r"(?:mpl|mozilla public license)(?: version| v)? ?v?2 0"),
    ("epl-1.0", r"(?:epl|eclipse public license)(?: version| v)? ?v?1 0"),
    ("epl-2.0", r"(?:epl|eclipse public license)(?: version| v)? ?v?2 0"),
    ("eupl-1.2", r"(?:eupl|european union public licen[cs]e)(?: version| v)? ?v?1 2"),
    ("cddl-1.0", r"common development and distribution license(?: cddl)?(?: version| v)?(?: 1 0)?"),
    ("artistic-2.0", r"artistic license(?: version| v)? ?v?2 0"),
    ("bsl-1.0", r"boost software license(?: version| v)?(?: 1 0)?"),
    ("zlib", r"zlib(?: libpng)? license"),
    ("ofl-1.1", r"(?:sil )?open font license(?: version| v)?(?: 1 1)?"),
    ("odbl-1.0", r"(?:open data commons open database license|open database license)(?: odbl)?(?: v?1 0)?"),
    ("ms-pl", r"microsoft public license"),
    ("postgresql", r"postgresql license"),
    ("psf-2.0", r"python software foundation license(?: version| v)?(?: 2)?"),
    ("unlicense", r"(?:the )?unlicense"),
    ("cc0-1.0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("wtfpl", r"do what the fuck you want to public license"),
    ("afl-3.0", r"academic free license(?: version| v)? ?v?3 0"),
    ("osl-3.0", r"open software license(?: version| v)? ?v?3 0"),
    ("cpl-1.0", r"common public license(?: version| v)?(?: 1 0)?"),
    ("ms-rl", r"microsoft reciprocal license"),
    ("ncsa", r"university of illinois(?: ncsa)? open source license"),
    ("php-3.01", r"php license(?: version| v)? ?v?3 01"),
    ("lppl-1.3c", r"latex project public license(?: version| v)?(?: 1 3c?)?"),
    ("sspl-1.0", r"server side public license(?: version| v)?(?: 1)?"),
    ("busl-1.1", r"business source license(?: version| v)?(?: 1 1)?"),
    ("elastic-2.0", r"elastic license(?: version| v)? ?v?2(?: 0)?"),
    ("pddl-1.0", r"(?:open data commons )?public domain dedication and licen[cs]e"),
    ("odc-by-1.0", r"open data commons attribution license"),
    ("ogl-uk-3.0", r"open government licen[cs]e(?: version| v)? ?v?3 0"),
]
# The Creative Commons licenses: each set of terms in each version.
_TERMS = {"by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s",
          "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
          "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
LICENSES += [(f"cc-{terms.replace(' ', '-')}-{version}",
              f"(?:cc {terms}|creative commons {words})(?: license)?(?: version)? {version.replace('.', ' ')}")
             for terms, words in _TERMS.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]

# How a notice names its license: priority, how sure it is, and the pattern before the name.
FORMS = [
    (1, 1.0, r"spdx license identifier "),
    (2, 0.95, r"(?:is|are) (?:licensed|released|distributed|published|provided|available|covered) "
              r"(?:under|by) (?:the |a )?(?:terms of the )?"),
    (2, 0.9, r"(?:licensed|released|distributed|published|provided|available) under (?:the |a )?(?:terms of the )?"),
    (3, 0.8, r"(?:subject to|according to|see|under) the (?:terms of the )?"),
    (4, 0.6, r""),
]


# Sentences of the licenses themselves, which are often pasted without a name.
_GRANT = "permission is hereby granted free of charge"
_ISC = r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"
_FSF = "general public license as published by the free software foundation"
TEXTS = [
    ("mit", _GRANT + r"(?: to any person obtaining a copy of this software)?(?: and associated documentation files)?"),
    ("bsl-1.0", f"{_GRANT} to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", f"{_GRANT} to any person obtaining a copy of the font software"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", r"neither the name of (?:[^ ]+ ){1,10}may be used to endorse or promote products"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display"),
    ("isc", f"{_ISC} provided that"),
    ("0bsd", _ISC),
    ("gpl-2.0", f"gnu {_FSF} (?:either )?version 2"),
    ("gpl-3.0", f"gnu {_FSF} (?:either )?version 3"),
    ("lgpl-2.1", f"gnu lesser {_FSF} (?:either )?version 2 1"),
    ("lgpl-3.0", f"gnu lesser {_FSF} (?:either )?version 3"),
    ("agpl-3.0", f"gnu affero {_FSF} (?:either )?version 3"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", r"the person who associated a work with this deed has dedicated the work to the public domain"),
]


def _starts(pattern: str) -> list[str]:
    """Strings of which every match of a pattern of names holds one, after a blank."""
    pattern = re.sub(r"^(?:\(\?:[^()]*\)\?)+", "", pattern)
    group = re.match(r"\(\?:((?:[^()]|\([^()]*\))*)\)", pattern)
    # The plain beginning of each alternative, without a last character that is optional.
    return [" " + re.match(r"(?:[a-z0-9 ](?!\?))*", x)[0] for x in (group[1].split("|") if group else [pattern])]


def rules() -> list[dict]:
    """Every license in every form, and the license texts: label, starts, priority, sure, pattern."""
    out = []
    for label, name in LICENSES:
        for priority, sure, lead in FORMS:
            name_or_id = f"(?:{label.replace('-', ' ').replace('.', ' ')}|{name})" if priority == 1 else f"(?:{name})"
            out.append({"label": label, "starts": _starts(lead if priority == 1 else name),
                        "priority": priority, "sure": sure, "pattern": f" {lead}{name_or_id}(?= )"})
    return out + [{"label": label, "starts": _starts(text), "priority": 2, "sure": 0.95, "pattern": f" {text}(?= )"}
                  for label, text in TEXTS]


# A stretch owns the matches that start in its middle; no pattern is longer than its margins.
_STRETCH, _MARGIN = 200, 24
_STARTS = sorted({start for rule in rules() for start in rule["starts"]})
# Those that begin with another one are found by it.
_STARTS = [x for x in _STARTS if not any(x != y and x.startswith(y) for y in _STARTS)]


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(stretch: Column, rule: Column) -> Column:
    """Detections of a rule in a stretch, by words from its start."""
    between = F.split(stretch, rule["pattern"], -1)
    found = F.regexp_extract_all(stretch, rule["pattern"], F.lit(0))
    words = lambda texts: F.aggregate(texts, F.lit(0), lambda total, text: total + _blanks(text))
    start = lambda i: words(F.slice(between, 1, i + 1)) + words(F.slice(found, 1, i))
    return F.transform(found, lambda text, i: F.struct(
        start(i).alias("start"), (start(i) + _blanks(text)).alias("end"), rule["label"].alias("label"),
        rule["priority"].alias("priority"), rule["sure"].alias("sure")))


def _resolved(found: Column) -> Column:
    """Detections that no other one of the same or a higher priority contains."""
    size = lambda x: x["end"] - x["start"]
    beats = lambda other, one: (
        (other["start"] <= one["start"]) & (other["end"] >= one["end"]) & (
            (other["priority"] < one["priority"]) | (other["priority"] == one["priority"]) & (
                (size(other) > size(one)) | (size(other) == size(one)) & (other["label"] < one["label"]))))
    return F.filter(found, lambda one: ~F.exists(found, lambda other: beats(other, one)))


def _detections(stretches: Column) -> Column:
    """All resolved detections of a text that is cut into stretches, each word followed by a blank."""
    table = F.from_json(F.lit(json.dumps(rules())),
                        "array<struct<label:string,starts:array<string>,priority:int,sure:double,pattern:string>>")
    nothing = F.array().cast("array<struct<start:int,end:int,label:string,priority:int,sure:double>>")

    def of_stretch(own: Column, i: Column) -> Column:
        at = i * _STRETCH
        low = F.greatest(at - _MARGIN, F.lit(0))
        before = F.substring_index(F.rtrim(F.get(stretches, i - 1)), " ", -_MARGIN)
        after = F.substring_index(F.rtrim(F.get(stretches, i + 1)), " ", _MARGIN)
        text = F.concat(F.lit(" "), F.concat_ws(" ", before, F.rtrim(own), after), F.lit(" "))
        here = F.flatten(F.transform(F.array(text), lambda stretch: F.when(
            _any_start(stretch), F.flatten(F.transform(
                F.filter(table, lambda rule: F.exists(rule["starts"], lambda start: F.contains(stretch, start))),
                lambda rule: _matches(stretch, rule)))).otherwise(nothing)))
        owned = F.transform(F.array(here), lambda found: F.filter(
            _resolved(found), lambda x: (x["start"] + low >= at) & (x["start"] + low < at + _STRETCH)))
        return F.transform(F.flatten(owned), lambda x: F.struct(
            (x["start"] + low).alias("start"), (x["end"] + low).alias("end"), x["label"].alias("label"),
            x["sure"].alias("sure")))

    return F.flatten(F.transform(stretches, of_stretch))


def _any_start(text: Column) -> Column:
    held = F.lit(False)
    for start in _STARTS:
        held = held | F.contains(text, F.lit(start))
    return held


def detect(docs: DataFrame) -> DataFrame:
    """License notices of every text: doc_id, n_words, phrases and detections.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``phrases`` lists for each of PHRASES in the text its label, number of places, and
    first and last place; ``detections`` the start, end, label and certainty of each
    notice that the rules find.  Places count words from 0, ends are exclusive.  Columns
    other than doc_id and text are ignored.  A null text has no words; repeated rows give
    a row each.
    """
    lowered = F.translate(F.col("text"), string.ascii_uppercase, string.ascii_lowercase)
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(lowered, F.lit("")), _SEPARATORS, " ")), F.lit(" "))
    # A generator makes each row's words once; a projection could be computed again at each use.
    rows = docs.select("doc_id", F.explode(F.array(plain)).alias("words"))
    rows = rows.withColumn("n_words", F.when(F.col("words") == "  ", 0).otherwise(_blanks(F.col("words")) - 1))

    def phrase(text: str, label: str) -> Column:
        parts = F.split("words", f" {text}(?= )", -1)
        return F.when(F.contains("words", F.lit(f" {text} ")), F.flatten(F.transform(F.array(parts), lambda p: F.array(F.struct(
            F.lit(label).alias("label"), (F.size(p) - 1).alias("places"), _blanks(F.element_at(p, 1)).alias("first"),
            (F.col("n_words") - (_blanks(F.element_at(p, -1)) - 1) - len(text.split())).alias("last"))))))

    phrases = F.flatten(F.filter(F.array(*(phrase(*x) for x in PHRASES.items())), lambda x: x.isNotNull()))
    stretches = F.when(_any_start(F.col("words")), F.regexp_extract_all("words", F.lit(f"(?:[^ ]++ ){{1,{_STRETCH}}}+"), F.lit(0)))
    # Cut once as well, so that the time grows with the text and not with its square.
    rows = rows.select("doc_id", F.col("n_words").cast("long").alias("n_words"), phrases.alias("phrases"),
                       F.coalesce(stretches, F.array().cast("array<string>")).alias("cut"))
    rows = rows.select("doc_id", "n_words", "phrases", F.explode(F.array("cut")).alias("stretches"))
    return rows.select("doc_id", "n_words", "phrases", _detections(F.col("stretches")).alias("detections"))
