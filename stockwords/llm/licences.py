"""Licence notices in texts, recognised sentence by sentence.

Known sentences of licences and licence notices have identifiers.  A text's
sentences are normalised and looked up, which turns the text into a short
sequence of identifiers.  Ordered rules name the licence for a sequence: longer
rules come first and take their sentences, so a full licence text is one
finding and not also a finding for its first sentence.

Short notices ("This library is released under the terms of the ISC License") are
put together from a subject with a verb and from a licence's names.  A name that
leaves the licence open, such as "BSD license", gives no finding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentence identifiers and the wording they stand for, as normalised by ``normalise``.
SENTENCES = {
    "apache2-short": "licensed under the apache license version 2 0",
    "apache2-header": "licensed under the apache license version 2 0 the license",
    "apache2-terms": "you may not use this file except in compliance with the license",
    "apache2-copy": "you may obtain a copy of the license at",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation "
                 "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                 "permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
                 "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission",
    "bsd-author": "the name of the author may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "apache2-title": "apache license version 2 0 january 2004",
    "mpl2-title": "mozilla public license version 2 0",
    "epl1-title": "eclipse public license v 1 0",
    "epl2-title": "eclipse public license v 2 0",
    "gpl3-short": "this work is licensed under the gnu general public license version 3",
    "gpl-header": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                  "public license as published by the free software foundation either version 3 of the license or at your "
                  "option any later version",
    "gpl2-header": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                   "public license as published by the free software foundation either version 2 of the license or at your "
                   "option any later version",
    "mpl2-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-nd": "licensed under cc by nd 4 0",
    "cc0": "released under cc0 1 0",
    "reserved": "all rights reserved",
}


def gnu_names(name: str, letters: str, version: str) -> tuple[list[str], list[str]]:
    """What notices call one version of a GNU licence: that version only, and that or any later one."""
    number = version.removesuffix(" 0")
    versions = [f"{mark}{n}" for n in {number, f"{number} 0" if " " not in number else number} for mark in ("version ", "v", "v ", "")]
    short = [f"{gnu}{letters}{gap}{v}" for gnu in ("", "gnu ") for gap in ("", " ") for v in versions]
    only = [f"{name} {v}" for v in versions] + short
    published = "as published by the free software foundation"
    later = [f"{n}{end}" for n in only for end in (" or later", " or any later version", " or at your option any later version")]
    later += [f"{n}+" for n in only]
    later += [f"{name} {published} either version {number}{of} or at your option any later version" for of in ("", " of the license")]
    only += [f"{n} only" for n in only] + [f"{name} version {number} {published}"]
    only += [f"{name} {published} version {number}{of}" for of in ("", " of the license", " of the license only")]
    return only, later


GNU = {
    "gpl2": ("GPL-2.0", gnu_names("gnu general public license", "gpl", "2 0")),
    "gpl3": ("GPL-3.0", gnu_names("gnu general public license", "gpl", "3 0")),
    "lgpl2": ("LGPL-2.0", gnu_names("gnu library general public license", "lgpl", "2 0")),
    "lgpl21": ("LGPL-2.1", gnu_names("gnu lesser general public license", "lgpl", "2 1")),
    "lgpl3": ("LGPL-3.0", gnu_names("gnu lesser general public license", "lgpl", "3 0")),
    "agpl3": ("AGPL-3.0", gnu_names("gnu affero general public license", "agpl", "3 0")),
}

# Sentence identifier, licence and the names that short notices give it.
NAMES = [
    ("mit-licensed", "MIT", ["mit license", "mit", "mit x11 license", "expat license", "mit open source license"]),
    ("apache2-header", "Apache-2.0", ["apache license version 2 0 the license"]),
    ("apache2-short", "Apache-2.0", ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache license v2",
                                     "apache license version 2", "apache 2 0 license", "apache 2 0", "apache 2 license", "apache v2 0 license",
                                     "apache software license version 2 0", "apache software license 2 0"]),
    ("bsd2-short", "BSD-2-Clause", ["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "2 clause bsd", "simplified bsd license",
                                    "freebsd license", "two clause bsd license", "bsd 2 clause simplified license"]),
    ("bsd3-short", "BSD-3-Clause", ["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "3 clause bsd", "new bsd license",
                                    "modified bsd license", "revised bsd license", "three clause bsd license",
                                    "bsd 3 clause new or revised license"]),
    ("isc-short", "ISC", ["isc license", "isc"]),
    ("0bsd-short", "0BSD", ["0bsd license", "0bsd", "zero clause bsd license", "bsd zero clause license"]),
    ("unlicense-short", "Unlicense", ["unlicense", "unlicense license"]),
    ("mpl2-short", "MPL-2.0", ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license v2 0",
                               "mozilla public license 2 0", "mpl 2 0", "mpl 2 0 license", "mpl v2 0", "mplv2"]),
    *((f"epl{n}-short", f"EPL-{n}.0", [f"eclipse public license {mark}{n} 0" for mark in ("", "v", "v ", "version ")]
       + [f"epl {n} 0", f"epl {n} 0 license", f"epl v{n} 0"]) for n in (1, 2)),
    *((f"cc-{letters.replace(' ', '-')}", f"CC-{letters.upper().replace(' ', '-')}-4.0",
       [f"cc {letters} 4 0", f"cc {letters} 4 0 license", f"creative commons {words} 4 0 international license",
        f"creative commons {words} 4 0 license", f"creative commons {words} 4 0 international"])
      for letters, words in [("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"),
                             ("by nd", "attribution noderivatives"), ("by nc sa", "attribution noncommercial sharealike"),
                             ("by nc nd", "attribution noncommercial noderivatives")]),
    ("cc0", "CC0-1.0", ["cc0 1 0", "cc0", "cc0 license", "cc0 1 0 license", "cc0 1 0 universal", "creative commons zero v1 0 universal license"]),
    *((f"{name}-short", f"{licence}-only", only) for name, (licence, (only, _)) in GNU.items()),
    *((f"{name}-later", f"{licence}-or-later", later) for name, (licence, (_, later)) in GNU.items()),
]
SENTENCES = {name: f"licensed under the {names[0]}" for name, _, names in NAMES} | SENTENCES

# Licence and the sentence identifiers it needs, in this order; the first rule that fits takes them.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-author")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense",)),
    # The full texts end with a model notice, which is no grant of its own.
    ("GPL-2.0-only", ("gpl2-title", "gpl2-header")),
    ("GPL-3.0-only", ("gpl3-title", "gpl-header")),
    ("LGPL-2.1-only", ("lgpl21-title", "lgpl21-later")),
    ("AGPL-3.0-only", ("agpl3-title", "agpl3-later")),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("Apache-2.0", ("apache2-title",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("EPL-1.0", ("epl1-title",)),
    ("EPL-2.0", ("epl2-title",)),
    ("Apache-2.0", ("apache2-header", "apache2-terms", "apache2-copy")),
    ("Apache-2.0", ("apache2-header", "apache2-terms")),
    ("Apache-2.0", ("apache2-header",)),
    ("Apache-2.0", ("apache2-short",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("GPL-3.0-or-later", ("gpl-header",)),
    ("GPL-2.0-or-later", ("gpl2-header",)),
    ("MPL-2.0", ("mpl2-header",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    ("CC0-1.0", ("cc0",)),
    ("All-rights-reserved", ("reserved",)),
]
RULES += [(licence, (name,)) for name, licence, _ in NAMES if (licence, (name,)) not in RULES]

IDS = {wording: name for name, wording in SENTENCES.items()}
IDS |= {wording.replace("modify and or distribute", "modify and distribute").replace("acknowledgement", "acknowledgment"): name
        for wording, name in IDS.items()}
THINGS = ("program", "software", "library", "project", "work", "code", "source code", "file", "package", "module", "repository", "tool",
          "document", "documentation", "application", "app", "plugin", "extension", "framework", "script", "website", "crate", "gem",
          "dataset", "data", "model", "content", "text", "book", "article", "program and the accompanying materials")
VERBS = ("licensed", "released", "distributed", "published", "available", "made available", "provided", "open source software licensed",
         "open source and available", "free software you can redistribute it and or modify it", "open sourced", "open source",
         "free software licensed", "free software released", "free software you may redistribute it and or modify it")
HEADS = {f"{subject}{verb}" for verb in VERBS for subject in (
    "", "it is ", "code is ", *(f"{which} {thing} {be} " for which in ("this", "the") for thing in THINGS for be in ("is", "are")))}
NAME_IDS = {f"{terms}{name}": found for found, _, names in NAMES for name in names
            for terms in ("", "the ", "a ", "an ", "terms of the ", "the terms of the ", "the terms of ", "the terms and conditions of the ")}
SPDX_IDS = {f"spdx license identifier {tag.lower().replace('-', ' ').replace('.', ' ')}": name for name, licence, _ in reversed(NAMES)
            for tag in (licence, licence.removesuffix("-only"), licence.replace("-or-later", "+"))}
KEYWORD = re.compile(r"licen[sc]e|reserved|permi|redistribut|cc0|advertising|unencumbered|"
                     r"under\W+(?:(?:the|terms|and|conditions|of|an?)\W+)*(?:gnu|[al]?gpl|mpl|apache|.{0,12}bsd|creative|mit|isc|epl|cc)", re.IGNORECASE)  # every known sentence has one
TAIL = re.compile(r" (?:see|which|a copy of which|as found in|found in|available at|https?|for details)\b.*")  # where to read the licence
HOLDER = re.compile(r"neither\s+the\s+names?\s+of\s.{1,300}?\snor\s+(?:the\s+)?names?\s+of\s+(?:\w+\s+)?contributors", re.IGNORECASE | re.DOTALL)
FREE_SOFTWARE = re.compile(r"^[^\n.;:]{1,60}? is free software\b", re.IGNORECASE | re.MULTILINE)
SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+")
COMMENT_MARK = re.compile(r"^[ \t]*(?:[#*;%]+|//+|/\*+|<!--|--)[ \t]*", re.MULTILINE)
MOST_LINES = 12  # lines that one wrapped sentence may span


def normalise(sentence: str) -> str:
    """Lower-case words and numbers, one space between them, with the American spelling of license."""
    return " ".join(re.findall(r"[^\W_]+\+?", sentence.lower())).replace("licence", "license")


def look_up(sentence: str) -> tuple[str | None, bool]:
    """Identifier of a normalised sentence, and whether a longer known one may begin with it."""
    found, longer = IDS.get(sentence) or SPDX_IDS.get(sentence), sentence in PREFIXES
    head, under, name = sentence.partition(" under ")
    if under and head in HEADS:
        found, longer = found or NAME_IDS.get(TAIL.sub("", name)), longer or name in NAME_PREFIXES
    return found, longer


def sentence_ids(text: str | None) -> list[str]:
    """Identifiers of the known sentences of ``text``, in order.

    A sentence may be part of a line or wrap over several; comment marks at the
    start of lines are ignored.
    """
    if not text or not KEYWORD.search(text):
        return []
    text = HOLDER.sub("Neither the name of the copyright holder nor the names of its contributors", COMMENT_MARK.sub("", text))
    text = FREE_SOFTWARE.sub("This program is free software", text)
    parts = [normalise(part) for line in text.split("\n") for part in SENTENCE_END.split(line)]
    parts = [part for part in parts if part]
    found, i = [], 0
    while i < len(parts):
        joined, best = "", None
        for j in range(i, min(i + MOST_LINES, len(parts))):
            joined = f"{joined} {parts[j]}".strip()
            name, longer = look_up(joined)
            if name:
                best = name, j
            if not longer:
                break
        if best:
            found.append(best[0])
            i = best[1]
        i += 1
    return found


def prefixes(sentences: Iterable[str]) -> set[str]:
    return {" ".join(words[:n]) for words in map(str.split, sentences) for n in range(1, len(words) + 1)}


PREFIXES = prefixes([*IDS, *SPDX_IDS, *(f"{head} under" for head in HEADS)])
NAME_PREFIXES = prefixes(NAME_IDS)


def in_order(places: list[list[int]]) -> Iterator[list[int]]:
    """Rising places, one from each of the sorted lists; no place is taken twice."""
    later = [iter(column) for column in places[1:]]
    for first in places[0]:
        found = [first]
        for column in later:
            place = next((place for place in column if place > found[-1]), None)
            if place is None:
                return
            found.append(place)
        yield found


def match_rules(ids: list[str]) -> tuple[list[str], list[str]]:
    """Licences found in a sequence of identifiers, and the identifiers no rule explains."""
    free = {name: [i for i, other in enumerate(ids) if other == name] for name in set(ids)}
    licences = set()
    for licence, wanted in RULES:
        taken = {place for found in in_order([free.get(name, []) for name in wanted]) for place in found}
        if taken:
            licences.add(licence)
            free |= {name: [place for place in free[name] if place not in taken] for name in wanted}
    return sorted(licences), [ids[i] for i in sorted(place for places in free.values() for place in places)]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, licences, sentences (identifiers in order) and unmatched, for every document.

    Null and empty texts and texts without a known sentence have empty lists.
    """
    @F.pandas_udf("licences array<string>, sentences array<string>, unmatched array<string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for ids in map(sentence_ids, texts):
            licences, left = match_rules(ids)
            rows.append((licences, ids, left))
        return pd.DataFrame(rows, columns=["licences", "sentences", "unmatched"])

    return docs.select(F.col(id_col), found(text_col).alias("_found")).select(id_col, "_found.*")
