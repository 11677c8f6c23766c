"""Recognise licences by their sentences.

A text is cut at sentence ends and line ends, and the normalised parts are looked up, alone and
joined with those after them, among known licence sentences.  What remains is a short sequence
of sentence identifiers, in text order, with gaps where other text stands.  Ordered rules name
the licence that a sequence of identifiers stands for; earlier rules take their sentences first,
so a full licence text is not also reported as a mere mention.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known licence sentences, normalised: lower case, words separated by one space.
SENTENCES = {
    "released under the mit license": "mit-mention",
    "licensed under the mit license": "mit-mention",
    "this project is licensed under the mit license": "mit-mention",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-2-mention",
    "licensed under the apache license version 2 0 the license": "apache-2-grant",
    "you may not use this file except in compliance with the license": "apache-condition",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl-3-mention",
    "licensed under the gnu general public license version 3": "gpl-3-mention",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement":
        "bsd-advertising",
    "neither the name may be used to endorse or promote products derived from this software without specific prior "
    "written permission": "bsd-endorsement",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-grant",
    "the contents of this file are subject to the mozilla public license version 1 1 the license": "mpl-1-1-grant",
    "licensed under cc by nc 4 0": "cc-by-nc-4-mention",
    "licensed under cc by 4 0": "cc-by-4-mention",
    "licensed under cc by sa 4 0": "cc-by-sa-4-mention",
}

SENTENCES |= {f"you may obtain a copy of the license at {scheme} www {place}": "apache-copy"
              for scheme in ("http", "https") for place in ("apache org licenses license 2 0", "mozilla org mpl")}

#: GNU licences: name, identifier, what their notices call them, and version.
_GNU = [("GPL-2.0", "gpl-2", "general", "2"), ("GPL-3.0", "gpl-3", "general", "3"),
        ("LGPL-2.0", "lgpl-2", "library general", "2"), ("LGPL-2.1", "lgpl-2-1", "lesser general", "2 1"),
        ("LGPL-3.0", "lgpl-3", "lesser general", "3"), ("AGPL-3.0", "agpl-3", "affero general", "3")]
_PUBLISHED = "as published by the free software foundation"
for _, _key, _called, _version in _GNU:
    for _subject in ("", "this program is free software ", "this library is free software "):
        _terms = f"{_subject}you can redistribute it and or modify it under the terms of the gnu {_called} public license"
        SENTENCES |= {
            f"{_terms} {_PUBLISHED} either version {_version} of the license or at your option any later version":
                f"{_key}-or-later-grant",
            f"{_terms} {_PUBLISHED} version {_version} of the license": f"{_key}-only-grant",
            f"{_terms} version {_version} {_PUBLISHED}": f"{_key}-only-grant",
        }

#: Headings of full licence texts: what they say, and the name of the licence.
_TITLES = {
    "apache license version 2 0 january 2004": "Apache-2.0",
    "mozilla public license version 2 0": "MPL-2.0",
    "gnu general public license version 2 june 1991": "GPL-2.0-only",
    "gnu general public license version 3 29 june 2007": "GPL-3.0-only",
    "gnu library general public license version 2 june 1991": "LGPL-2.0-only",
    "gnu lesser general public license version 2 1 february 1999": "LGPL-2.1-only",
    "gnu lesser general public license version 3 29 june 2007": "LGPL-3.0-only",
    "gnu affero general public license version 3 19 november 2007": "AGPL-3.0-only",
}
SENTENCES |= {title: f"{name} title" for title, name in _TITLES.items()}
SENTENCES["this is free and unencumbered software released into the public domain"] = "unlicense-grant"

#: Names that a line ``SPDX-License-Identifier`` can give; GNU licences also go by older forms.
_NAMED = {name: name for name in (
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0",
    "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "ISC", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib")}
for _name, _, _, _ in _GNU:
    _NAMED |= {f"{_name}-only": f"{_name}-only", _name: f"{_name}-only",
               f"{_name}-or-later": f"{_name}-or-later", f"{_name}+": f"{_name}-or-later"}
SENTENCES |= {f"spdx license identifier {' '.join(re.findall('[a-z0-9]+', name.lower()))}": f"{name} named"
              for name in sorted(set(_NAMED.values()))}

#: Licences by the sentence identifiers that stand for them, in the order they are tried; None is a gap.
RULES = [
    *[(name, (f"{name} named",)) for name in sorted(set(_NAMED.values()))],
    *[(name, (f"{name} title",)) for name in _TITLES.values()],
    ("Unlicense", ("unlicense-grant",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-grant", "apache-condition", "apache-copy")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", None, "bsd-endorsement")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-2-grant",)),
    ("MPL-1.1", ("mpl-1-1-grant", "apache-condition", "apache-copy")),
    ("MPL-1.1", ("mpl-1-1-grant",)),
    *[(f"{name}-{extent}", (f"{key}-{extent}-grant",)) for name, key, _, _ in _GNU for extent in ("or-later", "only")],
    ("MIT", ("mit-mention",)),
    ("Apache-2.0", ("apache-2-mention",)),
    ("Apache-2.0", ("apache-2-grant",)),
    ("GPL-3.0-only", ("gpl-3-mention",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-mention",)),
    ("CC-BY-4.0", ("cc-by-4-mention",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-mention",)),
]

#: The sample notices at the end of full licence texts, by their headings.
_SAMPLES = {f"{name}-only title": f"{key}-or-later-grant" for name, key, _, _ in _GNU}

#: Every known sentence holds one of these; texts without them need no further look.
CLUES = ("licen", "permi", "copyright", "redistribut", "unencumbered")
UNKNOWN = "unknown"

_PART_END = re.compile(r"(?<=[.!?:;])\s+|\n")
_NOT_WORD = re.compile(r"[\W_]+")
_NUMBERING = re.compile(r"^(?:(?:\d+|[a-z]|[ivx]+)(?: |$))+")
#: The clauses that name the holder, whose name may be anything but the start of another such clause.
_HOLDER = re.compile(
    r"\bneither\W+the\W+names?\W+of\b(?:(?!\bneither\W+the\W+name).)+?\bmay\W+be\W+used\W+to\W+endorse\b"
    r"|\bthe\W+names?\W+of\b(?:(?!\bthe\W+names?\b).)+?\bmay\W+not\W+be\W+used\W+to\W+endorse\b", re.DOTALL | re.IGNORECASE)
_IDENTIFIER = re.compile(r"\bSPDX-License-Identifier:[ \t]*([^\n]+)", re.IGNORECASE)

_BY_FIRST_WORD: dict[str, list[str]] = {}
for _sentence in SENTENCES:
    _BY_FIRST_WORD.setdefault(_sentence.split(" ", 1)[0], []).append(_sentence)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licences that every document names or contains.

    Returns one row per row of ``docs``: the id column, ``licenses`` (sorted names), ``sentences``
    (identifiers of licence sentences in text order, ``unknown`` for a sentence that speaks of a
    licence but is not known) and ``n_unmatched`` (sentences that no rule took).  NULL and empty
    texts have none.  Repeated rows get equal results.  Other columns are ignored.
    """
    scan = F.pandas_udf(_scan, "licenses array<string>, sentences array<string>, n_unmatched long")
    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("_found")).select(id_col, "_found.*")


def sentence_ids(text: str) -> list[str | None]:
    """Identifiers of the text's sentences; None stands for other text in between.

    A sentence may be wrapped over lines, or stand on a line of its own without a full stop.  List
    numbers and lines without words are no text.
    """
    found: list[str | None] = []
    if not any(clue in text.lower() for clue in CLUES):
        return found
    text = _HOLDER.sub("neither the name may be used to endorse", _IDENTIFIER.sub(_identifiers, text))
    parts = [part for part in map(_normalised, _PART_END.split(text)) if part]
    at = 0
    while at < len(parts):
        part = _NUMBERING.sub("", parts[at])
        name, taken = _known(part, parts, at + 1)
        if not name and ("licens" in part or "copyright" in part):
            name = UNKNOWN
        if name or (part and found and found[-1]):
            found.append(name)
        at += taken
    return found


def _identifiers(line: re.Match) -> str:
    """A line for each licence that an identifier line names, as in ``MIT OR GPL-2.0+``."""
    names = [_NAMED[word] for word in re.findall(r"[\w.+-]+", line[1]) if word in _NAMED]
    return "\n".join(f"SPDX-License-Identifier {name}" for name in names) or line[0]


def _known(said: str, parts: list[str], after: int) -> tuple[str | None, int]:
    """The longest known sentence made of ``said`` and the parts after it, and how many parts it takes."""
    name, taken, read = None, 1, 1
    likely = _BY_FIRST_WORD.get(said.split(" ", 1)[0], [])
    while likely:
        if said in SENTENCES:
            name, taken = SENTENCES[said], read
        likely = [sentence for sentence in likely if sentence.startswith(said + " ")]
        if after == len(parts):
            break
        said, after, read = f"{said} {parts[after]}", after + 1, read + 1
    return name, taken


def match_rules(ids: list[str | None]) -> tuple[list[str], int]:
    """Licences of a sequence of sentence identifiers, and how many no rule took.

    A full licence text ends with a sample notice for its users, which grants nothing.
    """
    left, licenses = list(ids), set()
    for at, name in enumerate(left):
        if sample := _SAMPLES.get(name):
            left[at:] = [None if other == sample else other for other in left[at:]]
    for name, rule in RULES:
        for at in range(len(left) - len(rule) + 1):
            if tuple(left[at:at + len(rule)]) == rule:
                licenses.add(name)
                left[at:at + len(rule)] = [None] * len(rule)
    return sorted(licenses), sum(x is not None for x in left)


def _normalised(sentence: str) -> str:
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        ids = sentence_ids(text or "")
        licenses, unmatched = match_rules(ids)
        rows.append((licenses, [i for i in ids if i], unmatched))
    return pd.DataFrame(rows, columns=["licenses", "sentences", "n_unmatched"])
