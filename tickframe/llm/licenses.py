"""Licence recognition by sentence rules.

Sentences of a text are normalised and mapped to identifiers of sentences known
from licences and licence notices.  The sequence of identifiers is then read
against an ordered list of rules: at each place the first rule whose sentences
follow one another there names the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import ship_package
from tickframe.sources.tables import read_table

#: Identifier and pattern of a normalised sentence: lower-case words and
#: numbers, single spaces.  A sentence has an identifier for each pattern that
#: occurs; of patterns that begin at the same place the first counts.
SENTENCES = (
    ("apache-2", r"apache license,? version 2(?: 0)?"),
    ("apache-2-text", r"you may not use this file except in compliance with the license"),
    ("agpl", r"(?:gnu )?affero general public license(?: version (\d))?|\bagpl(?: ?v?(\d))?"),
    ("lgpl", r"gnu (?:lesser|library) general public license(?: version (\d(?: 1)?))?|\blgpl(?: ?v?(\d(?: 1)?))?"),
    ("gpl", r"gnu general public license(?: version (\d))?|\bgpl(?: ?v?(\d))?"),
    ("later", r"(?:version (\d(?: 1)?)(?: of the license)? )?or (?:at your option )?any later version"),
    ("mpl-2", r"mozilla public license(?: version)?(?: v)? 2 0"),
    ("epl", r"eclipse public license(?: version)?(?: v)? ?(\d) 0"),
    ("cc0", r"\bcc0\b|creative commons zero"),
    ("cc", r"(?:\bcc|creative commons) (by(?: nc)?(?: sa| nd)?) (\d) 0"),
    ("cc-long", r"creative commons attribution( noncommercial| non commercial)?( sharealike| share alike| noderivatives| no derivatives)? (\d) 0"),
    ("mit-name", r"\b(?:the )?mit license\b"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-notice", r"copyright notice and this permission notice shall be included in all copies"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-names", r"may be used to endorse or promote products derived from this software"),
    ("bsd-name", r"\bbsd (\d) clause\b"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", r"(?:released into|is in|dedicated to) the public domain"),
    ("as-is", r"(?:software|work) is (?:provided|distributed) (?:by [a-z ]+ )?(?:on an )?as is"),
    ("reserved", r"\ball rights reserved\b"),
)

#: Licence and the sentences that make it, in order; the first rule that fits wins.
RULES = (
    ("MIT", ("mit-name", "mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-name",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-{0}-Clause", ("bsd-name",)),
    ("ISC", ("isc-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2", "apache-2-text")),
    ("Apache-2.0", ("apache-2",)),
    ("AGPL-{0}.0-or-later", ("agpl", "later")),
    ("AGPL-{0}.0", ("agpl",)),
    ("LGPL-{0}-or-later", ("lgpl", "later")),
    ("LGPL-{0}", ("lgpl",)),
    ("GPL-{0}.0-or-later", ("gpl", "later")),
    ("GPL-{0}.0", ("gpl",)),
    ("MPL-2.0", ("mpl-2",)),
    ("EPL-{0}.0", ("epl",)),
    ("CC0-1.0", ("cc0",)),
    ("CC-{0}-{1}.0", ("cc",)),
    ("CC-BY{0}{1}-{2}.0", ("cc-long",)),
    ("Unlicense", ("unlicense",)),
    ("public-domain", ("public-domain",)),
    ("{0}", ("spdx",)),
    ("all-rights-reserved", ("reserved",)),
)

_SHORT = {" noncommercial": "-NC", " non commercial": "-NC", " sharealike": "-SA", " share alike": "-SA",
          " noderivatives": "-ND", " no derivatives": "-ND"}
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES]
# One of these is in every known sentence; other sentences need no closer look.
_HINTS = ("licen", "permission", "rights", "redistribut", "public domain", "cc0", "cc by", "cc-by", "creative commons",
          "endorse", "as is", "bsd", "gpl", "later version")
# Items of a list are sentences of their own.
_SENTENCE_END = re.compile(r"(?<=[.;!?])\s+|\n\s*\n|\n(?=\s*(?:[-*\u2022]|\d+[.)]|\(\w\))\s)")
_SPDX_ID = r"\(*\s*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\s*\)*"
_SPDX_TAG = re.compile(
    rf"(?i:spdx[- ]license[- ]identifier)(?:\s*:\s*|\s+(?=[A-Z0-9(]))({_SPDX_ID}(?:\s*\b(?:AND|OR|WITH)\s+{_SPDX_ID})*)")


def _hinted(text: str) -> bool:
    text = text.lower()
    return any(hint in text for hint in _HINTS)


def _known_parts(sentence: str) -> Iterator[tuple[str, tuple[str, ...]]]:
    """All known wordings in a sentence, in order and without overlaps."""
    plain, at = " ".join(re.findall(r"[a-z0-9]+", sentence.lower())), 0
    ahead = {name: pattern.search(plain) for name, pattern in _KNOWN}
    while ahead := {name: match for name, match in ahead.items() if match}:
        name, match = min(ahead.items(), key=lambda x: x[1].start())
        yield name, tuple(g or "" for g in match.groups())
        at = match.end()
        ahead = {name: m if m.start() >= at else m.re.search(plain, at) for name, m in ahead.items()}


def sentence_ids(text: str) -> list[tuple[str, tuple[str, ...]]]:
    """Identifiers of the licence sentences of a text, with what they name.

    SPDX tags are read as they stand, one identifier for each licence of their
    expression; exceptions after WITH are no licences."""
    found = []
    for n, part in enumerate(_SPDX_TAG.split(text)):
        if n % 2:
            licences = re.sub(r"\bWITH\s+[^\s()]+", "", part)
            found += [("spdx", (x,)) for x in re.findall(r"[^\s()]+", licences) if x not in ("AND", "OR")]
            continue
        for sentence in _SENTENCE_END.split(part):
            if _hinted(sentence):
                found += _known_parts(sentence)
    return found


def match_rules(found: list[tuple[str, tuple[str, ...]]]) -> list[str]:
    """Licences that a sequence of sentences names, in order, each once."""
    names, out, at = tuple(name for name, _ in found), {}, 0
    while at < len(names):
        for licence, wanted in RULES:
            if names[at:at + len(wanted)] == wanted:
                # A version may stand in the sentence after the name.
                named = next((v for _, v in found[at:at + len(wanted)] if any(v)), ())
                if len(named) == 2 and wanted[0] != "cc":
                    named = [named[0] or named[1]]
                values = named if wanted[0] == "spdx" else [_SHORT.get(v, v.upper().replace(" ", "." if v[:1].isdigit() else "-")) for v in named]
                out[re.sub(r"-(\.0)?(?=-or-later|$)", "", licence.format(*values, "", "", ""))] = None
                at += len(wanted)
                break
        else:
            at += 1
    return list(out)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every text: ``doc_id, licenses, sentences``.

    Takes ``doc_id, text``; other columns are ignored, and one row comes back
    for each input row.  ``licenses`` holds SPDX identifiers in order of
    appearance, each once, and ``sentences`` the identifiers of the sentences
    behind them.  Both are empty for texts without a licence and null texts.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("licenses array<string>, sentences array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [sentence_ids(t) if t and _hinted(t) else [] for t in texts]
        return pd.DataFrame({"licenses": [match_rules(x) for x in found], "sentences": [[name for name, _ in x] for x in found]})

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.licenses", "found.sentences")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in all documents of a folder."""
    return find_licenses(read_table(spark, folder, "documents"))
