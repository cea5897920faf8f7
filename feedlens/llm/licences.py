"""Licence recognition by rules over known sentences."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gnu_grant(licence: str, version: str) -> list[str]:
    """The first sentence of the standard file headers of a GNU licence, in its published forms."""
    return [f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU "
            f"{licence} as published by the Free Software Foundation{end}"
            for work in ("program", "library", "file") for mark in ":;"
            for end in (f", either version {version} of the License, or (at your option) any later version.",
                        f", version {version} of the License.", f", version {version}.")] + [
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{licence} version {version} as published by the Free Software Foundation."
            for work in ("program", "library", "file")]


#: Names that notices give a licence, by SPDX identifier, and its version if it has several.
LICENCE_NAMES = {
    "0BSD": (["BSD Zero Clause License"], ""),
    "AFL-3.0": (["Academic Free License"], "3.0"),
    "AGPL-3.0": (["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"], "3.0"),
    "Apache-2.0": (["Apache License", "Apache"], "2.0"),
    "Artistic-2.0": (["Artistic License"], "2.0"),
    "BSD-2-Clause": (["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"], ""),
    "BSD-3-Clause": (["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"], ""),
    "BSL-1.0": (["Boost Software License"], "1.0"),
    "CC-BY-4.0": (["CC BY", "Creative Commons Attribution"], "4.0"),
    "CC-BY-NC-4.0": (["CC BY-NC", "Creative Commons Attribution-NonCommercial"], "4.0"),
    "CC-BY-NC-ND-4.0": (["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"], "4.0"),
    "CC-BY-NC-SA-4.0": (["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"], "4.0"),
    "CC-BY-ND-4.0": (["CC BY-ND", "Creative Commons Attribution-NoDerivatives"], "4.0"),
    "CC-BY-SA-4.0": (["CC BY-SA", "Creative Commons Attribution-ShareAlike"], "4.0"),
    "CC0-1.0": (["CC0"], "1.0"),
    "CDDL-1.0": (["Common Development and Distribution License", "CDDL"], "1.0"),
    "EPL-1.0": (["Eclipse Public License", "EPL"], "1.0"),
    "EPL-2.0": (["Eclipse Public License", "EPL"], "2.0"),
    "EUPL-1.2": (["European Union Public Licence", "EUPL"], "1.2"),
    "GPL-2.0": (["GNU General Public License", "GNU GPL", "GPL"], "2.0"),
    "GPL-3.0": (["GNU General Public License", "GNU GPL", "GPL"], "3.0"),
    "ISC": (["ISC License"], ""),
    "LGPL-2.1": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], "2.1"),
    "LGPL-3.0": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], "3.0"),
    "MIT": (["MIT License"], ""),
    "MPL-1.1": (["Mozilla Public License", "MPL"], "1.1"),
    "MPL-2.0": (["Mozilla Public License", "MPL"], "2.0"),
    "MS-PL": (["Microsoft Public License"], ""),
    "NCSA": (["University of Illinois/NCSA Open Source License"], ""),
    "OFL-1.1": (["SIL Open Font License"], "1.1"),
    "PostgreSQL": (["PostgreSQL License"], ""),
    "Unlicense": (["The Unlicense"], ""),
    "WTFPL": (["Do What The Fuck You Want To Public License"], "2"),
    "Zlib": (["zlib License", "zlib/libpng License"], ""),
}

#: First lines of full licence texts that no name with a version makes.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MIT": "The MIT License (MIT)",
}


def notices(licence: str) -> list[str]:
    """Sentences that name a licence: notices, identifier lines and titles."""
    names, version = LICENCE_NAMES[licence]
    if version:
        short = version.removesuffix(".0")
        forms = [f"{word}{v}" for v in dict.fromkeys((version, short)) for word in ("", "version ", "v", "v ")]
        # GPLv3 is written without a space.
        names = [*(f"{name} {form}" for name in names for form in forms), f"{names[-1]}v{short}"]
    ends = ["", *(["License", "International", "International License"] if version else [])]
    full = [f"{name} {end}" for name in names for end in ends]
    bare = [name for name in full if "License" in name]
    return ["Licensed under " + name for name in [licence, licence.split("-")[0] if not version else licence, *full]] + bare + [
        f"SPDX-License-Identifier: {licence}{end}" for end in ("", "-only", "-or-later")] + [TITLES.get(licence, licence + " License")]


#: Known licence sentences by identifier, as published; ``plain`` is applied to them too.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies."],
    "apache2-header": ["Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache2-terms": ["you may not use this file except in compliance with the License."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission."],
    "gpl3-grant": gnu_grant("General Public License", "3"),
    "gpl2-grant": gnu_grant("General Public License", "2"),
    "lgpl3-grant": gnu_grant("Lesser General Public License", "3"),
    "lgpl21-grant": gnu_grant("Lesser General Public License", "2.1"),
    "agpl3-grant": gnu_grant("Affero General Public License", "3"),
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"],
    "mpl2-header": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "epl1-header": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    "License v1.0 which accompanies this distribution, and is available at "
                    f"{scheme}://www.eclipse.org/legal/epl-v10.html" for scheme in ("http", "https")],
    "epl2-header": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    f"License {version} which is available at {scheme}://www.eclipse.org/legal/epl-{url}"
                    for version in ("2.0", "v. 2.0") for scheme in ("http", "https") for url in ("2.0", "2.0/", "v20.html")],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial "
                   "applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                    "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                    "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                    "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
                    "following:"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
}

SENTENCES |= {f"{licence}-notice": notices(licence) for licence in LICENCE_NAMES}

#: Rules for texts and headers that don't just name their licence.
TEXT_RULES = {
    "AGPL-3.0": [["agpl3-grant"]],
    "Apache-2.0": [["apache2-header"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "BSL-1.0": [["boost-grant"]],
    "EPL-1.0": [["epl1-header"]],
    "EPL-2.0": [["epl2-header"]],
    "GPL-2.0": [["gpl2-grant"]],
    "GPL-3.0": [["gpl3-grant"]],
    "ISC": [["isc-grant"]],
    "LGPL-2.1": [["lgpl21-grant"]],
    "LGPL-3.0": [["lgpl3-grant"]],
    "MIT": [["mit-grant", "mit-condition"]],
    "MPL-2.0": [["mpl2-header"]],
    "Unlicense": [["unlicense-grant"]],
    "Zlib": [["zlib-grant"]],
}
#: A licence is recognised if a text has the sentences of one of its rules in this order, others between them.
RULES = {licence: [[f"{licence}-notice"], *TEXT_RULES.get(licence, [])] for licence in LICENCE_NAMES}
#: A longer rule that makes a shorter one of another licence void.
INSTEAD = {"BSD-2-Clause": "BSD-3-Clause"}

#: Marks that open a comment line. Stars and dashes are left, since they also open list items.
COMMENT = r"(?m)^[ \t]*(?://+!?|/\*+|#+|;+|%+|<!--|(?:REM|dnl)\b)[ \t]*"
#: Places where a sentence may end: a mark before white space, the end of a comment, a line before one that starts anew.
SENTENCE_END = r"(?<=[.:;!?])\s+|\*/|-->|\n(?=\s*(?:\n|[A-Z0-9*(-]))"
#: What may lie between two words of a known sentence, which can wrap or have marks inside.
GAP = r"(?: \|)* "
OPENING = r"(?<=\| )" + (r"(?:\d+ )?(?:(?:this|the) [a-z]+(?: code)? (?:(?:is|are) )?)?"
                         r"(?:(?:licensed|released|distributed|published|available) under (?:the terms of )?|uses )(?:the )?"
                         ).replace(" ", GAP)


def plain(text: Column) -> Column:
    """Lower-case words and numbers, with ``|`` where a sentence may end; the usual openings of a notice become ``under``."""
    ended = F.regexp_replace(F.regexp_replace(F.translate(text, "|", " "), COMMENT, ""), SENTENCE_END, " | ")
    words = F.regexp_replace(F.lower(ended), "[^a-z0-9|]+", " ")
    return F.regexp_replace(F.concat(F.lit("| "), F.trim(words), F.lit(" |")), OPENING, "under ")


def any_phrase(phrases: list[list[str]]) -> str:
    """A pattern for any of some phrases, given as words, that tries each common beginning once."""
    following: dict[str, list[list[str]]] = {}
    for first, *rest in phrases:
        following.setdefault(first, []).append(rest)
    found = []
    for word, rests in following.items():
        longer = [rest for rest in rests if rest]
        found.append(word + (f"(?:{GAP}{any_phrase(longer)})" + "?" * (len(longer) < len(rests)) if longer else ""))
    return f"(?:{'|'.join(found)})"


def unbroken(sentence: Column) -> Column:
    """The words of a plain sentence without the places where one may end."""
    return F.trim(F.regexp_replace(sentence, r"[ |]+", " "))


def has_rule(found: Column, rule: list[str]) -> Column:
    """Whether sentence identifiers, joined by spaces with one at each end, have a rule's in order."""
    return found.rlike(" " + " (?:.* )?".join(rule) + " ")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences each text names or contains, and the known ``sentences`` it has, in order.

    ``licences`` is an array of SPDX identifiers in alphabetical order, empty
    for most texts and for null and empty ones. One row per row of ``docs``.
    """
    spark = docs.sparkSession
    known = [(name, s) for name, variants in SENTENCES.items() for s in variants]
    # Under two thousand sentences; normalised by the same expression as the texts.
    rows = (spark.createDataFrame(known, "name string, sentence string")
            .select("name", unbroken(plain(F.col("sentence")))).collect())
    name_of = {r[1]: r[0] for r in rows}
    names = F.create_map(*chain.from_iterable((F.lit(s), F.lit(n)) for s, n in name_of.items()))
    either = any_phrase([s.split(" ") for s in name_of])
    pattern = rf"(?<=\| )(?:(?:[0-9]+|[a-z]) )?({either})(?= \|)"
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = F.transform(F.regexp_extract_all(plain(text), F.lit(pattern), F.lit(1)),
                        lambda s: F.element_at(names, unbroken(s)))
    ids = docs.select(F.col(id_col), found.alias("sentences"))
    # Most texts have none, and a join of the identifiers is only then worth making.
    joined = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    holds = {licence: F.lit(False) for licence in RULES}
    for licence, rules in RULES.items():
        for rule in rules:
            holds[licence] = holds[licence] | has_rule(F.col("joined"), rule)
    for shorter, longer in INSTEAD.items():
        holds[shorter] = holds[shorter] & ~holds[longer]
    licences = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in holds.items()]))
    return ids.withColumn("joined", joined).select(
        id_col, F.when(F.size("sentences") > 0, licences).otherwise(F.array().cast("array<string>")).alias("licences"),
        "sentences")
