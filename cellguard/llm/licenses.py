"""License recognition by sentence rules, in built-in functions only.

A text's sentences are normalised and looked up among sentences known from
licenses, which gives a sequence of sentence identifiers.  Ordered rules then turn
runs of identifiers into licenses; a rule uses up what it matches, so a longer
license comes before the shorter ones that it contains.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of license texts, by identifier.  A notice with a colon or semicolon inside is known by its parts.
SENTENCES = {
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-under": 'Licensed under the Apache License, Version 2.0 (the "License")',
    # Where only line breaks and full stops part sentences, the notice is a single one.
    "apache-line": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "cc0-copy": "You should have received a copy of the CC0 Public Domain Dedication along with this software.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}
# Other wordings of these sentences.
WORDINGS = {
    "apache-under": ['The ASF licenses this file to You under the Apache License, Version 2.0 (the "License")'],
    "apache-address": ["https://www.apache.org/licenses/LICENSE-2.0"],
    "mpl-copy": ["If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
# This sentence names the organisation, and whoever it is, the rest tells it.
NAMES_ORGANISATION = ("bsd-names", "used to endorse or promote products derived from this software")
# The GNU licenses share a notice that fills in name and version; a comma or a semicolon stands before the version.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
GNU_GRANT = "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"
GNU_VERSIONS = {
    "or-later": "either version {} of the License, or (at your option) any later version",
    "only": "version {} of the License",
}
# What licenses are called in a one-line notice.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = ["", "This work is ", "This software is ", "This project is ", "This file is "]
VERBS = ["licensed under", "released under", "distributed under"]
# Licenses by the identifiers that stand in a row; longer rules first.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["notice-Apache-2.0", "apache-use"]),
    ("Apache-2.0", ["apache-under"]),
    ("Apache-2.0", ["apache-line"]),
    ("Apache-2.0", ["apache-use", "apache-address"]),
    ("ISC", ["isc-grant"]),
    *((f"{name}-{which}", [f"grant-{title}", f"version-{v}-{which}"]) for name, (title, v) in GNU.items() for which in GNU_VERSIONS),
    *((f"{name}-{which}", [f"grant-{name}-{which}"]) for name in GNU for which in GNU_VERSIONS),
    ("MPL-2.0", ["mpl-copy"]),
    ("CC0-1.0", ["cc0-copy"]),
    ("Unlicense", ["unlicense"]),
    *((name, [f"notice-{name}"]) for name in NAMES),
    ("All-Rights-Reserved", ["reserved"]),
]
# Every known sentence holds one of these.
MARKERS = ["licen", "permi", "reserved", "redistribution", "warrant", "unencumbered", "released", "distributed", "public domain", "acknowledgement"]
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "\t\r\n“”‘’ "
MARK = "\x01"


def normalise(sentence: str) -> str:
    """Lower case, with single spaces in place of punctuation."""
    return " ".join(re.sub(r"[\W_]+", " ", sentence.lower()).split())


def known_sentences() -> dict[str, str]:
    """Identifiers by normalised sentence."""
    known = {normalise(text): name for name, text in SENTENCES.items()}
    known |= {normalise(text): name for name, texts in WORDINGS.items() for text in texts}
    for license_name, (title, number) in GNU.items():
        grant = GNU_GRANT.format(title)
        known[normalise(grant)] = f"grant-{title}"
        for which, version in GNU_VERSIONS.items():
            known[normalise(version.format(number))] = f"version-{number}-{which}"
            known[normalise(f"{grant}, {version.format(number)}")] = f"grant-{license_name}-{which}"
        for short in (f"{grant}, version {number}", GNU_GRANT.format(f"{title} version {number}")):
            known[normalise(short)] = f"grant-{license_name}-only"
    for license_name, names in NAMES.items():
        for name in names:
            for article in ("", "the ", "a ") if license_name.startswith("CC") else ("", "the "):
                known |= {normalise(f"{n}{v} {article}{name}"): f"notice-{license_name}" for n in NOTICES for v in VERBS}
    return known


# A line with license identifiers, combined by AND and OR; WITH adds an exception to the one before it.
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?: (?:AND|OR|WITH) \(*[A-Za-z0-9.+-]+\)*)*)"


def declared_ids(text: str) -> Column:
    """The licenses that SPDX lines of a text declare; older GNU identifiers take their present form."""
    lines = F.regexp_extract_all(text, F.lit(SPDX), 1)
    names = F.flatten(F.transform(lines, lambda x: F.split(F.translate(F.regexp_replace(x, " WITH [^ ]+", ""), "()", ""), " (?:AND|OR) ")))
    current = F.transform(names, lambda n: F.regexp_replace(F.regexp_replace(n, r"^([AL]?GPL-[0-9.]+)\+$", "$1-or-later"), r"^([AL]?GPL-[0-9.]+)$", "$1-only"))
    return F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), current).otherwise(F.array().cast("array<string>"))


def sentence_ids(text: str, boundary: str) -> Column:
    """The identifiers of the known sentences of a text, in order; ``boundary`` is a pattern for what parts sentences."""
    known = F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair])

    def identify(sentence: Column) -> Column:
        name, wording = NAMES_ORGANISATION
        # A notice may go on to say where the license is.
        notice = F.when(F.contains(sentence, F.lit(" see ")), F.element_at(known, F.trim(F.regexp_replace(sentence, " see .*", ""))))
        return F.coalesce(F.element_at(known, F.trim(sentence)), F.when(F.contains(sentence, F.lit(wording)), name), notice)

    marked = F.regexp_replace(text, boundary, MARK)
    plain = F.regexp_replace(F.translate(F.lower(marked), PUNCTUATION, " " * len(PUNCTUATION)), " {2,}", " ")
    found = F.filter(F.transform(F.split(plain, MARK), identify), lambda x: x.isNotNull())
    marked = reduce(or_, [F.contains(F.lower(text), F.lit(m)) for m in MARKERS])
    return F.when(marked, found).otherwise(F.array().cast("array<string>"))


def licenses_of(ids: Column) -> Column:
    """The licenses that a sequence of identifiers stands for, in the order of the rules."""
    left = F.concat(F.lit("||"), F.array_join(ids, "||"), F.lit("||"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(run) + "|").alias("run")) for name, run in RULES])
    start = F.struct(left.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(F.replace(state["left"], rule["run"], F.lit("|-|")).alias("left"), F.array_append(state["found"], rule["name"]).alias("found"))
        return F.when(F.contains(state["left"], rule["run"]), used).otherwise(state)

    found = F.aggregate(rules, start, apply, lambda state: F.array_distinct(state["found"]))
    return F.when(F.size(ids) > 0, found).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every document's doc_id, licenses and sentence_ids (both lists, empty if there are none).

    Sentences end at . ! ? : or ; before white space and at blank lines, as licenses
    are often wrapped; a line of punctuation only, as in comments, counts as blank; one-line notices also count where only a line break sets
    them apart.  Identifiers in SPDX lines count as they stand.  NULL and empty texts have no license.  Repeated rows each get their
    result; other columns are ignored.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    wrapped = sentence_ids("text", r"[.!?:;]\s+|\n[\s\p{Punct}]*\n")
    lines = sentence_ids("text", r"[.!?:;]?\s*\n|[.!?]\s+")
    # Each text is scanned once, before the rules refer to its identifiers many times.
    ids = text.select("doc_id", F.explode(F.array(F.struct(wrapped.alias("wrapped"), lines.alias("lines"), declared_ids("text").alias("declared")))).alias("ids"))
    best = F.when(F.size("ids.lines") > F.size("ids.wrapped"), F.col("ids.lines")).otherwise(F.col("ids.wrapped"))
    both = F.array_union(F.array_union(licenses_of(F.col("ids.wrapped")), licenses_of(F.col("ids.lines"))), F.col("ids.declared"))
    return ids.select("doc_id", both.alias("licenses"), best.alias("sentence_ids"))
