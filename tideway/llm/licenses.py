"""Find licence texts in documents by their sentences.

Each sentence is normalised and looked up among the sentences of known licences.
The identifiers found, in the text's order, are then held against rules: a
licence applies if its sentences follow each other among the known ones.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.sources.tables import table

#: Sentences of public licences and of the usual notices, by identifier. None goes on after a ``SENTENCE_END``.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-at": "You may obtain a copy of the License at",
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    "mpl-copy-http": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "unlicense-release": "This is free and unencumbered software released into the public domain",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-copy": "You should have received a copy of the CC0 Public Domain Dedication along with this software",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-notice-short": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "reserved": "All rights reserved",
}
#: GNU licences by the name in their notices, with the versions that each has.
GNU = {
    "GPL": ("General", ["2", "3"]),
    "LGPL": ("Lesser General", ["2.1", "3"]),
    "LGPL-library": ("Library General", ["2"]),
    "AGPL": ("Affero General", ["3"]),
}


def _gnu_notices() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Sentences and rules of the GNU notices.

    They follow "This program is free software" and a colon or semicolon. The
    version comes after a comma, after a semicolon, or within the licence's name.
    """
    sentences, rules = {}, []
    for short, (name, versions) in GNU.items():
        grant = f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        published = "as published by the Free Software Foundation"
        start = short.lower()
        sentences[f"{start}-grant"] = f"{grant} {published}"
        for version in versions:
            spdx = f"{short.partition('-')[0]}-{version if '.' in version else version + '.0'}"
            only, later = f"version {version} of the License", f"either version {version} of the License, or (at your option) any later version"
            sentences |= {
                f"gnu-{version}-only": only,
                f"gnu-{version}-later": later,
                f"{start}-{version}-only": f"{grant} {published}, {only}",
                f"{start}-{version}-named": f"{grant} version {version} {published}",
                f"{start}-{version}-later": f"{grant} {published}, {later}",
            }
            rules += [
                (f"{spdx}-only", [f"{start}-grant", f"gnu-{version}-only"]),
                (f"{spdx}-only", [f"{start}-{version}-only"]),
                (f"{spdx}-only", [f"{start}-{version}-named"]),
                (f"{spdx}-or-later", [f"{start}-grant", f"gnu-{version}-later"]),
                (f"{spdx}-or-later", [f"{start}-{version}-later"]),
            ]
    return sentences, rules


GNU_SENTENCES, GNU_RULES = _gnu_notices()
SENTENCES |= GNU_SENTENCES
#: Licences with the sentences that prove them, in order. A longer rule that begins with a shorter one makes it redundant.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-long", "apache-comply"]),
    ("Apache-2.0", ["apache-copy", "apache-basis"]),
    ("Apache-2.0", ["apache-copy-at", "apache-address", "apache-basis"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    *GNU_RULES,
    ("MPL-2.0", ["mpl-notice", "mpl-copy"]),
    ("MPL-2.0", ["mpl-notice", "mpl-copy-http"]),
    ("Unlicense", ["unlicense-release"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-copy"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-notice-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("All rights reserved", ["reserved"]),
]
#: The usual line in source files is known as two sentences, as it parts after its colon: the tag, and a licence's short name.
SENTENCES["spdx-tag"] = "SPDX-License-Identifier"
TAGGED = sorted({name for name, _ in RULES if name != "All rights reserved"})
SENTENCES |= {f"spdx-{name}": name for name in TAGGED}
RULES += [(name, ["spdx-tag", f"spdx-{name}"]) for name in TAGGED]
#: A licence that holds another's rule word for word, and the other.
INSTEAD = {"BSD-3-Clause": "BSD-2-Clause"}
#: Whomever a BSD notice names, once normalised. The start is a sentence of its own where a name ends with a stop.
HOLDER = r"^(neither the names? of .+ )?nor the names of (its|their) contributors"
#: Where a sentence ends: after its last stop or colon, at a semicolon, or at an empty line.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n"


def _plain(text: Column) -> Column:
    """Letters and digits in lower case, parted by single blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _known(text: Column, end: str) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    pairs = chain.from_iterable((_plain(F.lit(s)), F.lit(name)) for name, s in SENTENCES.items())
    ids = F.create_map(*pairs)
    # List marks such as "1." and "(a)" before a condition aren't part of it.
    plain = F.transform(F.split(text, end), lambda s: _plain(F.regexp_replace(s, r"^\W*(\w{1,2}[.)]\s+)?", "")))
    named = "neither the name of the copyright holder nor the names of its contributors"
    own = F.transform(plain, lambda s: ids[F.when(s.startswith("neither ") | s.startswith("nor "), F.regexp_replace(s, HOLDER, named)).otherwise(s)])
    return F.filter(own, lambda name: name.isNotNull())


def find_licenses(docs: DataFrame) -> DataFrame:
    """Add ``license_sentences``, the identifiers in order, and ``licenses``, the sorted names.

    Whole texts are read twice over, as sentences and as lines, because a notice
    may follow a line that ends without a stop. Known sentences that only one
    reading finds count as well. NULL and empty texts have no licence. Existing
    columns of the two names are replaced.
    """
    docs = docs.drop("license_sentences", "licenses")
    text = F.coalesce("text", F.lit(""))
    by_line = _known(text, rf"{SENTENCE_END}|\n")
    by_sentence = _known(text, SENTENCE_END)
    # One row's results are needed several times: a generator computes them once.
    both = F.inline(F.array(F.struct(by_sentence.alias("_sentences"), by_line.alias("_lines"))))
    found = docs.select("*", both)
    read = [F.concat(F.lit(" "), F.array_join(c, " "), F.lit(" ")) for c in ("_sentences", "_lines")]
    proofs = [
        F.when(read[0].contains(f" {' '.join(rule)} ") | read[1].contains(f" {' '.join(rule)} "), F.lit(name))
        for name, rule in RULES
    ]
    names = F.array_sort(F.array_distinct(F.array_compact(F.array(*proofs))))
    for name, less in INSTEAD.items():
        names = F.when(F.array_contains(names, name), F.array_remove(names, less)).otherwise(names)
    longer = F.when(F.size("_sentences") >= F.size("_lines"), F.col("_sentences")).otherwise(F.col("_lines"))
    return found.select(*docs.columns, longer.alias("license_sentences"), names.alias("licenses"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document states, with the sentences that say so."""
    return find_licenses(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
