"""Software and content licences that documents state, recognised by their sentences.

A text is cut into sentences and clauses, also at blank lines; each that is known,
normalised, from a licence or a licence notice becomes an identifier.  A licence rule is an ordered sequence of
identifiers and holds where the text has them one after another, whatever unknown
text stands between.  Notices stand on lines of their own or run over wrapped lines,
so a text is read both ways.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import tables

#: Sentences of licences and notices by identifier, as published; some have several.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache-asf-grant": 'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache-copy": "You may obtain a copy of the License at",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software',
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-names-not": "may not be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED',
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-2-only-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "lgpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "gnu-2-or-later": "either version 2 of the License, or (at your option) any later version",
    "gnu-2.1-or-later": "either version 2.1 of the License, or (at your option) any later version",
    "gnu-3-or-later": "either version 3 of the License, or (at your option) any later version",
    "gnu-no-warranty": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "cc0-dedication": "the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-waiver": "has waived all copyright and related or neighboring",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-4-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-4-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licence rules: (licence, its sentences in order).
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-asf-grant", "apache-copy")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names-not")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("GPL-3.0", ("gpl-3-notice",)),
    ("GPL-3.0-or-later", ("gpl-grant", "gnu-3-or-later", "gnu-no-warranty")),
    ("GPL-2.0-or-later", ("gpl-grant", "gnu-2-or-later", "gnu-no-warranty")),
    ("GPL-2.0-only", ("gpl-2-only-grant",)),
    ("LGPL-2.1-or-later", ("lgpl-grant", "gnu-2.1-or-later", "gnu-no-warranty")),
    ("LGPL-3.0-or-later", ("lgpl-grant", "gnu-3-or-later", "gnu-no-warranty")),
    ("AGPL-3.0-or-later", ("agpl-grant", "gnu-3-or-later", "gnu-no-warranty")),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("EPL-2.0", ("epl-2-notice",)),
    ("BSL-1.0", ("boost-notice",)),
    ("CC0-1.0", ("cc0-dedication",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-work",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-work",)),
    ("Unlicense", ("unlicense",)),
)

#: Names by which notices and file headers call a licence.
NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "GPL-2.0-only": ("GNU General Public License v2.0",),
    "GPL-3.0": ("GNU General Public License v3.0", "GNU General Public License, version 3", "GNU GPLv3"),
    "MPL-2.0": ("Mozilla Public License 2.0",),
    "BSL-1.0": ("Boost Software License 1.0",),
    "Unlicense": ("Unlicense",),
}
#: Licences stated by name: "licensed under the ...", whatever is, and as a file's identifier.
for _licence, _names in NAMES.items():
    for _verb in ("Licensed", "Released"):
        for _name in _names:
            SENTENCES.setdefault(f"{_verb} under the {_name}".lower().replace(" ", "-"), f"{_verb} under the {_name}")
            RULES += ((_licence, (f"{_verb} under the {_name}".lower().replace(" ", "-"),)),)
for _licence in sorted({licence for licence, _ in RULES}):
    SENTENCES[f"spdx-{_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES += ((_licence, (f"spdx-{_licence}",)),)

#: Ends of sentences and clauses, in Java's and Python's syntax: punctuation before white
#: space (but not that of "v. 2.0" or before an identifier), dashes between blanks, lines
#: without letters or digits, and places where fixed wording follows or precedes what each
#: licensor fills in.
_SENTENCE_END = (
    r"(?i)(?<!\bv)(?<!license-identifier)[.!?:;]\s|\s[-–—]+\s|\n[^\w\n]*\n"
    r"|\s(?=(?:licensed|released)\W+under\b|\W?https?://|may\W+(?:not\W+)?be\W+used\W+to\W+endorse\b|\W{0,2}as\W+is\W+and\W+any\b|either\W+version\b|the\W+author\W+s\W+have\b|has\W+waived\b|rights\W+to\b)"
)
#: A copyright notice up to the end of its line, where a new sentence begins.
_COPYRIGHT_LINE = r"(?i)(?:copyright\W{0,3}(?:\(c\)|©|\d{4})|(?:\(c\)|©)\W{0,3}\d{4})[^\n]*"


def normalised(sentence: Column) -> Column:
    """Lower case, with one blank for everything but ASCII letters and digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))


def known_parts(sentences: dict[str, str]) -> dict[str, list[str]]:
    """The normalised parts of each known text, cut where the scanned texts are cut."""
    parts = {name: [re.sub(r"[^a-z0-9]+", " ", part.lower()).strip() for part in re.split(_SENTENCE_END, known)] for name, known in sentences.items()}
    return {name: [part for part in known if part] for name, known in parts.items()}


def sentence_ids(text: Column, pattern: str, ids: dict[str, str]) -> Column:
    """Identifiers of the known parts of a text cut at `pattern`, in order."""
    # Shorter parts need no normalising.  Longer ones do: indents and comment marks may fill them.
    whole = F.filter(F.split(text, pattern), lambda s: F.length(s) >= min(map(len, ids)))
    names = F.create_map(*(F.lit(x) for known in ids.items() for x in known))
    return F.filter(F.transform(whole, lambda s: F.try_element_at(names, normalised(s))), lambda i: i.isNotNull())


def licences_of(ids: Column, rules: tuple[tuple[str, tuple[str, ...]], ...]) -> Column:
    """Licences whose sequence of sentences stands in `ids` without a known one between."""
    sequence = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    found = [F.when(F.contains(sequence, F.lit(f" {' '.join(order)} ")), F.lit(licence)) for licence, order in rules]
    return F.array_compact(F.array(*found))


def scan(docs: DataFrame, sentences: dict[str, str] | None = None, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """The licences that each row of `docs` (doc_id, text) states.

    Returns doc_id, licences (distinct, sorted), sentences (identifiers found, line by
    line and then over wrapped lines; later parts of a known text are numbered) and
    licensed.  A null or empty text states none."""
    parts, ids = known_parts(sentences or SENTENCES), {}
    for name, known in parts.items():
        for k, part in enumerate(known, 1):
            ids.setdefault(part, name if k == 1 else f"{name}/{k}")
    rules = tuple((licence, tuple(ids[part] for name in order for part in parts[name])) for licence, order in rules)
    text = F.coalesce("text", F.lit(""))
    by_line = sentence_ids(text, rf"\n|{_SENTENCE_END}", ids).alias("by_line")
    wrapped = sentence_ids(F.regexp_replace(text, _COPYRIGHT_LINE, "$0\n\n"), _SENTENCE_END, ids).alias("wrapped")
    licences = F.array_sort(F.array_distinct(F.concat(licences_of(F.col("by_line"), rules), licences_of(F.col("wrapped"), rules))))
    return (
        docs.select(F.col("doc_id").cast("bigint"), by_line, wrapped)
        .select("doc_id", licences.alias("licences"), F.array_distinct(F.concat("by_line", "wrapped")).alias("sentences"))
        .withColumn("licensed", F.size("licences") > 0)
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated by each document of the folder."""
    return scan(tables.read(spark, folder, "documents"))
