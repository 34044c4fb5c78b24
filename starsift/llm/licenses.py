"""Licence detection by sentence rules, with DataFrame functions alone.

A text is cut into sentences at blank lines, after copyright lines and at full
stops before white space, so a sentence may be wrapped over several lines. Each
is lower-cased and stripped to letters, digits and single spaces, which also
takes comment marks off. Where a wrapped sentence is not a known one, each of its
lines is looked up by itself, as notices often stand on a line of their own. A
sentence that states a licence gets that statement's identifier, and the
identifiers in order of appearance are matched against the licence rules: a rule
fires where its identifiers occur next to each other in its order. Rules are
tried from the longest to the shortest, so a part of a longer statement does not
fire again. "All rights reserved" just before a stated licence belongs to its
copyright line; elsewhere it is reported by itself.

The names of programs and organisations differ from text to text. A known sentence
has ``_`` in their place, and so has a sentence that is looked up.

Null and empty texts, and texts without a known sentence, have no licences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a name of up to 200 characters stands before, and perhaps after, in a normalised sentence.
NAME = r"^(neither the names? of |the name of |)\S.{0,199}?(?= nor the names of | may not be used to endorse | is free software )"

_GNU_TERMS = "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software foundation"
_LATER = "either version {} of the license or at your option any later version"
_ENDORSE = "used to endorse or promote products derived from this software without specific prior written permission"
#: GNU licences that allow later versions: identifier, kind of licence, version as written.
GNU = [
    ("GPL-2.0-or-later", "general", "2"),
    ("GPL-3.0-or-later", "general", "3"),
    ("LGPL-2.1-or-later", "lesser general", "2.1"),
    ("LGPL-3.0-or-later", "lesser general", "3"),
    ("AGPL-3.0-or-later", "affero general", "3"),
]

#: Normalised sentences that state or grant a licence, by identifier.
SENTENCES = {
    # the terms and the version may stand in one sentence or in two
    **{f"{kind} terms": [_GNU_TERMS.format(kind), f"_ is free software {_GNU_TERMS.format(kind)}"] for _, kind, _ in GNU},
    **{f"version {v} or later": [_LATER.format(v.replace(".", " "))] for _, _, v in GNU},
    **{
        name: [f"{start}{_GNU_TERMS.format(kind)} {_LATER.format(v.replace('.', ' '))}" for start in ("", "_ is free software ")]
        for name, kind, v in GNU
    },
    "apache-2.0-title": [
        "apache license version 2 0 january 2004",
        "apache license version 2 0 january 2004 http www apache org licenses",
        "apache license version 2 0 january 2004 https www apache org licenses",
    ],
    "isc-grant": [
        f"permission to use copy modify {also}distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
        for also in ("and ", "and or ")
    ],
    "apache-2.0-notice": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license"],
    "apache-2.0-comply": ["you may not use this file except in compliance with the license"],
    "mit-notice": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "as-is": [
        "the software is provided as is without warranty of any kind express or implied",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    ],
    "gpl-3.0-notice": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
        "licensed under the gnu general public license v3 0",
    ],
    "gpl-2.0-notice": ["licensed under the gnu general public license version 2", "this work is licensed under the gnu general public license version 2"],
    "lgpl-3.0-notice": ["licensed under the gnu lesser general public license version 3"],
    "agpl-3.0-notice": ["licensed under the gnu affero general public license version 3"],
    "mpl-2.0-notice": ["this source code form is subject to the terms of the mozilla public license v 2 0", "licensed under the mozilla public license version 2 0"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-endorse": [
        f"neither the name of _ nor the names of its contributors may be {_ENDORSE}",
        f"neither the names of _ nor the names of its contributors may be {_ENDORSE}",
        f"neither the name of _ nor the names of their contributors may be {_ENDORSE}",
        f"neither the names of _ nor the names of their contributors may be {_ENDORSE}",
        f"the name of _ may not be {_ENDORSE}",
    ],
    "cc-by-4.0-notice": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-sa-4.0-notice": ["licensed under cc by sa 4 0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"],
    "cc-by-nc-4.0-notice": ["licensed under cc by nc 4 0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc0-notice": ["to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"],
    "unlicense-notice": ["this is free and unencumbered software released into the public domain"],
    "reserved": ["all rights reserved"],
}

#: Licences and the sequences of sentences that state them.
STATED = [
    *((name, [f"{kind} terms", f"version {v} or later"]) for name, kind, v in GNU),
    *((name, [name]) for name, _, _ in GNU),
    ("Apache-2.0", ["apache-2.0-title"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-grant", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("Apache-2.0", ["apache-2.0-notice", "apache-2.0-comply"]),
    ("Apache-2.0", ["apache-2.0-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant"]),
    ("GPL-3.0-only", ["gpl-3.0-notice"]),
    ("GPL-2.0-only", ["gpl-2.0-notice"]),
    ("LGPL-3.0-only", ["lgpl-3.0-notice"]),
    ("AGPL-3.0-only", ["agpl-3.0-notice"]),
    ("MPL-2.0", ["mpl-2.0-notice"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("CC-BY-4.0", ["cc-by-4.0-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("Unlicense", ["unlicense-notice"]),
]
#: All rules: with and without the reservation of a copyright line before the statement.
RULES = [
    *((name, ["reserved", *ids]) for name, ids in STATED),
    *STATED,
    ("LicenseRef-All-Rights-Reserved", ["reserved"]),
]


def sentence_ids(text: str = "text", sentences: dict[str, list[str]] = SENTENCES) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    # a copyright line is a paragraph of its own
    apart = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"(?im)^([^\p{L}\p{N}\n]*+copyright\b[^\n]*+)$", "$1\n\n")
    parts = F.split(apart, r"\n[^\p{L}\p{N}\n]*+\n|(?<=:)[ \t\r]*+\n|(?<=[.!?;])(?<!\sv\.)\s+")
    known = F.create_map(*[F.lit(x) for i, texts in sentences.items() for t in texts for x in (t, i)])
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    look_up = lambda s: F.try_element_at(known, F.regexp_replace(plain(s), NAME, "$1_"))
    # the whole sentence if it is known, else those of its lines that are
    found = F.transform(parts, lambda s: F.when(look_up(s).isNotNull(), F.array(look_up(s))).otherwise(F.transform(F.split(s, "\n"), look_up)))
    return F.filter(F.flatten(found), lambda i: i.isNotNull())


def detect_licenses(docs: DataFrame, rules: list[tuple[str, list[str]]] = RULES, sentences: dict[str, list[str]] = SENTENCES) -> DataFrame:
    """Per document: ``doc_id``, its known ``sentences`` in order and its ``licenses``, sorted."""
    found = docs.select("doc_id", sentence_ids("text", sentences).alias("sentences"))
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    # each identifier stands between bars; a rule that fires leaves its licence's mark in their place
    marks = {name: f"<{name}>" for name, _ in ordered}
    line = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    matched = reduce(lambda t, rule: F.replace(t, F.lit("|" + "||".join(rule[1]) + "|"), F.lit(marks[rule[0]])), ordered, line)
    fired = F.filter(F.array(*[F.when(F.contains("_matched", F.lit(m)), F.lit(name)) for name, m in marks.items()]), lambda x: x.isNotNull())
    return found.withColumn("_matched", matched).select("doc_id", "sentences", F.array_sort(fired).alias("licenses"))
