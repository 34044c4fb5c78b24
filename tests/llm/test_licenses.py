"""Licence rules on small texts."""

from starsift.llm.licenses import SENTENCES, detect_licenses


def test_sentences_and_rules(spark):
    grant = SENTENCES["bsd-grant"][0].capitalize() + ":"
    endorse = SENTENCES["bsd-endorse"][0].replace("_", "the copyright holder") + "."
    rows = [
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose.", ["Apache-2.0"]),
        (2, f"{grant}\nunknown line\n{endorse}", ["BSD-3-Clause"]),
        (3, f"{endorse}\n{grant}", ["BSD-2-Clause"]),
        (4, "Released under the MIT License. All rights reserved.", ["LicenseRef-All-Rights-Reserved", "MIT"]),
        (5, "We spoke about the MIT License at length, and all rights reserved for it.", []),
        (6, None, []),
        (7, "", []),
        (8, "word " * 200_000 + ".\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (8, "Licensed under CC BY-NC 4.0.\n" * 3, ["CC-BY-NC-4.0"]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, sentences string")
    got = sorted((r.doc_id, r.licenses) for r in detect_licenses(docs).collect())
    assert got == sorted((i, want) for i, _, want in rows)
    assert detect_licenses(docs.limit(0)).count() == 0


MIT = """MIT License

Copyright (c) 2020 Some Author
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""
BSD = """Copyright (c) 2020, Some Author. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""
GPL = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful."""
APACHE = """// Copyright 2020 Some Author
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at"""


def test_published_texts_are_recognised_wrapped_or_not(spark):
    texts = {
        "MIT": MIT,
        "BSD-3-Clause": BSD,
        "GPL-3.0-or-later": GPL.format(":", ",", 3),
        "GPL-2.0-or-later": GPL.format(";", ";", 2),
        "Apache-2.0": APACHE,
        "AGPL-3.0-or-later": GPL.format(":", ",", 3).replace("GNU General", "GNU Affero General"),
        "LGPL-2.1-or-later": GPL.format(";", ";", 2.1).replace("GNU General", "GNU Lesser General"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed",
    }
    unwrapped = {"MIT": "\n\n".join(p.replace("\n", " ") for p in MIT.replace("Author\n", "Author\n\n").split("\n\n"))}
    rows = [(name, text) for part in (texts, unwrapped) for name, text in part.items()]
    got = detect_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.licenses) for r in got) == sorted((name, [name]) for name, _ in rows)


ISC = """Copyright (c) 2020, Some Author

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""
APACHE_TEXT = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""


def test_names_in_sentences_and_reserved_rights(spark):
    lesser = GPL.replace("GNU General", "GNU Lesser General")
    rows = [
        ("BSD-3-Clause", BSD.replace("the copyright holder", "Acme Corporation")),
        ("BSD-3-Clause", BSD.replace("Neither the name of the copyright holder nor the names of its contributors\n   may", "The name of the author\n   may not")),
        ("GPL-3.0-or-later", GPL.format(":", ",", 3).replace("This program", "Night Owl 2")),
        ("GPL-3.0-or-later", GPL.format(";", ",", 3).replace("This program", "Night Owl 2")),
        ("GPL-2.0-or-later", GPL.format(":", ";", 2).replace("This program", "Night Owl 2")),
        ("LGPL-3.0-or-later", lesser.format(":", ",", 3)),
        ("LGPL-3.0-or-later", lesser.format(";", ";", 3)),
        ("ISC", ISC),
        ("Apache-2.0", APACHE_TEXT),
        ("Apache-2.0", APACHE.replace("Some Author", "Some Author. All rights reserved.")),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in detect_licenses(docs).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(rows)}
