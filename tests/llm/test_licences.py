from collections import Counter

import pytest

from quarry.llm.licences import PROPRIETARY, licence_counts, scan_licences

MIT = """MIT License

Copyright (c) 2020 Some Body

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
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC = """Copyright (c) 2004-2010 by Some Consortium

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In
no event will the authors be held liable for any damages arising from the use of
this software.

Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to
the following restrictions:

1. The origin of this software must not be misrepresented.
2. Altered source versions must be plainly marked as such.
3. This notice may not be removed or altered from any source distribution."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

#: Texts made up around usual notices, with the notices that they hold.
CASES = [
    (MIT, {"mit": 1}),
    (ISC, {"isc": 1}),
    (ZLIB, {"zlib": 1}),
    (APACHE, {"apache": 1}),
    (f"{APACHE}\n\nSome code.\n\n{MIT}\n\n{MIT}", {"apache": 1, "mit": 2}),
    ("word " * 30000 + MIT + " word" * 30000 + "\nReleased under the MIT License.", {"mit": 2}),
    ("Released under the MIT License. Released under the MIT License.", {"mit": 2}),
    ("Dual-licensed under MIT or Apache-2.0.", {"mit": 1, "apache": 1}),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", {"lgpl": 1}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", {"cc-by-nc-sa": 1}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by": 1}),
    ("Text is available under CC-BY-SA-4.0.", {"cc-by-sa": 1}),
    ("Distributed under the Boost Software License, Version 1.0.", {"boost": 1}),
    ("Released under the Eclipse Public License 2.0", {"epl": 1}),
    ("This font is licensed under the SIL Open Font License, Version 1.1.", {"ofl": 1}),
    ("Released under the Zebra Open License 1.3.", {"unknown": 1}),
    ("Code: MIT License; docs: CC BY 4.0", {"mit": 1, "cc-by": 1}),
    ("Dual MIT/BSD license", {"mit": 1, "bsd": 1}),
    ("This project uses the MIT license.", {"mit": 1}),
    ("This library is covered by the GPL.", {"gpl": 1}),
    ("Both libraries are BSD-licensed.", {"bsd": 1}),
    ("The maintainers license this work under the Apache License 2.0.", {"apache": 1}),
    ("This project does not use the MIT license.", {}),
    ("The firm was sued over the GPL.", {}),
    ("She took artistic license with the story.", {}),
    ("The MIT License confuses beginners.", {}),
    ("The GNU General Public License was first published in 1989.", {}),
    ("Her thesis covers the Mozilla Public License in depth.", {}),
    ("The museum got its licence under the new act.", {}),
    ("Copyright 2020 Some Body. All rights reserved.", {}),
    ("", {}),
    (None, {}),
]


@pytest.mark.parametrize("form", [
    lambda t: t, str.upper, lambda t: " ".join(t.split()), lambda t: "\n".join(f" * {line}" for line in t.replace(" ", "\n", 3).split("\n")),
], ids=["as written", "upper case", "one line", "commented"])
def test_notices_in_every_form(spark, form):
    rows = [(i, text and form(text), "x") for i, (text, _) in enumerate(CASES)]
    found = Counter((r.doc_id, r.family) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string, family string")).collect()
                    if r.family != PROPRIETARY)
    assert found == {(i, f): n for i, (_, families) in enumerate(CASES) for f, n in families.items()}


def test_counts_per_document_and_family(spark, small):
    counts = licence_counts(spark, small)
    assert counts.columns == ["doc_id", "family", "notices"]
    rows = counts.collect()
    assert len({(r.doc_id, r.family) for r in rows}) == len(rows) and min((r.notices for r in rows), default=1) > 0
