"""Licence statements in made-up texts."""

from __future__ import annotations

import textwrap

import pytest

from starloom.llm.licences import LICENCE_RULES, LicenceRules, find_licences


def test_every_rule_recognises_its_own_sentences():
    rules = LicenceRules(LICENCE_RULES)
    for licence, sentences in LICENCE_RULES:
        text = "Some words first.\n" + ".\n".join(sentences) + ".\nMore words."
        assert licence in [m[0] for m in rules.recognise(text)], licence


def test_order_gaps_and_longest_rule():
    rules = LicenceRules([("one", ["alpha rule"]), ("two", ["alpha rule", "beta rule"])])
    assert rules.recognise("Alpha rule. Beta rule. Alpha  RULE! x. y. z. Beta rule.") == [("two", 0, 1), ("one", 2, 2)]
    assert rules.recognise("Beta rule. Not the alpha rule.") == []


def test_odd_rows_and_empty_table(spark, odd, empty):
    assert find_licences(odd).count() == 0 and find_licences(empty).count() == 0
    df = spark.createDataFrame([(1, "Words.\nReleased under the MIT License."), (1, "Words.\nReleased under the MIT License.")], "doc_id long, text string")
    assert [tuple(r) for r in find_licences(df).collect()] == [(1, "MIT", 1, 1)] * 2


GNU = """{what} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) any later version.

{what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {title} for more details."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
NOTICES = {
    "GPL-2.0-or-later": GNU.format(what="This program", stop=";", comma=";", title="General Public License", version="2"),
    "GPL-3.0-or-later": GNU.format(what="This program", stop=":", comma=",", title="General Public License", version="3"),
    "LGPL-2.1-or-later": GNU.format(what="This library", stop=";", comma=";", title="Lesser General Public License", version="2.1"),
    "AGPL-3.0-or-later": GNU.format(what="This program", stop=":", comma=",", title="Affero General Public License", version="3"),
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
}


@pytest.mark.parametrize("licence", NOTICES)
def test_notices_however_wrapped_and_in_comments(licence):
    rules = LicenceRules(LICENCE_RULES)
    for width in (10_000, 79, 66, 50, 41):
        lines = [line for part in NOTICES[licence].split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
        for first, mark, last in (("", "", ""), ("/*\n", " * ", "\n */"), ("", "// ", ""), ("", "# ", ""), ("", "dnl ", "")):
            text = "Some words.\n" + first + "\n".join(mark + line for line in lines) + last + "\nint main;"
            assert [m[0] for m in rules.recognise(text)] == [licence], text


def test_a_name_with_a_stop_and_denied_licences():
    rules = LicenceRules(LICENCE_RULES)
    assert [m[0] for m in rules.recognise(NOTICES["BSD-3-Clause"].replace("the copyright holder", "Example Inc."))] == ["BSD-3-Clause"]
    assert rules.recognise("This is not released under the MIT License.") == []


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("This project is licensed under the MIT License - see the LICENSE.md file for details.", ["MIT"]),
        ("Distributed under the MIT License. See LICENSE for more information.", ["MIT"]),
        ("// SPDX-License-Identifier: Apache-2.0\nint main;", ["Apache-2.0"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
        ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */", ["MIT", "Apache-2.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Shared under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence, as ever.", ["CC-BY-NC-SA-3.0"]),
        ("The text is licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("Licensed under either of the Apache License, Version 2.0 or the MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("It is free, and released under the GPLv3 or any later version.", ["GPL-3.0-or-later"]),
        ("The code is available under the 3-clause BSD license.", ["BSD-3-Clause"]),
        ("This is not legal advice. The code is released under the MIT License.", ["MIT"]),
        ("This code isn't licensed under the MIT License.", []),
        ("It was never released under the Apache License 2.0.", []),
        ("It is no longer available under CC BY 4.0.", []),
        ("It is released, but not under the MIT License.", []),
        ("She studied under MIT professors.", []),
        ("Released under the mitigation plan.", []),
    ],
)
def test_short_statements_anywhere_in_a_sentence(text, licences):
    assert [m[0] for m in LicenceRules(LICENCE_RULES).recognise(f"Some words.\n{text}\nMore words.")] == licences


def test_a_long_list_of_names_in_a_notice():
    names = ", ".join(f"the University of Town {i}" for i in range(200))
    text = NOTICES["BSD-3-Clause"].replace("the copyright holder", names)
    assert [m[0] for m in LicenceRules(LICENCE_RULES).recognise(text)] == ["BSD-3-Clause"]
