"""Licences found in texts as authors paste them into files."""

from __future__ import annotations

import pytest

from rxstream.llm.licences import find_licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def licences_of(spark, *texts):
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    by_id = {r.doc_id: r.licences for r in found}
    return [by_id.get(i) for i in range(len(texts))]


def commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_wrapped_sentences_behind_lines_without_punctuation(spark, end):
    # The names are made up for the test.
    texts = [
        "/*\n" + commented(f"Copyright (c) 2020 Name\n\n{MIT}", " *") + "\n */\nint main",
        commented(f"A tool\nCopyright (c) 2020 Name\n{MIT}\nimport os", "#"),
        "A tool\nLicensed under the Apache\nLicense, Version 2.0\nCopyright 2020 Name",
        "A tool that is not released under the MIT License\nReleased under the MIT License for now",
    ]
    assert licences_of(spark, *[t.replace("\n", end) for t in texts]) == [["MIT"], ["MIT"], ["Apache-2.0"], None]


GPL = """{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{}

This program is distributed in the hope that it will be useful,"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
LATER = "either version {} of the License, or\n(at your option) any later version."
PUBLISHED = [
    (GPL.format("This program is free software:", ", " + LATER.format(3)), "GPL-3.0-or-later"),
    (GPL.format("Some Tool is free software:", ", " + LATER.format(3)), "GPL-3.0-or-later"),
    (GPL.format("This program is free software;", "; " + LATER.format(2)), "GPL-2.0-or-later"),
    (GPL.format("This program is free software:", ", version 3."), "GPL-3.0-only"),
    (GPL.format("This program is free software;", "; version 2."), "GPL-2.0-only"),
    (MIT, "MIT"), (BSD_2, "BSD-2-Clause"), (BSD_3, "BSD-3-Clause"), (APACHE, "Apache-2.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
]


def test_published_texts_are_recognised(spark):
    texts, names = zip(*PUBLISHED)
    expected = [[name] for name in names]
    assert licences_of(spark, *texts) == expected
    assert licences_of(spark, *[commented(t, " *") for t in texts]) == expected


STATEMENTS = [
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("The code is released under the MIT License.", ["MIT"]),
    ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0+ */", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: LGPL-3.0-or-later", ["LGPL-3.0-or-later"]),
    ("Released under the GNU Affero General Public License v3.0.", ["AGPL-3.0-only"]),
    ("Foo is distributed under the terms of the GNU GPLv3 or later.", ["GPL-3.0-or-later"]),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\n"
     "version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
     "copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("To the extent possible under law, Some Name has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
    ("The photos are available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported Licence.", ["CC-BY-NC-SA-3.0"]),
    ("This tool is not released under the MIT License.", None),
    ("This tool is not\nreleased under the MIT License.", None),
    ("This tool isn't licensed under the Apache License 2.0.", None),
    ("The tool was previously released under the MIT License.", None),
    ("Code released under the MIT License is common.", None),
    ("The library is released under the mitigation plan.", None),
    ("SPDX-License-Identifier is a tag for files", None),
]


def test_statements_within_sentences_and_tags(spark):
    texts, expected = zip(*STATEMENTS)
    got = [x and sorted(x) for x in licences_of(spark, *texts)]
    assert dict(zip(texts, got)) == dict(zip(texts, expected))
