from __future__ import annotations

import textwrap

import pytest
import regex

from gymfold.llm.license_rules import Rule, Rulebook, standard_rulebook
from gymfold.llm.licenses import _SENTENCE_END_PATTERN, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    collect_column,
    create_documents,
)

# The text comes from the public licenses. The copyright holders are fictional.
BSD_2 = """Copyright (c) 2020 The Example Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific prior permission.
"""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
SPDX_PREFIX = "SPDX-License-Identifier: "
GNU_TITLE_TEMPLATE = """      GNU {}GENERAL PUBLIC LICENSE
         Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
"""
GPL_TERMS = f"""
You have permission to link or combine any covered work with a work licensed
under version 3 of the GNU Affero General Public License into a single combined work.

      END OF TERMS AND CONDITIONS

      How to Apply These Terms to Your New Programs

{GNU_NOTICE_TEMPLATE.format("", 3)}

You should also get your employer (if you work as a programmer) or school,
if any, to sign a "copyright disclaimer" for the program, if necessary."""
MPL_NOTICE = """The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"); you may not use this file except in compliance with the License.

Portions created by Example are Copyright (C) 2001 Example. All Rights Reserved."""
GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document
under the terms of the GNU Free Documentation License, Version 1.3
or any later version published by the Free Software Foundation."""
GFDL_TERMS = f"""GNU Free Documentation License
Version 1.3, 3 November 2008

{GFDL_NOTICE}

If your document contains nontrivial examples of program code, we recommend releasing these
examples in parallel under your choice of free software license."""

CASES = {
    BSD_2: (["BSD-2-Clause"], "permissive"),
    textwrap.indent(BSD_2 + NON_ENDORSEMENT_CLAUSE, " * ", bool): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    f"{BSD_2}Some other words.\n{NON_ENDORSEMENT_CLAUSE}": (
        ["BSD-2-Clause"],
        "permissive",
    ),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    f"{MIT_NOTICE} {MIT_GRANT}": ([], "unknown"),
    textwrap.indent(GNU_NOTICE_TEMPLATE.format("", 2), "# "): (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1).replace("\n", "\r\n"): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "menu | home\nRELEASED UNDER THE MIT LICENCE\nmore": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0. "
    * 2: (["Apache-2.0"], "permissive"),
    "License: MIT\nLicensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "This work is in the public domain.": (["Public-Domain"], "public_domain"),
    "© Example. All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under the Example Corporate License.": ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They studied at MIT. The cat is under the table, right there.": ([], "none"),
    f"{SPDX_PREFIX}GPL-3.0-only AND CC-BY-NC-4.0": (
        ["GPL-3.0-only", "CC-BY-NC-4.0"],
        "restricted",
    ),
    f"{SPDX_PREFIX}MIT OR Apache-2.0": (["MIT", "Apache-2.0"], "permissive"),
    f"{SPDX_PREFIX}(GPL-2.0 WITH Linux-syscall-note) OR ISC": (
        ["GPL-2.0-only", "ISC"],
        "copyleft",
    ),
    f"{SPDX_PREFIX}GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "Licensed under the MIT license, unlike the GPL.": (["MIT"], "permissive"),
    "Not licensed under the GPL but released under the ISC licence.": (
        ["ISC"],
        "permissive",
    ),
    "This dataset is available under a confidential agreement with MIT.": ([], "none"),
    GNU_TITLE_TEMPLATE.format("") + GPL_TERMS: (["GPL-3.0-only"], "copyleft"),
    GNU_TITLE_TEMPLATE.format("LESSER "): (["LGPL-3.0-only"], "copyleft"),
    f"{GNU_TITLE_TEMPLATE.format('')}{GPL_TERMS}\n{SPDX_PREFIX}MIT": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    MPL_NOTICE: (["MPL-1.1"], "copyleft"),
    GFDL_NOTICE: (["GFDL-1.3-or-later"], "copyleft"),
    GFDL_TERMS: (["GFDL-1.3-only"], "copyleft"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "Use is governed by the Business Source License 1.1.": (["BUSL-1.1"], "restricted"),
    "Made available under the Open Database License.": (["ODbL-1.0"], "copyleft"),
    "All students are subject to MIT rules.": ([], "none"),
    "Guests are subject to the MIT code of conduct.": ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(scan_licenses(create_documents(spark, CASES)))


@pytest.mark.parametrize(("number", "expected"), list(enumerate(CASES.values())))
def test_detects_licenses_and_category(scanned, number, expected):
    assert (scanned[number]["licenses"], scanned[number]["category"]) == expected


def test_reports_matched_sentence_ids(scanned):
    expected = ["Copyright", "AllRightsReserved", "BsdGrant", "BsdSource", "BsdBinary"]
    assert scanned[0]["sentence_ids"] == expected


def test_handles_edge_case_texts_and_notice_at_end_of_long_text(spark):
    generator = TextGenerator(1)
    long_text = ". ".join(generator.text(12) for _ in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "license " * 50_000,
        f"{long_text}\nReleased under the MIT License.",
    ]
    categories = collect_column(
        scan_licenses(create_documents(spark, texts)), "category"
    )
    assert categories == [*["none"] * len(EDGE_CASE_TEXTS), "unknown", "permissive"]


def test_earlier_rule_consumes_matched_sentences(spark):
    rules = Rule("Long", "copyleft", "A B"), Rule("Short", "permissive", "A")
    rulebook = Rulebook("alpha", "alpha|beta", {"A": "^alpha$", "B": "^beta$"}, rules)
    docs = create_documents(
        spark, ["Alpha. Beta.", "Beta. Alpha.", "Alpha! Alpha? Beta"]
    )
    actual = collect_column(scan_licenses(docs, rulebook), "licenses")
    assert actual == [["Long"], ["Short"], ["Short", "Long"]]


def test_detects_each_license_from_its_spdx_identifier(spark):
    non_spdx_names = {"", "Public-Domain", "All-Rights-Reserved"}
    names = sorted(
        {rule.license for rule in standard_rulebook().rules} - non_spdx_names
    )
    docs = create_documents(spark, [SPDX_PREFIX + name for name in names])
    assert collect_column(scan_licenses(docs), "licenses") == [[name] for name in names]


def identify_expected_licenses(sentence: str, rulebook: Rulebook) -> list[str]:
    sentence_ids = []
    for grant_match in regex.finditer(rulebook.offer, sentence):
        remaining = sentence[grant_match.end() :]
        while True:
            patterns = [*rulebook.names.items(), (None, rulebook.glue)]
            matches = (
                (name, regex.match(f" ({pattern})(?= |$)", remaining))
                for name, pattern in patterns
            )
            name, match = next((pair for pair in matches if pair[1]), (None, None))
            if not match:
                break
            sentence_ids, remaining = (
                sentence_ids + [f"Under:{name}"] * bool(name),
                remaining[match.end() :],
            )
    return sentence_ids or [
        next(
            (n for n, p in rulebook.sentences.items() if regex.search(p, sentence)), "-"
        )
    ]


def scan_expected_licenses(text: str, rulebook: Rulebook) -> list[str]:
    sequence = []
    for raw in regex.split(_SENTENCE_END_PATTERN, text)[::2]:
        normalized = regex.sub(
            r"(?<=\d)\+", " or later ", raw.lower().replace("licenc", "licens")
        )
        sentence = " ".join(regex.findall(r"(?:[^\W_]|(?<=\d)\.(?=\d))+", normalized))
        if regex.search(r"\p{L}{2}", sentence):
            sequence += identify_expected_licenses(sentence, rulebook)
    for rule in rulebook.rules:
        first_id, *remaining_ids = rule.sentences.split()
        for start in range(len(sequence)):
            tail = sequence[start + 1 :]
            if sequence[start : start + 1] == [first_id]:
                if tail[: len(remaining_ids)] == remaining_ids:
                    sequence[start : start + 1 + len(remaining_ids)] = [rule]
                elif "..." in remaining_ids and remaining_ids[-1] in tail:
                    sequence[start : start + 2 + tail.index(remaining_ids[-1])] = [rule]
    licenses = [
        *dict.fromkeys(r.license for r in sequence if isinstance(r, Rule) and r.license)
    ]
    return [name for name in licenses if name != "All-Rights-Reserved"] or licenses


def test_random_notice_combinations_match_reference_implementation(spark):
    generator = TextGenerator(2)
    rulebook = standard_rulebook()
    parts = [part for notice in CASES for part in (notice, *notice.split("\n\n"))]
    parts += [f"{generator.text(8)}." for _ in range(20)]
    separators = ["\n\n", "\n", " ", " or "]
    texts = [
        generator.choice(separators).join(generator.sample(parts, 1 + n % 6))
        for n in range(200)
    ]
    actual = collect_column(scan_licenses(create_documents(spark, texts)), "licenses")
    assert actual == [scan_expected_licenses(text, rulebook) for text in texts]
