"""Tests for license detection by ordered sentence matching. Copyright holders in the test data are fictional."""

import re

import pytest

from flightlens.llm.license_rules import CATEGORIES, RULES, SENTENCES
from flightlens.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_texts_df,
    random_text,
)

MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software to use it."
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD = """/* Copyright 2031 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Example, Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission."""
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
GNU_TEXT = """   GNU {} LICENSE
      Version {}

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
APACHE_TITLE = "   Apache License\n   Version 2.0, January 2004\n"
APACHE_TERMS = """
   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document."""
MPL_1_1_NOTICE = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License. All Rights Reserved."""

CASES = {
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "All rights reserved.": ["All-Rights-Reserved"],
    "menu | home |\nRELEASED   under the\tMIT licence": ["MIT"],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": [
        "CC-BY-NC-SA-3.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0-or-later"],
    "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
    GNU.format("", 3): ["GPL-3.0-or-later"],
    GNU.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GNU_TEXT.format("LESSER GENERAL PUBLIC", "3, 29 June 2007"): ["LGPL-3.0-only"],
    GNU_TEXT.format("LESSER GENERAL PUBLIC", "2.1, February 1999"): ["LGPL-2.1-only"],
    GNU_TEXT.format("Free Documentation", "1.3, 3 November 2008"): ["GFDL-1.3-only"],
    APACHE_TITLE + APACHE_TERMS: ["Apache-2.0"],
    APACHE_TITLE: [],
    MPL_1_1_NOTICE: ["MPL-1.1"],
    "It is subject to the terms of the Mozilla Public License,\nv. 2.0.": ["MPL-2.0"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": [
        "Apache-2.0",
        "MIT",
    ],
    "Dual licensed under the MIT or GPL Version 2 licenses.": ["MIT", "GPL-2.0-only"],
    "// SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)\nint x;": [
        "GPL-2.0-or-later",
        "MIT",
    ],
    "It is not licensed under the MIT License or the Apache License 2.0.": [],
    "The tool was released to MIT and Apache members.": [],
    BSD: ["BSD-2-Clause"],
    BSD + ENDORSEMENT: ["BSD-3-Clause"],
    f"{MIT_GRANT}\n\n{MIT_CONDITION}\n\n{WARRANTY_DISCLAIMER}": ["MIT"],
    f"{MIT_GRANT}\n\n{WARRANTY_DISCLAIMER}": ["MIT-0"],
    f"{MIT_CONDITION} {MIT_GRANT}": [],
    f"{MIT_GRANT} One. Two. Three. {MIT_CONDITION}": [],
    "This is not licensed under the MIT License.": [],
    "We compared the MIT License with the Apache License, Version 2.0.": [],
    "The tool was released to MIT students.": [],
    "Released under the MIT License. Licensed under CC BY-SA 4.0. Released under the MIT License.": [
        "MIT",
        "CC-BY-SA-4.0",
    ],
    f"{random_text(1, 30_000).replace('a ', 'a. ')}{'!' * 50_000} Released under CC0.": [
        "CC0-1.0"
    ],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


@pytest.fixture(scope="module")
def scanned(spark):
    """Map each text in CASES to its license scan result."""
    return dict(
        zip(
            CASES,
            collect_sorted_by_id(scan_licenses(make_texts_df(spark, CASES))),
            strict=True,
        )
    )


@pytest.mark.parametrize("text", CASES, ids=lambda text: ascii(text)[:40])
def test_detects_expected_licenses(scanned, text):
    assert scanned[text].licenses == CASES[text]


def test_reports_most_restrictive_license(scanned):
    most_restrictive = {
        tuple(row.licenses): (row.license, row.category) for row in scanned.values()
    }
    assert most_restrictive["MIT", "CC-BY-SA-4.0"] == ("CC-BY-SA-4.0", "copyleft")
    assert most_restrictive["All-Rights-Reserved",] == (
        "All-Rights-Reserved",
        "proprietary",
    )
    assert most_restrictive[()] == (None, None)


def test_reports_known_sentences_that_match_no_rule(scanned):
    assert scanned[f"{MIT_CONDITION} {MIT_GRANT}"].unmatched_sentences == [
        "mit-condition",
        "mit-grant",
    ]
    assert scanned[BSD + ENDORSEMENT].unmatched_sentences == []


def test_rules_and_sentence_patterns_are_consistent():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences
    } == SENTENCES.keys()
    assert {rule.category for rule in RULES} == set(CATEGORIES)
    assert all(re.compile(pattern).groups == 0 for pattern in SENTENCES.values())
