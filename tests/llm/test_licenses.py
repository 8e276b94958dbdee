import pytest

from anchorline.llm.license_rules import LicenseRule, SentencePattern
from anchorline.llm.licenses import scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_replaced,
    documents,
    with_conflicting_columns,
)

# The copyright holders in these notices are made up for the test.
BSD_START = """/* Copyright (c) 2020 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
ADVERTISING = (
    " * 3. All advertising materials mentioning features or use of it must name us.\n"
)
ENDORSEMENT = """ * 3. Neither the name of Example Works nor those of its contributors may be
 *    used to endorse or promote products derived from this software without permission.
"""
EXTRA_CLAUSE = " * 3. Redistribution on Sundays is forbidden.\n"
AS_IS = ' * THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy.\n"
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all. "
)
GPL_HEADER = """This program is free software; you can redistribute it and/or modify it
under the terms of the GNU {}General Public License as published by the Free Software
Foundation; either version {} of the License, or (at your option) any later version."""

# Long licenses, abridged to their opening and closing text around a placeholder body.
BODY = "Each licensee is addressed as you. " * 150
GPL_TERMS = f"""      GNU GENERAL PUBLIC LICENSE
   Version 3, 29 June 2007

{BODY}You may combine it with a work licensed under the GNU Affero General Public License.

END OF TERMS AND CONDITIONS

"""
GPL_APPENDIX = f"""To do so, attach the following notices to the program. {GPL_HEADER.format("", 3)}
You should have received a copy of the GNU General Public License along with this program.
"""
APACHE_TITLE = "  Apache License\n  Version 2.0, January 2004\n\n"
APACHE_TERMS = (
    f"{APACHE_TITLE}{BODY}Pay for accepting any such warranty or additional liability."
)

RESERVED = "LicenseRef-all-rights-reserved"
CASES = {
    "Released under the MIT License.": ["MIT"],
    "no full stop\nLicensed under the Apache License, Version 2.0.\nmore": [
        "Apache-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "LICENCED   UNDER\r\n  cc-by.": ["CC-BY"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    GPL_HEADER.format("", "2"): ["GPL-2.0-or-later"],
    GPL_HEADER.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    "// SPDX-License-Identifier: GPL-2.0+ OR MIT": ["GPL-2.0-or-later", "MIT"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. See there.": [
        "MPL-2.0"
    ],
    "All rights reserved. Released under the MIT License. All rights reserved.": [
        "MIT",
        RESERVED,
    ],
    BSD_START + AS_IS: ["BSD-2-Clause"],
    BSD_START + ENDORSEMENT + AS_IS: ["BSD-3-Clause"],
    BSD_START + ADVERTISING + ENDORSEMENT + AS_IS: ["BSD-4-Clause"],
    BSD_START + EXTRA_CLAUSE + AS_IS: [RESERVED],
    AS_IS + "\n" + BSD_START: [RESERVED],
    MIT_GRANT + MIT_NOTICE + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    GPL_TERMS: ["GPL-3.0-only"],
    GPL_TERMS + GPL_APPENDIX: ["GPL-3.0-only"],
    GPL_HEADER.format("", 3) + "\n\n" + GPL_TERMS: ["GPL-3.0-only", "GPL-3.0-or-later"],
    f"{GPL_TERMS}{MIT_GRANT}{MIT_NOTICE}\n\n{GPL_TERMS}{GPL_APPENDIX}": [
        "GPL-3.0-only",
        "MIT",
    ],
    APACHE_TERMS: ["Apache-2.0"],
    f"{APACHE_TERMS}\n\n{MIT_GRANT}{MIT_NOTICE}\n\n{APACHE_TERMS}": [
        "Apache-2.0",
        "MIT",
    ],
    f"{APACHE_TITLE}{MIT_GRANT}{MIT_NOTICE}\n\n{APACHE_TERMS}": ["Apache-2.0", "MIT"],
    APACHE_TITLE * 3000: [],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and wrote about the Apache license.": [],
    LONG_TEXT + ". Distributed under the ISC license.": ["ISC"],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(documents(spark, enumerate(CASES))).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_in_notices(scanned, text):
    assert scanned[text].licenses == CASES[text]
    assert scanned[text].license == next(iter(CASES[text]), None)


def test_reports_unknown_clause_in_sentence_order(scanned):
    expected = "RIGHTS_RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY UNKNOWN NO_WARRANTY"
    assert scanned[BSD_START + EXTRA_CLAUSE + AS_IS].sentence_ids == expected.split()
    assert scanned["Licensed under CC BY-NC 4.0."].categories == ["non-commercial"]


def test_supports_custom_rules(spark):
    sentences = [
        SentencePattern("SHARE", "share freely"),
        SentencePattern("TEA", "share your tea"),
    ]
    rules = [
        LicenseRule("Teaware", "kind", "SHARE TEA"),
        LicenseRule("Free", "open", "SHARE"),
    ]
    docs = documents(
        spark, [(1, "Share freely! Share your tea."), (2, "Share freely.")]
    )
    result = scan_licenses(docs, sentences=sentences, rules=rules, keywords=["share"])
    assert [row.licenses for row in result.orderBy("doc_id").collect()] == [
        ["Teaware"],
        ["Free"],
    ]


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark, capsys):
    result = scan_licenses(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    assert_only_replaced(result, "license licenses")
    actual = result.select(
        "license", "licenses", "categories", "sentence_ids"
    ).collect()
    assert actual == [(None, [], [], [])] * len(EDGE_CASE_ROWS)
    result.explain()
    assert not {"Exchange", "ArrowEvalPython"} & set(capsys.readouterr().out.split())


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
