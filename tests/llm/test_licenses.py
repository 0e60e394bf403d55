"""Tests for license detection. The notices quote public license texts; the copyright holders are fictional."""

import pytest

from tests.llm.helpers import random_text, table, to_multiset, with_conflicting_columns
from tradelake.llm.license_rules import LICENSE_NAME_PATTERNS, RULES, SENTENCE_PATTERNS
from tradelake.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2020 Example, Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = " * 3. Neither the name of Example Inc. may be used to endorse or promote products derived from it.\n"
ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must display this.\n"
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, to deal in it.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU = (
    "# This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General\n"
    "# Public License as published by the Free Software Foundation; either version {} of the License, or\n"
    "# (at your option) any later version."
)

NOTICES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "no stop\nLicensed under the Apache License, Version 2.0.\nmore": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "ALL%%% RIGHTS | RESERVED": (["All-Rights-Reserved"], "proprietary"),
    "Distributed under the GPLv2 or the MIT licence.": (["GPL-2.0", "MIT"], "copyleft"),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "Subject to the terms of the Mozilla Public\n * License, v. 2.0. If not.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public-domain",
    ),
    GNU.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    GNU.format("Affero ", 3): (["AGPL-3.0-or-later"], "copyleft"),
    BSD: (["BSD-2-Clause", "All-Rights-Reserved"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause", "All-Rights-Reserved"], "permissive"),
    BSD
    + ADVERTISING
    + ENDORSEMENT: (["BSD-4-Clause", "All-Rights-Reserved"], "permissive"),
    BSD
    + "Something else entirely. "
    + ENDORSEMENT: (["BSD-2-Clause", "All-Rights-Reserved"], "permissive"),
    BSD
    + ENDORSEMENT
    + BSD: (["BSD-3-Clause", "BSD-2-Clause", "All-Rights-Reserved"], "permissive"),
    f"{MIT}{MIT_NOTICE} {MIT}{MIT_NOTICE}": (["MIT"], "permissive"),
    f"{MIT_NOTICE} {MIT}": (["MIT-0"], "permissive"),
    "Example licenses this file to you under the Apache License, Version 2.0 (the 'License'). Unless agreed, software"
    " distributed under the License comes without warranties.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Use of this source code is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    "Released under the BSD 3-Clause License.": (["BSD-3-Clause"], "permissive"),
    "Licensed under the Business Source License 1.1.": (["BUSL-1.1"], "restricted"),
    "Released under the Example Community License.": (["Unknown"], "unknown"),
    "SPDX-License-Identifier: LicenseRef-Example": (["Unknown"], "unknown"),
    "Code is released under the MIT License. Art is licensed under our own terms.": (
        ["MIT", "Unknown"],
        "unknown",
    ),
    "This file is not licensed under the MIT License.": ([], None),
    "It was released under pressure. The MIT license is popular.": ([], None),
    "The study was published under a grant from MIT.": ([], None),
    "A driving licence is a right.": ([], None),
    f"{random_text(1, 100_000)}. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    **{
        f"// SPDX-License-Identifier: {name}\nint x;": ([name], category)
        for name, (category, _) in LICENSE_NAME_PATTERNS.items()
    },
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(table(spark, enumerate(NOTICES))).collect()
    }


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice[-50:])
def test_detects_licenses_and_category(scanned, notice):
    assert (scanned[notice].licenses, scanned[notice].license_category) == NOTICES[
        notice
    ]


def test_sentences_are_reported_in_document_order(scanned):
    expected = [
        "rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
        "bsd-endorsement",
    ]
    assert scanned[BSD + ENDORSEMENT].license_sentences == expected


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {sentence for rule in RULES for sentence in rule.sentences} == set(
        SENTENCE_PATTERNS
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "License: MIT"),
        (3, "License: MIT"),
        (3, "License: MIT"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "licenses", "License_Category"
    )
    expected = [
        (1, [], None),
        (2, [], None),
        *[(doc_id, ["MIT"], "permissive") for doc_id in (None, 3, 3)],
    ]
    assert to_multiset(
        scan_licenses(docs_df)
        .select("doc_id", "licenses", "license_category")
        .collect()
    ) == to_multiset(expected)
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, data_root, capsys):
    scan_licenses(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
