"""License detection tests. The notices quote public licenses; the copyright holders are fictional."""

import pyarrow.parquet as pq

from cotally.llm import plans
from cotally.llm.license_catalogue import LicenseCatalogue, LicenseRule
from cotally.llm.licenses import scan_licenses
from tests.llm.support import documents, get_executed_plan, with_conflicting_columns
from tests.support import data_dir, collect_sorted_rows

BSD_GRANT = """ * Copyright (c) 1999 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT = """ * 3. Neither the name of Example nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
WARRANTY_DISCLAIMER = '\n * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS". IN NO EVENT SHALL THE AUTHORS BE LIABLE.\n'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy\r
# of this software, to deal in it, subject to the following conditions:\r
#\r
# The above copyright notice and this permission notice shall be included in all copies.\r
"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""

LICENSE_CASES = [
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NO_ENDORSEMENT + WARRANTY_DISCLAIMER,
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + WARRANTY_DISCLAIMER,
        ["All-Rights-Reserved", "BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_BINARY + BSD_SOURCE + WARRANTY_DISCLAIMER,
        ["All-Rights-Reserved"],
        "reserved",
    ),
    (MIT + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (
        MIT + "The Software shall be used for Good, not Evil.\n" + WARRANTY_DISCLAIMER,
        ["JSON"],
        "permissive",
    ),
    (MIT + "The software must not be sold.\n" + WARRANTY_DISCLAIMER, [], "unknown"),
    (GPL, ["GPL-3.0-or-later"], "share-alike"),
    (
        "Available under the GNU Lesser General Public Licence v. 2.1.",
        ["LGPL-2.1"],
        "share-alike",
    ),
    ("Released under GPLv2+", ["GPL-2.0-or-later"], "share-alike"),
    (
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Text is under a Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "share-alike",
    ),
    (
        "License: MIT\n\nPictures are licensed under CC BY-NC-ND 3.0!",
        ["MIT", "CC-BY-NC-ND-3.0"],
        "non-commercial",
    ),
    (
        "This work is in the public domain. This work is in the public domain.",
        ["Public-Domain"],
        "public-domain",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("The MIT License is popular.", [], "unknown"),
    (
        "Plain words. " * 100_000 + "x" * 500_000 + "\nTous droits réservés",
        ["All-Rights-Reserved"],
        "reserved",
    ),
    *[
        ("They studied under the MIT professor.", [], "none"),
        ("", [], "none"),
        ("", [], "none"),
        (None, [], "none"),
    ],
]


def test_identifies_licenses_by_sentence_sequence(spark):
    docs = with_conflicting_columns(
        documents(spark, [text for text, *_ in LICENSE_CASES]),
        "licenses",
        "terms",
        "sentence_ids",
    )
    scanned = scan_licenses(docs)
    rows = collect_sorted_rows(
        scanned.select("doc_id", "licenses", "terms", "sentence_ids")
    )
    assert [row[1:3] for row in rows] == [case[1:] for case in LICENSE_CASES]
    assert rows[5][3] == ["MitGrant", "MitNotice", "Unknown", "AsIs", "NoLiability"]
    assert scanned.columns == docs.columns and "Exchange" not in get_executed_plan(
        scanned
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_supports_custom_catalogue(spark):
    sentences = {"Staff": "for staff only", "Ask": "staff must ask"}
    catalogue = LicenseCatalogue(
        ["staff"], sentences, [LicenseRule("House", "reserved", "Staff Ask")]
    )
    docs = documents(
        spark,
        ["For STAFF only. Really. Staff must ask.", "Staff must ask. For staff only."],
    )
    assert collect_sorted_rows(
        scan_licenses(docs, catalogue).select("doc_id", "licenses")
    ) == [(0, ["House"]), (1, [])]


def test_document_licenses_matches_substring_search(spark):
    notices = {
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    sf_dir = data_dir("sf0.01")
    docs = pq.read_table(f"{sf_dir}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: {
            name for phrase, name in notices.items() if phrase in row["text"]
        }
        for row in docs
    }
    assert set().union(*expected.values()) == set(notices.values())
    assert {
        row.doc_id: set(row.licenses)
        for row in plans.document_licenses(spark, sf_dir).collect()
    } == expected
