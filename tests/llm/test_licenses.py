"""The licence scan. The notices quote public licences; their holders are made up for the test."""

from __future__ import annotations

import re

from scorebox.llm import queries, sql
from scorebox.llm.licenses import scan_licenses
from tests.compare import query_duckdb, assert_same_rows, data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.rows import rows

BSD_PREAMBLE = """/* Copyright (c) 2020 A. Nobody
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice, and so on.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody Inc. nor any other may be used to endorse or promote products
 * derived from this software.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software:\n\n"
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

CASES = {
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE_CLAUSE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE_CLAUSE + MIT_GRANT: [],
    "# you can redistribute it and/or modify it under the terms of the GNU General\n# Public License as published by "
    "the Free Software Foundation; either version 2 of the\n# License, or (at your option) any later version.": [
        "GPL-2.0-or-later"
    ],
    "Released under the GNU Lesser General Public Licence (LGPL) v2.1.": ["LGPL-2.1"],
    "LICENSED UNDER GPLv3! Available under CC BY-NC-SA 4.0. Licensed under GPLv3.": [
        "GPL-3.0",
        "CC-BY-NC-SA-4.0",
    ],
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": [
        "CC-BY-NC-4.0"
    ],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT\nint main": ["MIT"],
    'no full stop\nLicensed under the Apache License, Version 2.0 (the "License");': [
        "Apache-2.0"
    ],
    "This is not licensed under the MIT License. She studied the Apache License 2.0 at MIT.": [],
    "word. " * 200_000 + "All rights reserved.": ["All-Rights-Reserved"],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def test_detects_licenses_from_ordered_sentences(spark):
    texts = [*CASES, MIT_GRANT + MIT_NOTICE_CLAUSE + WARRANTY_DISCLAIMER]
    actual = rows(
        scan_licenses(documents(spark, texts)),
        "doc_id",
        "licenses",
        "license",
        "sentence_ids",
    )
    assert [licenses for _, licenses, _, _ in actual] == [CASES[text] for text in texts]
    assert all(
        first_license == (licenses[0] if licenses else None)
        for _, licenses, first_license, _ in actual
    )
    assert (
        actual[3][3] == ["mit-permission", "mit-keep-notice", "no-warranty"]
        and actual[13][3] == ["unknown"] * 2
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_query_matches_duckdb_without_python_udfs_or_shuffles(spark, capsys):
    dataset_dir = data_dir("sf0.1")
    licenses_df = queries.document_licenses(spark, dataset_dir)
    licenses_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    exploded_df = licenses_df.selectExpr("doc_id", "explode(licenses) AS license")
    assert_same_rows(exploded_df, query_duckdb(dataset_dir, sql.ONE_LINE_LICENSES))
