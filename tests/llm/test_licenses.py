"""Test licence detection on notices with fictional copyright holders and synthetic context."""

from dataclasses import replace

from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)
from wattloom.llm.license_catalogue import DEFAULT_CATALOGUE, Catalogue, Rule
from wattloom.llm.licenses import scan_licenses

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it without restriction, subject to the following conditions:
"""
MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. """
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
BSD_GRANT = """Copyright (c) 2020 Example Org. All rights reserved.
Redistribution and use in source and binary forms are permitted provided that these are met:
"""
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT = """3. No name may be used to endorse or promote products derived from this
   software without specific prior written permission.\n"""

NOTICES = {
    MIT_GRANT + MIT_NOTICE + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    f"{MIT_GRANT}Then we went home. {MIT_NOTICE}": [],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + AS_IS: ["BSD-2-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NON_ENDORSEMENT + AS_IS: ["BSD-3-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ["All-Rights-Reserved"],
    "Released under the MIT License.": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Use it under the terms of the GNU Lesser General Public\n * Licence as published by the Free "
    "Software Foundation; either version 2.1 of the Licence.": ["LGPL-2.1"],
    "DISTRIBUTED UNDER THE GPLv2!": ["GPL-2.0"],
    "Licensed under the GPL.": ["GPL"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0. If a": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under the Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
    "All rights\nreserved.": ["All-Rights-Reserved"],
    "All rights reserved. Licensed under the MIT license.": ["MIT"],
    "This is not licensed under the MIT License.": [],
    "We compared the MIT License with the GPL.": [],
    "Er kam mit\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
}


def test_detects_licenses_by_clauses_and_clause_order(spark):
    rows = [
        (n, f"{generate_text(18, n)}\n{notice}\n\n{generate_text(20, n)}")
        for n, notice in enumerate(NOTICES)
    ]
    results = sorted(scan_licenses(documents(spark, rows)).collect())
    assert dict(zip(NOTICES, (row.licenses for row in results), strict=True)) == NOTICES


def test_reports_most_restrictive_license_and_evidence(spark):
    text = "© Example. Released under the MIT License. Art: licensed under CC BY-ND. No warranty."
    [result] = scan_licenses(
        documents(spark, [(1, f"{generate_text(180_000, 0)} {text}")])
    ).collect()
    evidence = ["COPYRIGHT", "UNDER_MIT", "UNDER_CC_BY_ND", "UNKNOWN"]
    assert tuple(result) == (1, "CC-BY-ND", "restricted", ["MIT", "CC-BY-ND"], evidence)


def test_handles_long_runs_of_separators_and_repeated_clauses(spark):
    unlicense_notice = (
        "This is free and unencumbered software released into the public domain. "
    )
    texts = ["licence " + separator * 200_000 + "x" for separator in ".-\n "]
    texts.append(unlicense_notice + "No warranty. " * 20_000)
    results = sorted(
        scan_licenses(documents(spark, enumerate(texts)))
        .select("doc_id", "licenses")
        .collect()
    )
    assert [row.licenses for row in results] == [[], [], [], [], ["Unlicense"]]


def test_supports_custom_catalogue(spark):
    rules = (Rule("House", "restricted", "GRANT LIMIT+"),)
    catalogue = Catalogue(
        {"GRANT": "house license", "LIMIT": "no distribution"}, "under", {}, rules
    )
    docs = documents(
        spark, [(1, "House licence. No distribution! No distribution at all.")]
    )
    assert scan_licenses(docs, catalogue).first().licenses == ["House"]


def test_edge_case_rows_have_no_license_and_scan_avoids_shuffle_and_python_udfs(
    spark, capsys
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = scan_licenses(docs)
    plan = get_query_plan(result_df, capsys)
    assert plan.count("Exchange") == get_query_plan(docs, capsys).count("Exchange")
    assert "Python" not in plan
    assert sort_rows(result_df.collect()) == sort_rows(
        (row[0], None, None, [], []) for row in make_edge_case_rows()
    )


def test_stem_prefilter_does_not_change_results(spark):
    # Synthetic notices that do not contain the word "licence".
    short_notices = {
        "This code is provided under Apache 2.0.": ["Apache-2.0"],
        "Offered under MIT.": ["MIT"],
        "This file is covered by MPL 2.0.": ["MPL-2.0"],
        "Governed by EPL 2.0.": ["EPL-2.0"],
        "Subject to the terms of zlib.": ["Zlib"],
        "Shared under ISC.": ["ISC"],
        "CC_BY 4.0": ["CC-BY-4.0"],
        'It is provided "as is".': [],
        "© 2020": [],
    }
    docs = documents(
        spark,
        enumerate([*short_notices, *NOTICES, *DEFAULT_CATALOGUE.clauses.values()]),
    )
    results = sorted(scan_licenses(docs).collect())
    assert [row.licenses for row in results[: len(short_notices)]] == list(
        short_notices.values()
    )
    assert results == sorted(
        scan_licenses(docs, replace(DEFAULT_CATALOGUE, stems=())).collect()
    )
