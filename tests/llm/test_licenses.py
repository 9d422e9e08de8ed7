"""Tests for license notices and expressions. The notices are test data and grant no license."""

import re

import pytest

from keelwatch.llm import queries
from keelwatch.llm.license_expressions import evaluate
from keelwatch.llm.licenses import scan_licenses
from tests.llm.corpus import (
    build_documents,
    build_edge_case_documents,
    generate_text,
    write_tables,
)

BASE_LICENSES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@pytest.mark.parametrize(
    "expression, risk, families",
    [
        ("mit", 0.1, "mit"),
        ("gpl-2.0+ or mit */", 0.1, "gpl mit"),
        ("mit or mpl-2.0 and gpl-3.0-or-later", 0.1, "gpl mit mpl"),
        ("(mit or mpl-2.0) and gpl-3.0-only", 0.7, "gpl mit mpl"),
        ("agpl-3.0 and ((mit)) or cc0-1.0", 0.0, "agpl mit public-domain"),
        ("mpl-2.0 and gpl-2.0 with classpath-exception-2.0", 0.525, "gpl mpl"),
        ("apache-2.0 with commons-clause", 0.6, "apache"),
        ("cc-by-nc-sa-4.0 applies or mit", 0.9, "cc-by-nc"),
        ("gpl-3.0\nor mit", 0.7, "gpl"),
        ("mit) and gpl-2.0", 0.1, "mit"),
        ("(mit or gpl-2.0", 0.7, "gpl mit unknown"),
        ("mit and", 0.6, "mit unknown"),
        ("mit with (x)", 0.6, "mit unknown"),
        ("", 0.6, "unknown"),
        pytest.param("(" * 5000 + "isc" + ")" * 5000, 0.1, "isc", id="deep"),
    ],
)
def test_expressions_follow_operator_precedence(expression, risk, families):
    assert evaluate(expression)[:2] == (pytest.approx(risk), set(families.split()))


def test_license_report_matches_brute_force_scan(spark, tmp_path):
    cases = {
        "CC-BY cc\n\nby, acc by cc bye écc by": ("cc-by", 0.2),
        "GNU Lesser General_Public License": ("gpl,lgpl", 0.4),
        "é // SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT)": (
            "cc-by,cc-by-nc,mit",
            0.1,
        ),
        "SPDX-License-Identifier": ("unknown", 0.6),
        f"MIT License {generate_text(0, 30_000)} ALL RIGHTS RESERVED": (
            "mit,reserved",
            1.0,
        ),
    }
    texts = [*cases, *(row[1] for row in build_edge_case_documents())]
    folder = write_tables(tmp_path, build_documents(texts))
    actual = sorted(queries.license_report(spark, folder).collect())
    for row, text in zip(actual, texts, strict=True):
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = {
            start: label
            for phrase, label in BASE_LICENSES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:] == (
            len(words),
            len(matches),
            first,
            last,
            labels,
            *cases.get(text, ("", 0)),
        )


def test_scans_rows_with_duplicate_or_null_ids(unkeyed):
    assert sorted(row.n_words for row in scan_licenses(unkeyed).collect()) == [
        0,
        60,
        60,
        60,
        60,
    ]
