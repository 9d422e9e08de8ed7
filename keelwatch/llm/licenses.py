"""Detect license notices and SPDX tags in texts with a single Aho-Corasick pass."""

import re
import string
from collections.abc import Mapping
from functools import lru_cache, partial
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from keelwatch.llm.arrays import find_true_runs
from keelwatch.llm.license_expressions import LICENSE_RISKS, evaluate
from keelwatch.llm.tasks import make_text_udf
from keelwatch.llm.words import sanitized_text

# Common license notice phrases, mapped to their license family.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1.0": "public-domain",
    "into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"

_TAG_SEPARATOR = re.compile(r"[ \t:=\"']*")
_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_NON_WORD_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)

_SCAN_SCHEMA = (
    "struct<n_words: long, score: double, findings: array<struct<"
    "start: long, end: long, phrase: string, labels: array<string>, risk: double>>>"
)


class _Finding(NamedTuple):
    start: int
    end: int
    phrase: str
    labels: list[str]
    risk: float


def _to_search_form(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words can match."""
    return f" {b' '.join(words).decode('latin-1')} "


@lru_cache(maxsize=1)
def _build_automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        words = phrase.encode().lower().translate(_NON_WORD_TO_SPACE).split()
        automaton.add_word(_to_search_form(words), (phrase, len(words)))
    automaton.make_automaton()
    return automaton


def _score_findings(findings: list[_Finding]) -> float:
    """Return the highest risk, ignoring findings contained in a longer finding."""
    score, max_end = 0.0, 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.end > max_end:
            score = max(score, finding.risk)
            max_end = finding.end
    return score


def _scan(notices: Mapping[str, str], text: str) -> tuple[int, float, list[_Finding]]:
    lowercased = text.encode().lower()
    normalized = lowercased.translate(_NON_WORD_TO_SPACE)
    words = normalized.split()
    search_text = _to_search_form(words)
    findings, tag_spans = [], []
    end = prev_position = 0
    for position, (phrase, length) in _build_automaton((*notices, SPDX_TAG)).iter(
        search_text
    ):
        end = end + search_text.count(" ", prev_position, position)
        prev_position = position
        if phrase == SPDX_TAG:
            tag_spans.append((end - length, end))
        else:
            risk = LICENSE_RISKS.get(notices[phrase], LICENSE_RISKS["unknown"])
            findings.append(
                _Finding(end - length, end, phrase, [notices[phrase]], risk)
            )
    if tag_spans:
        word_starts, word_ends = find_true_runs(
            np.frombuffer(normalized, np.uint8) != ord(" ")
        ).T.copy()
        latin1_text = lowercased.decode("latin-1")
        for start, end in tag_spans:
            risk, families, expr_end = evaluate(
                latin1_text, _TAG_SEPARATOR.match(latin1_text, word_ends[end - 1]).end()
            )
            findings.append(
                _Finding(
                    start,
                    word_starts.searchsorted(expr_end),
                    SPDX_TAG,
                    sorted(families),
                    risk,
                )
            )
    return len(words), _score_findings(findings), sorted(findings)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``findings`` and a risk ``score`` for each row.

    Only A-Z are lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters.
    A finding is a matched notice phrase or an SPDX tag with its expression. It holds the word
    offsets ``start`` and ``end`` (exclusive), plus ``phrase``, ``labels`` and ``risk``.

    All detected licenses apply, so the score is the highest risk among findings not contained in
    a longer one. Texts with no findings, including null texts, score 0. Rows are scanned
    independently, regardless of their IDs.
    """
    scan_text = partial(_scan, dict(notices))
    scan_udf = make_text_udf(
        docs.sparkSession, lambda texts: map(scan_text, texts.to_pylist()), _SCAN_SCHEMA
    )
    return docs.select("doc_id", scan_udf(sanitized_text()).alias("scan")).select(
        "doc_id", "scan.*"
    )
