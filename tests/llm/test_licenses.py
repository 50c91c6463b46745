"""Licence signatures: counted phrases equal a plain scan, and no keyword hides a match."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from qualm.llm import licenses

SHORT = {
    "Licensed under the GPLv3 or later.": "gpl-3.0",
    "LGPLv2.1 applies": "lgpl-2.1",
    "see AGPLv3": "agpl-3.0",
    "This code is GPL": "gpl",
    "Dual licence: MPL": "mpl",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Do What The Fuck You Want To Public License": "wtfpl",
    "released as CC Zero": "cc0",
    "GNU General Public Licence v2": "gpl-2.0",
    "Copyright © 2019 Somebody": "copyright",
    "placed into the public domain": "public-domain",
}


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_short_forms_are_found(spark):
    found = {r.doc_id: {d.label for d in r.found} for r in licenses.find_licenses(_docs(spark, list(SHORT))).collect()}
    assert [sorted(found[i]) for i in range(len(SHORT))] == [[label] for label in SHORT.values()]


def test_software_versions_are_no_licences(spark):
    texts = ["PHP 3.0 and Python 2.0 run here", "the epl title, the mit dem Hund", "copyright law"]
    assert all(r.found == [] and r.score == 0 for r in licenses.find_licenses(_docs(spark, texts)).collect())


@pytest.mark.parametrize("part", range(4))
def test_every_match_holds_a_keyword(part):
    for rule in licenses.RULES[part::4]:
        alphabet = "".join(sorted({c for c in re.sub(r"\\.", "", rule.pattern) if c.isalnum() or c in " ©"} | set("0123456789")))

        @settings(max_examples=15, deadline=None, database=None, derandomize=True, suppress_health_check=list(HealthCheck))
        @given(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True, alphabet=alphabet))
        def check(text):
            assert set(text.split()) & set(rule.keywords), (rule, text)

        check()


def test_counted_phrases_equal_a_plain_scan(spark):
    rng = random.Random(5)
    words = ["cc", "BY", "General", "public", "license", "all", "rights", "RESERVED", "by-nc", "é", "x1"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", ", ", "-", "  "]) for _ in range(rng.choice([0, 3, 40, 400]))) for _ in range(200)]
    for r in licenses.find_licenses(_docs(spark, texts)).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r.doc_id]))
        at, labels = [], set()
        for phrase, label in licenses.PHRASES:
            want = phrase.split()
            places = [i for i in range(len(own)) if own[i : i + len(want)] == want]
            at += places
            labels |= {label} if places else set()
        assert (r.n_words, r.n_base, set(r.base_labels)) == (len(own), len(at), labels)
        assert (r.first_word, r.last_word) == ((min(at), max(at)) if at else (None, None))
