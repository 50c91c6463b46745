"""Licence and copyright statements found by ordered signature rules.

Texts are read as lower-case words (runs of ASCII letters, ASCII digits and
characters beyond ASCII), so line breaks and punctuation don't matter. Each
rule is a regular expression over the words joined by single spaces. A rule
runs only on texts that hold one of its keywords, which are looked up by word hash.
Of overlapping detections, one that lies within another of the same or a
higher priority is dropped.

Null and empty texts have no words and no detections.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import NOT_ALPHANUMERIC, alphabet, blocks, split_words


class Rule(NamedTuple):
    """What a match means, the pattern, words of which every match holds one, and the rank among overlapping matches."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int


#: Phrases whose places are counted, whatever other rules say: words and label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: How sure a detection of each priority is.
CONFIDENCE = {1: 0.5, 2: 0.7, 3: 0.85, 4: 0.95}

#: Licences by label: full title, short name (none where it also names a program's version), versions.
FAMILIES = (
    ("agpl", "(?:gnu )?affero general public licen[cs]e", "agpl", "1 0|3 0"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public licen[cs]e", "lgpl", "2 0|2 1|3 0"),
    ("gpl", "(?:gnu )?general public licen[cs]e", "gpl", "1 0|2 0|3 0"),
    ("gfdl", "(?:gnu )?free documentation licen[cs]e", "gfdl", "1 1|1 2|1 3"),
    ("apache", "apache (?:software )?licen[cs]e", "apache", "1 0|1 1|2 0"),
    ("mpl", "mozilla public licen[cs]e", "mpl", "1 0|1 1|2 0"),
    ("epl", "eclipse public licen[cs]e", "epl", "1 0|2 0"),
    ("eupl", "european union public licen[cs]e", "eupl", "1 0|1 1|1 2"),
    ("cddl", "common development and distribution licen[cs]e", "cddl", "1 0|1 1"),
    ("cpl", "common public licen[cs]e", "cpl", "1 0"),
    ("ipl", "ibm public licen[cs]e", "ipl", "1 0"),
    ("osl", "open software licen[cs]e", "osl", "1 0|2 0|2 1|3 0"),
    ("afl", "academic free licen[cs]e", "afl", "1 1|1 2|2 0|2 1|3 0"),
    ("artistic", "(?:perl )?artistic licen[cs]e", "artistic", "1 0|2 0"),
    ("bsl", "boost software licen[cs]e", "bsl", "1 0"),
    ("busl", "business source licen[cs]e", "busl", "1 1"),
    ("sspl", "server side public licen[cs]e", "sspl", "1 0"),
    ("ofl", "(?:sil )?open font licen[cs]e", "ofl", "1 0|1 1"),
    ("odbl", "open (?:data commons )?database licen[cs]e", "odbl", "1 0"),
    ("php", "php licen[cs]e", "", "3 0|3 01"),
    ("python", "python (?:software foundation )?licen[cs]e", "psf", "2 0"),
    ("zpl", "zope public licen[cs]e", "zpl", "1 1|2 0|2 1"),
    ("cecill", "cecill (?:free software )?licen[cs]e", "cecill", "1 0|2 0|2 1"),
    ("lppl", "latex project public licen[cs]e", "lppl", "1 0|1 1|1 2|1 3"),
    ("ms-pl", "microsoft public licen[cs]e", "ms pl", "1 0"),
    ("upl", "universal permissive licen[cs]e", "upl", "1 0"),
    ("mulan", "mulan permissive software licen[cs]e", "mulanpsl", "1 0|2 0"),
)

#: Single statements: label, pattern, keywords. Notices and sentences of licence texts tell a licence without its name.
STATEMENTS = (
    # Short names
    ("gpl", "gpl(?:ed)?", "gpl gpled"),
    ("gpl-2.0", "gpl2(?: 0)?", "gpl2"),
    ("gpl-3.0", "gpl3(?: 0)?", "gpl3"),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl-2.1", "lgpl2 ?1|lgpl21", "lgpl2 lgpl21"),
    ("lgpl-3.0", "lgpl3(?: 0)?", "lgpl3"),
    ("agpl", "agpl", "agpl"),
    ("agpl-3.0", "agpl3(?: 0)?", "agpl3"),
    ("mpl", "mpl(?: licen[cs]ed)?", "mpl"),
    ("mpl-2.0", "mpl2(?: 0)?", "mpl2"),
    ("gfdl", "gfdl|gnu fdl", "gfdl fdl"),
    ("apache-2.0", "asl 2 0", "asl"),
    ("bsd-2-clause", "bsd 2 clause|2 clause bsd|(?:simplified|freebsd) bsd|freebsd licen[cs]e", "bsd freebsd"),
    ("bsd-3-clause", "bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd", "bsd"),
    ("bsd-4-clause", "bsd 4 clause|4 clause bsd|(?:original|old) bsd licen[cs]e", "bsd"),
    ("bsd", "0bsd|bsd zero clause", "0bsd bsd"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0(?: 1 0)?(?: universal)?", "cc0"),
    ("cc0", "cc zero|creative commons zero", "zero"),
    ("unlicense", "unlicen[cs]e", "unlicense unlicence"),
    # Names
    ("mit", "(?:the )?(?:mit|expat|x11) (?:x11 )?(?:style )?licen[cs]ed?", "mit expat x11"),
    ("bsd", "(?:[234] clause |new |simplified |modified )?bsd (?:[234] clause )?(?:style )?licen[cs]ed?", "bsd"),
    ("isc", "(?:the )?isc licen[cs]ed?", "isc"),
    ("zlib", "zlib (?:libpng )?licen[cs]e", "zlib"),
    ("wtfpl", "do what the fuck you want to public licen[cs]e", "fuck"),
    ("beerware", "beer ?ware licen[cs]e", "beerware ware"),
    ("openssl", "openssl licen[cs]e|original ssleay licen[cs]e", "openssl ssleay"),
    ("vim", "vim licen[cs]e", "vim"),
    ("ruby", "(?:the )?ruby licen[cs]e|same terms as ruby", "ruby"),
    ("perl", "(?:under )?the same terms as perl(?: itself)?", "perl"),
    ("ncsa", "university of illinois (?:ncsa )?open source licen[cs]e|ncsa licen[cs]e", "illinois ncsa"),
    ("w3c", "w3c (?:software )?(?:notice and )?(?:document )?licen[cs]e", "w3c"),
    ("icu", "icu licen[cs]e", "icu"),
    ("unicode", "unicode (?:data files and software )?licen[cs]e", "unicode"),
    ("postgresql", "postgresql licen[cs]e", "postgresql"),
    ("curl", "curl licen[cs]e", "curl"),
    ("openldap", "openldap public licen[cs]e", "openldap"),
    ("qpl", "q public licen[cs]e", "q"),
    ("npl", "netscape public licen[cs]e", "netscape"),
    ("ms-rl", "microsoft reciprocal licen[cs]e", "reciprocal"),
    ("ogl", "open government licen[cs]e", "government"),
    ("pddl", "public domain dedication and licen[cs]e", "dedication"),
    ("odc-by", "open data commons attribution licen[cs]e", "commons"),
    ("polyform", "polyform (?:noncommercial|small business|shield|strict|perimeter) licen[cs]e", "polyform"),
    ("elastic", "elastic licen[cs]e(?: 2 0)?", "elastic"),
    ("rail", "(?:open ?rail(?: m)?|responsible ai licen[cs]e)", "openrail rail responsible"),
    ("llama", "llama (?:[23] )?community licen[cs]e", "llama"),
    # File headers
    ("mit", "spdx licen[cs]e identifier mit", "spdx"),
    ("isc", "spdx licen[cs]e identifier isc", "spdx"),
    ("zlib", "spdx licen[cs]e identifier zlib", "spdx"),
    ("bsd-2-clause", "spdx licen[cs]e identifier bsd 2 clause", "spdx"),
    ("bsd-3-clause", "spdx licen[cs]e identifier bsd 3 clause", "spdx"),
    ("apache-2.0", "spdx licen[cs]e identifier apache 2 0", "spdx"),
    ("gpl-2.0", "spdx licen[cs]e identifier gpl 2 0(?: only| or later)?", "spdx"),
    ("gpl-3.0", "spdx licen[cs]e identifier gpl 3 0(?: only| or later)?", "spdx"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0", "mozilla"),
    ("apache-2.0", "apache org licenses license 2 0", "apache"),
    ("gpl", "gnu org (?:licenses|copyleft) gpl(?: \\d 0)?(?: html| txt)?", "gnu"),
    ("lgpl", "gnu org (?:licenses|copyleft) lgpl(?: \\d \\d)?(?: html| txt)?", "gnu"),
    ("agpl", "gnu org licenses agpl(?: 3 0)?(?: html| txt)?", "gnu"),
    ("mit", "opensource org licenses mit(?: license)?(?: php)?", "opensource"),
    ("bsd", "opensource org licenses bsd(?: license| [23] clause)?(?: php)?", "opensource"),
    ("cc-by", "creativecommons org licenses by \\d \\d", "creativecommons"),
    ("cc-by-sa", "creativecommons org licenses by sa \\d \\d", "creativecommons"),
    ("cc-by-nd", "creativecommons org licenses by nd \\d \\d", "creativecommons"),
    ("cc-by-nc", "creativecommons org licenses by nc \\d \\d", "creativecommons"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa \\d \\d", "creativecommons"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd \\d \\d", "creativecommons"),
    ("cc0", "creativecommons org publicdomain zero 1 0", "publicdomain"),
    # Sentences of licence texts
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e", "redistribute"),
    ("lgpl", "redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e", "redistribute"),
    ("agpl", "redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e", "redistribute"),
    ("gpl", "everyone is permitted to copy and distribute verbatim copies of this licen[cs]e document", "verbatim"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation", "gnu"),
    ("gfdl", "with no invariant sections(?: with)? no front cover texts", "invariant"),
    ("apache", "you may not use this file except in compliance with the licen[cs]e", "compliance"),
    ("apache", "licensed to the apache software foundation asf", "asf"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions", "substantial"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution"),
    ("bsd", "redistributions of source code must retain the above copyright notice", "redistributions"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice", "redistributions"),
    ("bsd-3-clause", "neither the name of(?: \\S+){1,12} nor the names of its contributors may be used to endorse", "endorse"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display", "advertising"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute"),
    ("zlib", "the origin of this software must not be misrepresented", "misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such", "plainly"),
    ("bsl", "obtaining a copy of the software and accompanying documentation covered by this licen[cs]e", "accompanying"),
    ("epl", "accompanying materials are made available under the terms of the eclipse public licen[cs]e", "eclipse"),
    ("artistic", "the copyright holder maintains some semblance of artistic control", "semblance"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("beerware", "you can buy me a beer in return", "beer"),
    ("json", "the software shall be used for good not evil", "evil"),
    ("cc0", "waived all copyright and related or neighboring rights", "waived"),
    ("warranty", "the software is provided as is without warranty of any kind", "warranty"),
    ("warranty", "without even the implied warranty of merchantability or fitness for a particular purpose", "merchantability"),
    ("warranty", "any express or implied warranties including but not limited to", "warranties"),
    ("warranty", "in no event shall(?: \\S+){1,12} be liable for any", "liable"),
    # Public domain
    ("public-domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain", "domain"),
    ("public-domain", "(?:is|are) in the public domain", "domain"),
    ("public-domain", "no (?:known )?copyright restrictions", "restrictions"),
    # Rights that are kept
    ("proprietary", "(?:proprietary and confidential|confidential and proprietary)", "proprietary"),
    ("proprietary", "unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: \\S+){0,8} prohibited", "prohibited"),
    ("proprietary", "may not be (?:reproduced|copied|distributed)(?: \\S+){0,8} without(?: \\S+){0,4} permission", "permission"),
    ("proprietary", "may not be published broadcast rewritten or redistributed", "rewritten"),
    ("proprietary", "no part of this (?:publication|book|work|document|site) may be (?:reproduced|copied|stored)", "reproduced copied stored"),
    ("proprietary", "end user licen[cs]e agreement", "agreement"),
    ("proprietary", "this software is licensed not sold", "sold"),
    ("proprietary", "(?:reprinted|reproduced|used) (?:with|by) permission(?: of)?", "permission"),
    ("non-commercial", "for (?:personal and )?non ?commercial (?:use|purposes) only", "commercial noncommercial"),
    ("non-commercial", "not for commercial (?:use|purposes)", "commercial"),
    ("research-only", "for (?:academic|research) (?:use|purposes) only", "academic research"),
    ("no-ai-training", "may not be used (?:to train|for training)(?: \\S+){0,6} (?:models?|ai|intelligence)", "train training"),
    ("no-ai-training", "text and data mining(?: \\S+){0,6} (?:reserved|prohibited)", "mining"),
    ("copyright", "copyright (?:c |© )?(?:19|20)\\d\\d(?: (?:19|20)\\d\\d)*", "copyright"),
    ("copyright", "© (?:copyright )?(?:19|20)\\d\\d", "©"),
    ("copyright", "some rights reserved", "reserved"),
    ("copyright", "alle rechte vorbehalten", "vorbehalten"),
    ("copyright", "tous droits réservés", "droits"),
    ("copyright", "(?:todos los )?derechos reservados", "reservados"),
    ("copyright", "todos os direitos reservados", "direitos"),
    ("copyright", "tutti i diritti (?:sono )?riservati", "diritti"),
    ("copyright", "alle rechten voorbehouden", "voorbehouden"),
    ("copyright", "alla rättigheter förbehållna", "rättigheter"),
    ("copyright", "wszelkie prawa zastrzeżone", "zastrzeżone"),
)


def _rules() -> list[Rule]:
    """All rules in order; versions of the ``FAMILIES`` and of Creative Commons are spelled out."""
    either = ("license", "licence")
    rules = [Rule(label, words, (words.split()[-1],), 1) for words, label in PHRASES]
    for label, pattern, keywords in STATEMENTS:
        rules.append(Rule(label, pattern, tuple(keywords.split()), 2 if " " not in pattern else 3))
    for label, title, short, versions in FAMILIES:
        rules.append(Rule(label, title, either, 2))
        for version in versions.split("|"):
            major, minor = version.split()
            exact, number = f"{label}-{major}.{minor}", f"{major}(?: {minor})?" if minor == "0" else version
            rules.append(Rule(exact, f"{title} (?:version |v ?)?{number}", either, 4))
            if short:
                rules.append(Rule(exact, f"{short} (?:version |v ?)?{number}(?: only| or later)?", (short.split()[0],), 3))
                rules.append(Rule(exact, f"{short}v{number}(?: only| or later)?", (f"{short}v{major}".split()[0],), 3))
    names = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s", "nc": "non ?commercial"}
    for terms in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        label, title = "cc-" + terms.replace(" ", "-"), " ".join(names[t] for t in terms.split())
        if terms != "by":  # one of the counted phrases
            rules.append(Rule(label, f"cc {terms}", ("cc",), 2))
        rules.append(Rule(label, f"creative commons {title}", ("creative",), 3))
        rules += [Rule(f"{label}-{v[0]}.{v[2]}", f"cc {terms} {v}", ("cc",), 4) for v in ("1 0", "2 0", "2 5", "3 0", "4 0")]
    return rules


RULES = _rules()
_LETTERS = alphabet(NOT_ALPHANUMERIC, fold_case=True)
_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _hash(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), _LETTERS).hashes


def detections(words: bytes, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[int, int, Rule]]:
    """Matches in ``words`` (each after a space, one space at the end): first word, last word, rule; none within another."""
    found = []
    for order, (rule, pattern) in enumerate(rules):
        for m in pattern.finditer(words):
            found.append((m.start(), -(m.end() - 1), -rule.priority, order))
    kept, reach, at, word = [], {}, 0, 0
    for start, end, priority, order in sorted(found):
        if any(p <= priority and e <= end for p, e in reach.items()):
            continue
        reach[priority] = min(end, reach.get(priority, 0))
        word, at = word + words.count(b" ", at, start), start
        kept.append((word, word + words.count(b" ", start + 1, -end), rules[order][0]))
    return kept


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document.

    doc_id, n_words; n_base, first_word, last_word and base_labels tell where
    the counted phrases start; ``found`` lists all detections with rule label
    and word range; ``score`` is the confidence in the surest of them.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
        "found array<struct<label: string, first_word: long, last_word: long>>, score double"
    )
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(span), pa.float64())
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "found", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = sorted({k for r in RULES for k in r.keywords})
        keys = np.array([_hash(k)[0] for k in keywords])
        order = np.argsort(keys)
        keys = keys[order]
        maybe = np.zeros(1 << 16, bool)
        maybe[keys & np.uint64(0xFFFF)] = True
        ready = [(r, re.compile(b" (?:" + r.pattern.encode() + b")(?= )")) for r in RULES]
        phrases = [(_hash(words), label) for words, label in PHRASES]
        for batch in batches:
            rows = []
            for _, _, data, offsets in blocks(batch.column("text")):
                words = split_words(data, offsets, _LETTERS)
                ends = np.cumsum(words.counts)
                out = [[int(n), 0, None, None, [], [], 0.0] for n in words.counts]
                hit = np.flatnonzero(maybe[words.hashes & np.uint64(0xFFFF)])
                at = np.minimum(np.searchsorted(keys, words.hashes[hit]), len(keys) - 1)
                hit, at = hit[keys[at] == words.hashes[hit]], at[keys[at] == words.hashes[hit]]
                held: dict[int, set[str]] = {}
                for row, k in set(zip(np.searchsorted(ends, hit, "right").tolist(), order[at].tolist())):
                    held.setdefault(row, set()).add(keywords[k])
                for row, own in held.items():
                    first, last = int(ends[row] - words.counts[row]), int(ends[row])
                    hashes, starts = words.hashes[first:last], []
                    for phrase, label in phrases:
                        n = len(hashes) - len(phrase) + 1
                        same = np.ones(max(n, 0), bool)
                        for j, h in enumerate(phrase):
                            same &= hashes[j : j + len(same)] == h
                        if same.any():
                            starts += np.flatnonzero(same).tolist()
                            out[row][4].append(label)
                    if starts:
                        out[row][1:4] = [len(starts), min(starts), max(starts)]
                    text = b" " + b" ".join(_WORD.findall(data[offsets[row] : offsets[row + 1]].tobytes().lower())) + b" "
                    for low, high, rule in detections(text, [r for r in ready if not own.isdisjoint(r[0].keywords)]):
                        out[row][5].append({"label": rule.label, "first_word": low, "last_word": high})
                        out[row][6] = max(out[row][6], CONFIDENCE[rule.priority])
                rows += out
            columns = list(zip(*rows)) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *[pa.array(c, t) for c, t in zip(columns, types)]], names=names
            )

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
