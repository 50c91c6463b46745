"""CSV export ingest: quoting, missing tokens, money parsing and the quarantine.

The export lines below are made up for the test.
"""

from __future__ import annotations

from qualm.sources.csv_export import EXPORT_COLUMNS, HEADER, parse_export_lines


def _line(values: list[str]) -> str:
    return ",".join(values)


def _good(**overrides) -> list[str]:
    row = {c: f"v_{c}" for c in EXPORT_COLUMNS}
    row.update({"revenue_usd": "1000000.0", "ebitda_usd": "-2.5e5", "deal_size_usd": "12"})
    row.update(overrides)
    return [row[c] for c in EXPORT_COLUMNS]


def _parse(spark, lines):
    df = spark.createDataFrame(lines, "export_id bigint, line_no bigint, line string")
    return parse_export_lines(df)


def test_rows_and_quarantine(spark):
    lines = [
        (1, 1, "﻿" + HEADER + "\r"),
        (1, 2, _line(_good()) + "\r"),
        (1, 3, _line(_good(company_name='"Acme, Inc."', notes='"said ""hi"""'))),
        (1, 4, _line(_good(industry="N/A", focus_area="NULL", source=" x ", revenue_usd='"12,345,000"',
                           ebitda_usd="$5", deal_size_usd="nan"))),
        (1, 5, "   "),
        (1, 6, HEADER),
        (1, 7, _line(_good(company_name='"Unclosed'))),
        (1, 8, _line(_good()[:-1])),
        (1, 9, _line(_good() + ["extra"])),
        (2, 1, HEADER),
        (2, 2, _line(_good(deal_id='"N/A"'))),
    ]
    result = _parse(spark, lines)
    rows = {(r["export_id"], r["line_no"]): r for r in result.rows.collect()}
    assert set(rows) == {(1, 2), (1, 3), (1, 4), (2, 2)}
    assert rows[(1, 2)]["notes"] == "v_notes"
    assert rows[(1, 2)]["revenue_usd"] == 1_000_000.0 and rows[(1, 2)]["ebitda_usd"] == -250_000.0
    assert rows[(1, 3)]["company_name"] == "Acme, Inc."
    assert rows[(1, 3)]["notes"] == 'said "hi"'
    r4 = rows[(1, 4)]
    assert r4["industry"] is None and r4["focus_area"] is None and r4["source"] == " x "
    assert r4["revenue_usd"] is None and r4["ebitda_usd"] is None and r4["deal_size_usd"] is None
    assert rows[(2, 2)]["deal_id"] is None

    rejects = {(r["export_id"], r["line_no"]): r["reason"] for r in result.rejects.collect()}
    assert rejects == {
        (1, 5): "blank",
        (1, 6): "header",
        (1, 7): "unbalanced_quote",
        (1, 8): "field_count",
        (1, 9): "field_count",
    }


def test_every_data_line_is_a_row_or_a_reject(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/crm_export_lines.parquet")
    result = parse_export_lines(lines)
    data_lines = lines.where("line_no > 1").count()
    assert result.rows.count() + result.rejects.count() == data_lines
    assert result.rows.join(result.rejects, ["export_id", "line_no"]).count() == 0


def _py_split(text: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def _py_unquote(f: str) -> str:
    return f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f


def _py_parse(records):
    import re

    from qualm.functions.text import WHITE_SPACE_CHARS
    from qualm.sources.csv_export import MISSING_TOKENS, MONEY_COLUMNS, PLAIN_NUMBER

    number = re.compile(PLAIN_NUMBER.replace(r"\A", "").replace(r"\z", ""))
    rows, rejects = {}, {}
    for export_id, line_no, line in records:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        fields = _py_split(text)
        if text.strip(WHITE_SPACE_CHARS) == "":
            rejects[(export_id, line_no)] = "blank"
        elif text == HEADER:
            rejects[(export_id, line_no)] = "header"
        elif text.count('"') % 2 == 1:
            rejects[(export_id, line_no)] = "unbalanced_quote"
        elif len(fields) != len(EXPORT_COLUMNS):
            rejects[(export_id, line_no)] = "field_count"
        else:
            values = []
            for name, raw in zip(EXPORT_COLUMNS, fields, strict=True):
                v = _py_unquote(raw)
                v = None if v in MISSING_TOKENS else v
                if name in MONEY_COLUMNS:
                    v = float(v) if v is not None and number.fullmatch(v) else None
                values.append(v)
            rows[(export_id, line_no)] = tuple(values)
    return rows, rejects


def test_ingest_matches_plain_python(spark, data_root):
    import os

    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(os.path.join(data_root, folder, "crm_export_lines.parquet"))
        expected_rows, expected_rejects = _py_parse([tuple(r) for r in lines.collect()])
        result = parse_export_lines(lines)
        got_rows = {(r["export_id"], r["line_no"]): tuple(r[c] for c in EXPORT_COLUMNS) for r in result.rows.collect()}
        got_rejects = {(r["export_id"], r["line_no"]): r["reason"] for r in result.rejects.collect()}
        assert got_rejects == expected_rejects, folder
        assert got_rows == expected_rows, folder


def test_long_fields_and_unusual_characters(spark):
    # Made-up export line: long notes, many quoted segments, a NUL character.
    notes = '"' + ('word, "quoted" \x00 ' * 3000).replace('"', '""') + '"'
    values = _good(notes=notes, company_name='"a,b"')
    lines = [(1, 1, HEADER), (1, 2, _line(values))]
    rows = _parse(spark, lines).rows.collect()
    assert len(rows) == 1
    assert rows[0]["notes"] == 'word, "quoted" \x00 ' * 3000
    assert rows[0]["company_name"] == "a,b"


def test_empty_and_quoted_first_fields_keep_their_place(spark):
    # Made-up lines for the split: 21 fields each, the first one empty, all empty, or quoted.
    header = ",".join(EXPORT_COLUMNS)
    lines = [header, "," + ",".join(f"v{i}" for i in range(20)), "," * 20, '"D-1, a",' + ",".join(["x"] * 20), header]
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "export_id long, line_no long, line string")
    result = parse_export_lines(df)
    rows = {r["line_no"]: r for r in result.rows.collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2][EXPORT_COLUMNS[0]] is None and rows[2][EXPORT_COLUMNS[1]] == "v0"
    assert all(rows[3][c] is None for c in EXPORT_COLUMNS)
    assert rows[4][EXPORT_COLUMNS[0]] == "D-1, a"
    assert [(r["line_no"], r["reason"]) for r in result.rejects.collect()] == [(5, "header")]
