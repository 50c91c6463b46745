"""Independent SQL statements of what the deal queries return.

Each constant is a DuckDB query over the tables registered as views under
their own names (``deals``, ``domains``, ``field_tiers``, ...). They restate
the rules in plain SQL so tests can compare the Spark operators against a
second implementation. The audit date is 2026-04-09.
"""

from __future__ import annotations

# Unicode White_Space, in RE2 syntax (same characters as qualm.functions.text).
_WS = r"[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
_AS_OF = "DATE '2026-04-09'"

# deals columns by type
_TEXT = [
    "deal_id", "company_name", "industry", "focus_area", "deal_type", "source", "intermediary", "deal_stage",
    "deal_owner", "date_sourced", "date_reviewed", "stage_date", "primary_contact", "contact_email",
    "contact_phone", "city", "state", "notes",
]
_MONEY = ["revenue_usd", "ebitda_usd", "deal_size_usd"]
_ALL = ["row_id", "deal_id", "company_name", "industry", "focus_area", "deal_type", "source", "intermediary",
        "deal_stage", "deal_owner", "date_sourced", "date_reviewed", "stage_date", "revenue_usd", "ebitda_usd",
        "deal_size_usd", "primary_contact", "contact_email", "contact_phone", "city", "state", "notes", "loaded_at"]
_CATEGORICAL = ["industry", "focus_area", "deal_type", "source", "deal_stage"]
_DATES = ["date_sourced", "date_reviewed", "stage_date"]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower({_strip(f'coalesce({x}, {chr(39)}{chr(39)})')})"


def _iso(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END)"


def _r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


def _nn(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _present(c: str) -> str:
    if c in _MONEY:
        return f"({c} IS NOT NULL AND NOT isnan({c}))"
    if c in _TEXT:
        return f"({c} IS NOT NULL AND {_strip(c)} <> '')"
    return f"({c} IS NOT NULL)"


def _in_domain(c: str, trim: bool = True) -> str:
    v = _strip(c) if trim else c
    return f"({v} IN (SELECT value FROM domains WHERE field = '{c}'))"


_RULE_ROWS = f"""
  SELECT 'email_format' AS rule, 1 AS ord,
         count(*) FILTER (WHERE contact_email IS NOT NULL AND contact_email <> '') AS checked,
         count(*) FILTER (WHERE contact_email IS NOT NULL AND contact_email <> ''
                          AND regexp_full_match(contact_email, '{_EMAIL}')) AS valid FROM deals
  UNION ALL
  SELECT 'date_sequence_sourced_reviewed', 2, count(*),
         count(*) FILTER (WHERE NOT coalesce({_iso('date_reviewed')} < {_iso('date_sourced')}, false)) FROM deals
  UNION ALL
  SELECT 'no_future_dates', 3, count(*),
         count(*) FILTER (WHERE NOT coalesce(greatest({_iso('date_sourced')}, {_iso('date_reviewed')},
                                                      {_iso('stage_date')}) > {_AS_OF}, false)) FROM deals
  UNION ALL
  SELECT 'ebitda_vs_revenue', 4, count(*),
         count(*) FILTER (WHERE NOT coalesce(abs({_nn('ebitda_usd')}) > {_nn('revenue_usd')}, false)) FROM deals
  UNION ALL
  SELECT 'revenue_range', 5, count(*),
         count(*) FILTER (WHERE NOT coalesce({_nn('revenue_usd')} < 1000000 OR {_nn('revenue_usd')} > 200000000,
                                              false)) FROM deals
"""

_COMPLETENESS_CELLS = "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS field, count(*) FILTER (WHERE {_present(c)}) AS populated FROM deals" for c in _ALL
)

_CONSISTENCY_CELLS = "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS field, count({c}) AS non_null, count(*) FILTER (WHERE {_in_domain(c)}) AS valid FROM deals"
    for c in _CATEGORICAL
)

COMPLETENESS_BY_FIELD_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM deals),
cells AS (
{_COMPLETENESS_CELLS}
),
tiers AS (SELECT field, min(tier) AS tier, min(position) AS position FROM field_tiers GROUP BY field)
SELECT f.field, f.tier, f.position::INTEGER AS position, t.total, c.populated, t.total - c.populated AS missing,
       CASE WHEN t.total = 0 THEN NULL ELSE {_r1('c.populated::DOUBLE / t.total * 100')} END AS completeness_pct
FROM tiers f JOIN cells c ON c.field = f.field CROSS JOIN t
"""

CONSISTENCY_BY_FIELD_SQL = f"""
WITH cells AS (
{_CONSISTENCY_CELLS}
)
SELECT field, non_null, valid, non_null - valid AS invalid,
       {_r1('valid::DOUBLE / greatest(non_null, 1) * 100')} AS consistency_pct
FROM cells WHERE field IN (SELECT field FROM domains)
"""

ACCURACY_BY_RULE_SQL = f"""
WITH r AS ({_RULE_ROWS})
SELECT rule, checked, valid, checked - valid AS invalid,
       CASE WHEN rule = 'email_format' THEN {_r1('valid::DOUBLE / greatest(checked, 1) * 100')}
            WHEN checked = 0 THEN NULL ELSE {_r1('valid::DOUBLE / checked * 100')} END AS accuracy_pct
FROM r
"""

_KEY_COUNTS = f"""SELECT {_norm('company_name')} AS k, date_sourced AS d, count(*) AS n, min(row_id) AS first_row
FROM deals GROUP BY ALL"""

UNIQUENESS_PROFILE_SQL = f"""
WITH g AS ({_KEY_COUNTS}),
u AS (SELECT coalesce(sum(n), 0) AS t, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d FROM g)
SELECT t::BIGINT AS total_records, d::BIGINT AS duplicate_records, (t - d)::BIGINT AS unique_records,
       {_r1('(1 - d::DOUBLE / greatest(t, 1)) * 100')} AS uniqueness_pct
FROM u
"""

DOMAIN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, (SELECT count(DISTINCT {c}) FROM deals) AS unique_values,
       (SELECT count(DISTINCT value) FROM domains WHERE field = '{c}') AS expected_unique
WHERE '{c}' IN (SELECT field FROM domains)"""
    for c in _CATEGORICAL
)

NONSTANDARD_VALUES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, {c} AS value, count(*) AS record_count FROM deals
WHERE {c} IS NOT NULL AND NOT {_in_domain(c, trim=False)} GROUP BY {c}"""
    for c in ["industry", "deal_stage", "deal_type", "source"]
) + "\n) ORDER BY field, record_count DESC, value"

INVALID_EXAMPLES_SQL = f"""
WITH cells AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS field, {c} AS value, row_id FROM deals WHERE {c} IS NOT NULL AND NOT {_in_domain(c)}"
    for c in _CATEGORICAL
) + """
),
firsts AS (SELECT field, value, min(row_id) AS first_row_id FROM cells GROUP BY field, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY first_row_id, value) AS rank FROM firsts)
SELECT field, rank::INTEGER AS rank, value, first_row_id FROM ranked WHERE rank <= 5
"""

DUPLICATE_EXAMPLES_SQL = f"""
WITH g AS ({_KEY_COUNTS}),
names AS (SELECT k AS company_norm, min(first_row) AS first_row_id FROM g WHERE n > 1 GROUP BY k),
ranked AS (SELECT *, row_number() OVER (ORDER BY first_row_id, company_norm) AS rank FROM names)
SELECT rank::INTEGER AS rank, company_norm, first_row_id FROM ranked WHERE rank <= 10
"""

DUPLICATE_GROUPS_SQL = """
SELECT lower(trim(company_name)) AS normalized_company, date_sourced, count(*) AS occurrence_count,
       string_agg(deal_id, ',' ORDER BY deal_id) AS deal_ids
FROM deals GROUP BY ALL HAVING count(*) > 1
ORDER BY occurrence_count DESC, normalized_company ASC NULLS FIRST, date_sourced ASC NULLS FIRST
"""

DUPLICATE_ROWS_SQL = f"""
WITH keyed AS (SELECT *, {_norm('company_name')} AS company_norm FROM deals),
g AS (SELECT company_norm AS k, date_sourced AS d, count(*) AS n FROM keyed GROUP BY ALL HAVING count(*) > 1)
SELECT keyed.*, g.n AS group_size FROM keyed JOIN g
  ON keyed.company_norm = g.k AND keyed.date_sourced IS NOT DISTINCT FROM g.d
"""

NULL_PROFILE_SQL = "WITH c AS (SELECT count(*) AS n_rows FROM deals)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in _MONEY else ''})
       AS null_count, {_r1(f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in _MONEY else ''})::DOUBLE / any_value(c.n_rows) * 100")} AS null_pct
FROM deals, c HAVING null_count > 0"""
    for c in _ALL
)

SQL_COMPLETENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, count(*) AS total_records,
       count(*) FILTER (WHERE {c} IS NULL {"OR isnan(" + c + ")" if c in _MONEY else "OR trim(" + c + ") = ''"}) AS missing,
       round(100.0 * (count(*) - missing) / nullif(count(*), 0), 1)::DOUBLE AS completeness_pct
FROM deals"""
    for c in ["deal_id", "company_name", "industry", "focus_area", "revenue_usd", "ebitda_usd", "contact_email"]
)

CRITICAL_SCORECARD_SQL = f"""
WITH m AS (
  SELECT count(*) AS total_records,
    count(*) FILTER (WHERE company_name IS NOT NULL AND trim(company_name) <> '')
    + count(*) FILTER (WHERE industry IS NOT NULL AND trim(industry) <> '')
    + count(*) FILTER (WHERE deal_type IS NOT NULL AND trim(deal_type) <> '')
    + count(*) FILTER (WHERE deal_stage IS NOT NULL AND trim(deal_stage) <> '')
    + count(*) FILTER (WHERE deal_owner IS NOT NULL AND trim(deal_owner) <> '')
    + count(*) FILTER (WHERE date_sourced IS NOT NULL) AS filled,
    count(*) FILTER (WHERE {_in_domain('industry', trim=False)}) AS ind_ok,
    count(industry) AS ind_nn
  FROM deals),
s AS (SELECT coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS surplus
      FROM (SELECT count(*) AS n FROM deals GROUP BY lower(trim(company_name)), date_sourced))
SELECT total_records,
  round(filled * 100.0 / nullif(total_records * 6, 0), 1)::DOUBLE AS critical_field_completeness_pct,
  round(ind_ok * 100.0 / nullif(ind_nn, 0), 1)::DOUBLE AS industry_consistency_pct,
  round((total_records - surplus) * 100.0 / nullif(total_records, 0), 1)::DOUBLE AS uniqueness_pct
FROM m, s
"""

REPEATED_DEAL_IDS_SQL = """
SELECT deal_id, count(*) AS occurrence_count, list(row_id ORDER BY row_id) AS row_ids
FROM deals GROUP BY deal_id HAVING count(*) > 1
"""

FUTURE_DATE_ROWS_SQL = f"""
SELECT row_id, deal_id, company_name, date_sourced, date_reviewed, stage_date FROM deals
WHERE coalesce(greatest({_iso('date_sourced')}, {_iso('date_reviewed')}, {_iso('stage_date')}) > {_AS_OF}, false)
"""

DATE_SEQUENCE_ROWS_SQL = f"""
SELECT row_id, deal_id, company_name, date_sourced, date_reviewed FROM deals
WHERE {_iso('date_reviewed')} < {_iso('date_sourced')}
"""

REVENUE_OUTLIER_ROWS_SQL = f"""
SELECT row_id, deal_id, company_name, {_nn('revenue_usd')} AS revenue_usd, {_nn('ebitda_usd')} AS ebitda_usd
FROM deals WHERE {_nn('revenue_usd')} > 200000000 OR {_nn('revenue_usd')} < 1000000
"""

NEGATIVE_EBITDA_ROWS_SQL = f"""
SELECT row_id, deal_id, company_name, {_nn('revenue_usd')} AS revenue_usd, ebitda_usd,
       round(ebitda_usd / nullif({_nn('revenue_usd')}, 0) * 100, 1) AS ebitda_margin_pct
FROM deals WHERE NOT isnan(ebitda_usd) AND ebitda_usd < 0
"""

LOOSE_EMAIL_ROWS_SQL = """
SELECT row_id, deal_id, company_name, contact_email FROM deals
WHERE contact_email IS NOT NULL AND contact_email <> '' AND contact_email NOT LIKE '%_@_%.__%'
"""

RULE_FLAGS_SQL = f"""
SELECT row_id,
  CASE WHEN contact_email IS NULL OR contact_email = '' THEN NULL
       ELSE regexp_full_match(contact_email, '{_EMAIL}') END AS email_format,
  NOT coalesce({_iso('date_reviewed')} < {_iso('date_sourced')}, false) AS date_sequence_sourced_reviewed,
  NOT coalesce(greatest({_iso('date_sourced')}, {_iso('date_reviewed')}, {_iso('stage_date')}) > {_AS_OF}, false)
    AS no_future_dates,
  NOT coalesce(abs({_nn('ebitda_usd')}) > {_nn('revenue_usd')}, false) AS ebitda_vs_revenue,
  NOT coalesce({_nn('revenue_usd')} < 1000000 OR {_nn('revenue_usd')} > 200000000, false) AS revenue_range
FROM deals
"""

FLAG_EMAILS_SQL = f"""
SELECT row_id, contact_email, coalesce(regexp_full_match(contact_email, '{_EMAIL}'), false) AS email_valid
FROM deals
"""

FLAG_FINANCIALS_SQL = f"""
SELECT row_id, concat_ws('|',
  CASE WHEN {_nn('revenue_usd')} > 200000000 OR {_nn('revenue_usd')} < 1000000 THEN 'REVENUE_OUTLIER' END,
  CASE WHEN {_nn('ebitda_usd')} < 0 THEN 'NEGATIVE_EBITDA' END) AS financial_flag
FROM deals
"""

_COERCED = ", ".join(f"CASE WHEN {_iso(_strip(c))} IS NOT NULL THEN {_strip(c)} END AS {c}" for c in _DATES)

COERCE_DATES_SQL = f"SELECT row_id, {_COERCED} FROM deals"


def _date_flag_sql(future_first: bool) -> str:
    seq = "coalesce(" + _iso("date_reviewed") + " < " + _iso("date_sourced") + ", false)"
    fut = ("coalesce(greatest(" + _iso("date_sourced") + ", " + _iso("date_reviewed") + ", " + _iso("stage_date")
           + f") > {_AS_OF}, false)")
    first, second = (fut, seq) if future_first else (seq, fut)
    a, b = ("FUTURE_DATE", "INVALID_SEQUENCE") if future_first else ("INVALID_SEQUENCE", "FUTURE_DATE")
    return f"""
WITH c AS (SELECT row_id, {_COERCED} FROM deals)
SELECT row_id, CASE WHEN {first} THEN '{a}' WHEN {second} THEN '{b}' ELSE '' END AS date_flag FROM c
"""


FLAG_DATES_SQL = _date_flag_sql(False)
FLAG_DATES_FUTURE_FIRST_SQL = _date_flag_sql(True)

FLAG_DUPLICATES_SQL = f"""
WITH k AS (SELECT row_id, {_norm('company_name')} AS company_norm, {_strip('date_sourced')} AS date_key FROM deals)
SELECT row_id, company_norm, date_key,
       row_id <> min(row_id) OVER (PARTITION BY company_norm, date_key) AS is_duplicate
FROM k
"""

DEDUPLICATE_SQL = f"""
SELECT * EXCLUDE (_k1, _k2) FROM (
  SELECT *, {_norm('company_name')} AS _k1, {_strip('date_sourced')} AS _k2 FROM deals)
QUALIFY row_id = min(row_id) OVER (PARTITION BY _k1, _k2)
"""

TRIM_STRINGS_SQL = "SELECT " + ", ".join(
    f"nullif({_strip(c)}, '') AS {c}" if c in _TEXT else c for c in _ALL
) + " FROM deals"

RECORD_SCORES_SQL = f"""
WITH tiers AS (SELECT DISTINCT field FROM field_tiers),
cells AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT row_id, '{c}' AS field, {f'{c} IS NOT NULL AND NOT isnan({c})' if c in _MONEY else f'{c} IS NOT NULL'} AS ok FROM deals"
    for c in _ALL
) + f"""
),
comp AS (SELECT row_id, avg(ok::INT) * 100 AS completeness FROM cells JOIN tiers USING (field) GROUP BY row_id),
parts AS (
  SELECT row_id,
    (coalesce({_in_domain('industry')}, false)::INT + coalesce({_in_domain('deal_type')}, false)::INT
     + coalesce({_in_domain('deal_stage')}, false)::INT + coalesce({_in_domain('source')}, false)::INT) / 4 * 100
      AS consistency,
    ((contact_email IS NULL OR contact_email = '' OR regexp_full_match(contact_email, '{_EMAIL}'))::INT
     + coalesce({_iso('date_reviewed')} >= {_iso('date_sourced')}, true)::INT) / 2 * 100 AS accuracy
  FROM deals)
SELECT p.row_id, c.completeness, p.consistency, p.accuracy,
       {_r1('c.completeness * 0.40 + p.consistency * 0.30 + p.accuracy * 0.30')} AS quality_score
FROM parts p JOIN comp c USING (row_id)
"""

_DIMENSIONS = f"""
comp AS ({COMPLETENESS_BY_FIELD_SQL}),
cons AS ({CONSISTENCY_BY_FIELD_SQL}),
acc AS ({ACCURACY_BY_RULE_SQL}),
dims AS (
  SELECT (SELECT {_r1('avg(completeness_pct)')} FROM comp) AS completeness,
         (SELECT {_r1('avg(consistency_pct)')} FROM cons) AS consistency,
         (SELECT {_r1('avg(accuracy_pct)')} FROM acc) AS accuracy)
"""

DIMENSION_SCORES_SQL = f"WITH {_DIMENSIONS} SELECT completeness, consistency, accuracy FROM dims"

SCORECARD_SQL = f"""
WITH {_DIMENSIONS},
uniq AS ({UNIQUENESS_PROFILE_SQL})
SELECT {_r1('completeness * 0.30 + consistency * 0.30 + accuracy * 0.25 + uniqueness_pct * 0.15')} AS composite_score,
       completeness, consistency, accuracy, uniqueness_pct AS uniqueness
FROM dims, uniq
"""

_SCORES = f"scores AS ({RECORD_SCORES_SQL})"

SCORE_SUMMARY_SQL = f"""
WITH {_SCORES}
SELECT avg(quality_score) AS mean_score, median(quality_score)::DOUBLE AS median_score,
       min(quality_score) AS min_score, max(quality_score) AS max_score FROM scores
"""

SCORE_BANDS_SQL = f"""
WITH {_SCORES}
SELECT '< 50' AS band, NULL::DOUBLE AS lower_bound, 50.0::DOUBLE AS upper_bound,
       count(*) FILTER (WHERE quality_score < 50) AS records FROM scores
UNION ALL SELECT '50-75', 50.0, 75.0, count(*) FILTER (WHERE quality_score >= 50 AND quality_score < 75) FROM scores
UNION ALL SELECT '75-90', 75.0, 90.0, count(*) FILTER (WHERE quality_score >= 75 AND quality_score < 90) FROM scores
UNION ALL SELECT '90+', 90.0, NULL, count(*) FILTER (WHERE quality_score >= 90) FROM scores
"""

ORDERS_UNIQUENESS_PROFILE_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM orders GROUP BY o_custkey, o_orderdate),
u AS (SELECT coalesce(sum(n), 0) AS t, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d,
             count(*) FILTER (WHERE n > 1) AS k FROM g)
SELECT t::BIGINT AS total_records, d::BIGINT AS duplicate_records, (t - d)::BIGINT AS unique_records,
       (d - k)::BIGINT AS surplus_records, {_r1('(1 - d::DOUBLE / greatest(t, 1)) * 100')} AS uniqueness_pct
FROM u
"""

LINEITEM_SHIP_BEFORE_ORDER_ROWS_SQL = """
SELECT l_orderkey, l_linenumber, l_shipdate, o_orderdate
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate < o_orderdate
"""

CUSTOMER_NEGATIVE_BALANCE_ROWS_SQL = """
SELECT c_custkey, c_name, c_acctbal FROM customer WHERE c_acctbal < 0 AND NOT isnan(c_acctbal)
"""

ORACLE_SQL = {
    "completeness_by_field": COMPLETENESS_BY_FIELD_SQL,
    "consistency_by_field": CONSISTENCY_BY_FIELD_SQL,
    "accuracy_by_rule": ACCURACY_BY_RULE_SQL,
    "uniqueness_profile": UNIQUENESS_PROFILE_SQL,
    "domain_cardinality": DOMAIN_CARDINALITY_SQL,
    "nonstandard_values": NONSTANDARD_VALUES_SQL,
    "invalid_examples": INVALID_EXAMPLES_SQL,
    "duplicate_examples": DUPLICATE_EXAMPLES_SQL,
    "duplicate_groups": DUPLICATE_GROUPS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "sql_completeness_check": SQL_COMPLETENESS_CHECK_SQL,
    "critical_scorecard": CRITICAL_SCORECARD_SQL,
    "repeated_deal_ids": REPEATED_DEAL_IDS_SQL,
    "future_date_rows": FUTURE_DATE_ROWS_SQL,
    "date_sequence_rows": DATE_SEQUENCE_ROWS_SQL,
    "revenue_outlier_rows": REVENUE_OUTLIER_ROWS_SQL,
    "negative_ebitda_rows": NEGATIVE_EBITDA_ROWS_SQL,
    "loose_email_rows": LOOSE_EMAIL_ROWS_SQL,
    "rule_flags": RULE_FLAGS_SQL,
    "flag_emails": FLAG_EMAILS_SQL,
    "flag_financials": FLAG_FINANCIALS_SQL,
    "coerce_dates": COERCE_DATES_SQL,
    "flag_dates": FLAG_DATES_SQL,
    "flag_dates_future_first": FLAG_DATES_FUTURE_FIRST_SQL,
    "flag_duplicates": FLAG_DUPLICATES_SQL,
    "deduplicate": DEDUPLICATE_SQL,
    "trim_strings": TRIM_STRINGS_SQL,
    "record_scores": RECORD_SCORES_SQL,
    "dimension_scores": DIMENSION_SCORES_SQL,
    "scorecard": SCORECARD_SQL,
    "score_summary": SCORE_SUMMARY_SQL,
    "score_bands": SCORE_BANDS_SQL,
    "orders_uniqueness_profile": ORDERS_UNIQUENESS_PROFILE_SQL,
    "lineitem_ship_before_order_rows": LINEITEM_SHIP_BEFORE_ORDER_ROWS_SQL,
    "customer_negative_balance_rows": CUSTOMER_NEGATIVE_BALANCE_ROWS_SQL,
}
