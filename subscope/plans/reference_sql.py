"""Reference SQL (DuckDB dialect) stating what each report returns.

Each query reads the four raw exports and the billing ledger as views named
``price_list``, ``renewing_customers``, ``supplemental_data``,
``current_live_customers`` and ``past_fees`` and repeats the cleaning rules in plain SQL, so a test can run the same
question through DuckDB and compare it with the Spark plan. Percentages
and rounded means use exact integer arithmetic (money in pence) so that
rounding half away from zero matches the Spark side exactly.

Queries whose result SQL cannot state (graph walks, approximate sketches,
streams, models, table writes) have no entry.
"""

from __future__ import annotations

from subscope import rules


# ----------------------------------------------------------------- helpers

def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


def mdy(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def strict_mdy(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL AND {c} <> '' AND ({mdy(c)}) IS NULL "
            f"THEN error('unreadable date: ' || {c}) ELSE {mdy(c)} END")


def completed_years(s: str, e: str) -> str:
    def fwd(a, b):
        return (f"(year({b}) - year({a}) - CASE WHEN month({b}) < month({a}) OR "
                f"(month({b}) = month({a}) AND day({b}) < day({a})) THEN 1 ELSE 0 END)")
    return f"(CASE WHEN {e} >= {s} THEN {fwd(s, e)} ELSE -{fwd(e, s)} END)"


def text_after(c: str, marker: str) -> str:
    return (f"(CASE WHEN strpos({c}, {_quote(marker)}) = 0 THEN {c} "
            f"ELSE substr({c}, strpos({c}, {_quote(marker)}) + {len(marker)}) END)")


def units(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,2)) * 100 AS HUGEINT)"


def ratio(a: str, b: str, places: int, factor: int) -> str:
    A, B = units(a), units(b)
    scale = 10 ** places
    return (f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN CAST(NULL AS DOUBLE) ELSE "
            f"CAST(sign({A}) * sign({B}) * (({2 * scale * factor} * abs({A}) + abs({B})) // (2 * abs({B}))) "
            f"AS DOUBLE) / {float(scale)} END)")


def pct(a: str, b: str) -> str:
    return ratio(a, b, 2, 100)


def mean(x: str, places: int) -> str:
    return ratio(f"sum({x})", f"count({x})", places, 1)


def money(x: str) -> str:
    return f"format('{{:,}}', CAST(round(CAST(({x}) AS DECIMAL(38,2))) AS BIGINT))"


def category(status: str) -> str:
    whens = " ".join(f"WHEN {status} IN {_in_list(v)} THEN {_quote(k)}" for k, v in rules.STATUS_CATEGORIES)
    return f"(CASE {whens} ELSE {_quote(rules.DEFAULT_CATEGORY)} END)"


def rank_of(c: str, ordered) -> str:
    whens = " ".join(f"WHEN {c} = {_quote(v)} THEN {i}" for i, v in enumerate(ordered, 1))
    return f"(CASE {whens} ELSE {len(ordered) + 1} END)"


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


# -------------------------------------------------------- clean table CTEs

PRICE_LIST_CTE = f"""price_list_clean AS (
  SELECT band, CASE WHEN min(price) = max(price) THEN min(price)
                    ELSE error('conflicting list price') END AS price
  FROM (SELECT trim(band, ' ') AS band,
               CAST(replace({text_after('price', '£')}, ',', '') AS DECIMAL(10,2)) AS price
        FROM price_list)
  GROUP BY band)"""

SUPPLEMENTAL_CTE = f"""supplemental_clean AS (
  SELECT coref, {strict_mdy('registrationdate')} AS registrationdate,
         CASE WHEN length(rtrim(ssipmember, ' ')) > 1 THEN error('ssipmember too long')
              ELSE ssipmember END AS ssipmember,
         coalesce(companytype, 'Other') AS companytype, industrysector
  FROM supplemental_data)"""

_LIVE_REST = ["subsidiarytype", "noofsubsidiaries", "holdingcoref", "noofanchorings",
              "registrationdate", "auditstatus", "package", "band"]

LIVE_CTE = f"""live_typed AS (
  SELECT coref, subsidiarytype, noofsubsidiaries, holdingcoref, noofanchorings,
         CASE WHEN accountstage = 'vetting' THEN 'Vetting' ELSE accountstage END AS accountstage,
         {strict_mdy('accountstagedate')} AS accountstagedate, membershipstatus,
         {strict_mdy('registrationdate')} AS registrationdate, {strict_mdy('renewaldate')} AS renewaldate,
         auditstatus, {strict_mdy('auditstatusdate')} AS auditstatusdate, package, band, tenure, price
  FROM current_live_customers),
live_priced AS (
  SELECT l.* REPLACE (CASE WHEN p.band IS NOT NULL THEN p.price ELSE l.price END AS price)
  FROM live_typed l LEFT JOIN price_list_clean p ON l.band = p.band),
live_imputed AS (
  SELECT * REPLACE (coalesce(tenure, CAST(1 + {completed_years('registrationdate', '(SELECT max(accountstagedate) FROM live_typed)')} AS INTEGER)) AS tenure)
  FROM live_priced),
live_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coref ORDER BY
      {rank_of('accountstage', rules.ACCOUNT_STAGE_ORDER)},
      {rank_of('membershipstatus', rules.MEMBERSHIP_ORDER)},
      greatest(coalesce(accountstagedate, DATE '1900-01-01'), coalesce(auditstatusdate, DATE '1900-01-01'),
               coalesce(renewaldate, DATE '1900-01-01')) DESC,
      price DESC NULLS LAST, tenure DESC NULLS LAST, {_asc(_LIVE_REST)},
      accountstagedate DESC NULLS LAST, auditstatusdate DESC NULLS LAST, renewaldate DESC NULLS LAST,
      {_asc(['accountstage', 'membershipstatus'])}) AS rn
  FROM live_imputed),
live_clean AS (
  SELECT coref, subsidiarytype, noofsubsidiaries, holdingcoref, noofanchorings, accountstage,
         accountstagedate, membershipstatus, registrationdate,
         coalesce(renewaldate, CAST(registrationdate + to_years(tenure) AS DATE)) AS renewaldate,
         auditstatus, auditstatusdate, package, band, tenure, price
  FROM live_ranked WHERE rn = 1)"""

_BAND0 = text_after("r.product", " ")

RENEWALS_CTE = f"""ren_prepared AS (
  SELECT r.*, b.band AS band_clean,
         CASE WHEN r.renewaldate = '29/10.2020' THEN DATE '2020-10-29' ELSE {strict_mdy('r.renewaldate')} END AS rdate,
         CASE WHEN p.band IS NOT NULL THEN p.price
              WHEN regexp_full_match(r.price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(r.price AS DECIMAL(10,2)) END AS price_clean
  FROM renewing_customers r
  CROSS JOIN LATERAL (SELECT CASE
      WHEN (CASE WHEN {_BAND0} = 'Bond B' THEN 'Band B' ELSE {_BAND0} END) = 'Band C'
        THEN CASE WHEN r.employees BETWEEN 11 AND 15 THEN 'Band C2' ELSE 'Band C1' END
      ELSE (CASE WHEN {_BAND0} = 'Bond B' THEN 'Band B' ELSE {_BAND0} END) END AS band) b
  LEFT JOIN price_list_clean p ON b.band = p.band),
ren_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coref ORDER BY rdate DESC NULLS FIRST,
      {_asc(['dummy_col', 'employees', 'product', 'prospectstatus', 'prospectoutcome', 'clients', 'price', 'renewaldate'])}) AS rn
  FROM ren_prepared WHERE prospectstatus IS DISTINCT FROM 'Duplicate Entry'),
supp_counts AS (SELECT coref, count(*) AS n FROM supplemental_data GROUP BY coref),
renewals_clean AS (
  SELECT r.coref, r.rdate AS renewaldate, r.employees, r.product, r.prospectstatus,
         CASE WHEN r.prospectstatus IN {_in_list(rules.PENDING_STATUSES)} THEN 'Pending'
              ELSE r.prospectoutcome END AS prospectoutcome,
         CAST(CASE WHEN s.coref IS NOT NULL THEN s.n ELSE r.clients END AS INTEGER) AS clients,
         r.price_clean AS price, r.band_clean AS band, {category('r.prospectstatus')} AS prospectstatus_category
  FROM ren_ranked r LEFT JOIN supp_counts s ON r.coref = s.coref
  WHERE r.rn = 1)"""

ENRICHED_CTE = """enriched AS (
  SELECT DISTINCT r.coref, r.prospectoutcome, r.prospectstatus, r.prospectstatus_category, r.clients,
         r.band, r.price, s.ssipmember, s.companytype, s.industrysector, s.registrationdate
  FROM renewals_clean r JOIN supplemental_clean s ON r.coref = s.coref)"""

_CTES = [("price_list_clean", PRICE_LIST_CTE), ("supplemental_clean", SUPPLEMENTAL_CTE),
         ("live_clean", LIVE_CTE), ("renewals_clean", RENEWALS_CTE), ("enriched", ENRICHED_CTE)]
_NEEDS = {"live_clean": ["price_list_clean"], "renewals_clean": ["price_list_clean"],
          "enriched": ["price_list_clean", "supplemental_clean", "renewals_clean"]}


def with_clean(body: str) -> str:
    """Prefix ``body`` with the clean-table CTEs it names."""
    aliases = {"renewals_clean": ["ren_prepared", "ren_ranked", "supp_counts"],
               "live_clean": ["live_typed", "live_ranked"]}
    used = {n for n, _ in _CTES if n in body or any(a in body for a in aliases.get(n, []))}
    for n in list(used):
        used.update(_NEEDS.get(n, []))
    ctes = [sql for n, sql in _CTES if n in used]
    if not ctes:
        return body
    head = body.lstrip()
    if head[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + head[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


# ----------------------------------------------------------------- queries

WON = "coalesce(prospectoutcome = 'Won', false)"
LOST = "coalesce(prospectoutcome = 'Lost', false)"
PENDING = "coalesce(prospectoutcome = 'Pending', false)"


def _is(c: str, v: str) -> str:
    return f"coalesce({c} = {_quote(v)}, false)"


def _cnt(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


def _sum_if(x: str, cond: str) -> str:
    return f"CAST(sum({x}) FILTER (WHERE {cond}) AS DECIMAL(20,2))"


def _outcome_measures(keys: str, src: str) -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""SELECT {sel}won AS renewed_clients, lost AS lost_clients, pending AS pending_clients,
  {pct('won', 'n')} AS pct_won, {pct('lost', 'n')} AS pct_lost, {pct('pending', 'n')} AS pct_pending
FROM (SELECT {sel}{_cnt(WON)} AS won, {_cnt(LOST)} AS lost, {_cnt(PENDING)} AS pending, count(*) AS n
      FROM {src} {grp})"""


def _count_share(key: str, src: str, where: str, total: str = "total", share: str = "pct_total") -> str:
    return f"""SELECT {key}, {total}, {pct(total, f'sum({total}) OVER ()')} AS {share}
FROM (SELECT {key}, count(*) AS {total} FROM {src} WHERE {where} GROUP BY {key})"""


def _band_split(part: str, names: list[str]) -> str:
    n_part, n_all, rev_part, rev_all = names
    return f"""SELECT band, {_cnt(part)} AS {n_part}, count(*) AS {n_all},
  {_sum_if('price', part)} AS {rev_part}, CAST(sum(price) AS DECIMAL(20,2)) AS {rev_all}
FROM renewals_clean WHERE {LOST} GROUP BY band"""


_PERIODS = " ".join(
    f"WHEN renewaldate {'<=' if lo is None else 'BETWEEN DATE ' + _quote(lo) + ' AND'} DATE {_quote(hi)} "
    f"THEN {_quote(label)}" for label, lo, hi in rules.RENEWAL_PERIODS)

_SSIP_ROWS = """(SELECT DISTINCT r.coref, r.prospectoutcome, r.prospectstatus_category, r.clients,
        s.ssipmember, s.companytype, s.industrysector
 FROM renewals_clean r JOIN supplemental_clean s ON r.coref = s.coref)"""

_NVFM = _is("prospectstatus", rules.NOT_VALUE_FOR_MONEY)
_CIRC = _is("prospectstatus_category", rules.CIRCUMSTANTIAL)
_UNRESP = _is("prospectstatus_category", rules.UNRESPONSIVE)
_PRICE = _is("prospectstatus_category", rules.PRICE_CATEGORY)
_COMP = _is("prospectstatus", rules.COMPETITOR_STATUS)
_TIER = (f"CASE WHEN clients = 1 THEN 'Single Client' WHEN clients BETWEEN 2 AND 4 THEN 'Few Clients' "
         f"ELSE 'Many Clients' END")
_ADJ = "CASE " + " ".join(
    f"WHEN employees >= {lo}" + (f" AND employees <= {hi}" if hi is not None else "") + f" THEN {_quote(b)}"
    for b, lo, hi in rules.EMPLOYEE_BANDS) + " END"


def _percentile_join(keys: list[str], src: str, col: str, name: str, p: float) -> str:
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM q.{k}" for k in keys)
    return (f"LEFT JOIN (SELECT {', '.join(keys)}, quantile_cont({col}, {p}) AS {name} FROM {src} "
            f"WHERE {col} IS NOT NULL GROUP BY {', '.join(keys)}) q ON {on}")


QUERIES: dict[str, str] = {
    "clean_price_list": "SELECT band, price FROM price_list_clean",
    "clean_supplemental_data": "SELECT * FROM supplemental_clean",
    "clean_live_customers": "SELECT * FROM live_clean",
    "clean_renewing_customers": "SELECT * FROM renewals_clean",
    "enriched_renewals": "SELECT * FROM enriched",
    "renewal_categorize": f"""SELECT prospectstatus, {category('prospectstatus')} AS prospectstatus_category,
  coalesce(prospectstatus IN {_in_list(rules.PENDING_STATUSES)}, false) AS marks_pending
FROM (SELECT DISTINCT prospectstatus FROM renewing_customers)""",
    "reband_by_employees": f"SELECT coref, employees, band, {_ADJ} AS adjusted_band FROM renewals_clean",
    # audits
    "audit_band_values": f"""SELECT DISTINCT 'price_list' AS source, trim(band, ' ') AS band FROM price_list
UNION SELECT DISTINCT 'renewing_customers', {text_after('product', ' ')} FROM renewing_customers""",
    "audit_price_match": """SELECT l.coref, l.band, l.price AS current_price, p.price AS list_price
FROM current_live_customers l JOIN price_list_clean p ON l.band = p.band""",
    "audit_tenure_estimate": f"""SELECT coref, tenure, CAST(1 + {completed_years(mdy('registrationdate'),
        '(SELECT max(' + mdy('accountstagedate') + ') FROM current_live_customers)')} AS INTEGER) AS estimated_tenure
FROM current_live_customers WHERE tenure IS NOT NULL""",
    "audit_repeated_rows": """SELECT source, coref, CAST(g.i AS INTEGER) AS row_num FROM (
  SELECT 'current_live_customers' AS source, coref, count(*) AS n FROM current_live_customers
  GROUP BY coref, subsidiarytype, accountstage, membershipstatus, auditstatus
  UNION ALL
  SELECT 'renewing_customers', coref, count(*) FROM renewing_customers
  GROUP BY coref, renewaldate, employees, product, prospectstatus, prospectoutcome) t,
  generate_series(2, t.n) g(i) WHERE t.n > 1""",
    "audit_duplicate_keys": """SELECT 'current_live_customers' AS source, coref, count(*) AS rows
FROM current_live_customers GROUP BY coref HAVING count(*) > 1
UNION ALL SELECT 'renewing_customers', coref, count(*) FROM renewing_customers GROUP BY coref HAVING count(*) > 1""",
    "audit_duplicate_key_rows": f"""SELECT * FROM (
  SELECT 'current_live_customers' AS source, coref, {mdy('auditstatusdate')} AS row_date, accountstage AS status
  FROM current_live_customers WHERE coref IN (SELECT coref FROM current_live_customers GROUP BY coref HAVING count(*) > 1)
  UNION ALL
  SELECT 'renewing_customers', coref,
         CASE WHEN renewaldate = '29/10.2020' THEN DATE '2020-10-29' ELSE {mdy('renewaldate')} END, prospectstatus
  FROM renewing_customers WHERE coref IN (SELECT coref FROM renewing_customers GROUP BY coref HAVING count(*) > 1))
ORDER BY source, coref, row_date DESC NULLS FIRST""",
    "audit_key_uniqueness": "SELECT count(*) AS total_rows, count(DISTINCT coref) AS unique_corefs FROM live_clean",
    "audit_date_parse": "SELECT source, column_name, raw_value, " + mdy("raw_value") + " AS parsed_value, "
        "coalesce(raw_value <> '', false) AND (" + mdy("raw_value") + ") IS NULL AS failed FROM ("
        + " UNION ".join(f"SELECT DISTINCT '{t}' AS source, '{c}' AS column_name, {c} AS raw_value FROM {t}"
                         for t, c in [("renewing_customers", "renewaldate"),
                                      ("supplemental_data", "registrationdate"),
                                      ("current_live_customers", "accountstagedate"),
                                      ("current_live_customers", "registrationdate"),
                                      ("current_live_customers", "renewaldate"),
                                      ("current_live_customers", "auditstatusdate")]) + ")",
    "audit_band_extraction": f"SELECT coref, product, {text_after('product', ' ')} AS extracted_band FROM renewing_customers",
    "audit_orphans": """SELECT DISTINCT coref FROM renewing_customers r
WHERE NOT EXISTS (SELECT 1 FROM supplemental_data s WHERE s.coref = r.coref)""",
    "audit_band_headcount": f"""SELECT min(employees) AS min_employees, max(employees) AS max_employees,
  max(employees) - min(employees) AS employee_range
FROM renewing_customers WHERE {text_after('product', ' ')} = 'Band C'""",
    "audit_customer_lookup": """SELECT coref, registrationdate, ssipmember, companytype, industrysector
FROM supplemental_data WHERE coref = (SELECT coref FROM supplemental_data GROUP BY coref
                                      ORDER BY count(*) DESC, coref ASC LIMIT 1)""",
    "audit_superseded_rows": "SELECT coref, rdate AS renewaldate, CAST(rn AS INTEGER) AS row_num FROM ren_ranked WHERE rn >= 2",
    "audit_postconditions": """SELECT 'renewal_repeated_corefs' AS rule,
  (SELECT count(*) FROM (SELECT coref FROM renewals_clean GROUP BY coref HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'live_repeated_corefs', (SELECT count(*) FROM (SELECT coref FROM live_clean GROUP BY coref HAVING count(*) > 1))
UNION ALL SELECT 'supplemental_null_companytype', (SELECT count(*) FROM supplemental_clean WHERE companytype IS NULL)""",
    "data_quality_report": f"""SELECT 'live_repeated_corefs' AS rule,
  (SELECT count(*) FROM (SELECT coref FROM current_live_customers GROUP BY coref HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'renewal_repeated_corefs', (SELECT count(*) FROM (SELECT coref FROM renewing_customers GROUP BY coref HAVING count(*) > 1))
UNION ALL SELECT 'renewal_without_supplemental', (SELECT count(DISTINCT coref) FROM renewing_customers r
   WHERE NOT EXISTS (SELECT 1 FROM supplemental_data s WHERE s.coref = r.coref))
UNION ALL SELECT 'live_unlisted_band', (SELECT count(*) FROM current_live_customers l
   WHERE NOT EXISTS (SELECT 1 FROM price_list p WHERE trim(p.band, ' ') = l.band))
UNION ALL SELECT 'live_missing_tenure', (SELECT count(*) FROM current_live_customers WHERE tenure IS NULL)
UNION ALL SELECT 'live_missing_renewaldate', (SELECT count(*) FROM current_live_customers WHERE coalesce(renewaldate, '') = '')
UNION ALL SELECT 'renewal_bad_date', (SELECT count(*) FROM renewing_customers WHERE coalesce(renewaldate, '') <> ''
   AND ({mdy('renewaldate')}) IS NULL)
UNION ALL SELECT 'supplemental_missing_companytype', (SELECT count(*) FROM supplemental_data WHERE companytype IS NULL)""",
    # renewal reports
    "outcome_summary": _outcome_measures("", "renewals_clean"),
    "arr_by_outcome": f"SELECT prospectoutcome, {money('sum(price)')} AS arr FROM renewals_clean GROUP BY prospectoutcome",
    "outcomes_by_period": f"""SELECT period, total, won, pending, lost, {pct('won', 'total')} AS win_rate,
  {pct('pending', 'total')} AS pending_rate, {pct('lost', 'total')} AS loss_rate
FROM (SELECT CASE {_PERIODS} ELSE {_quote(rules.LAST_RENEWAL_PERIOD)} END AS period, count(*) AS total,
        {_cnt(WON)} AS won, {_cnt(PENDING)} AS pending, {_cnt(LOST)} AS lost, min(renewaldate) AS first_date
      FROM renewals_clean GROUP BY 1)
ORDER BY first_date""",
    "pending_status_share": _count_share("prospectstatus", "renewals_clean", PENDING, "total", "pct") + " ORDER BY total DESC",
    "outcomes_by_month": f"""SELECT month, total, won, pending, {pct('won', 'total')} AS win_rate
FROM (SELECT CAST(month(renewaldate) AS INTEGER) AS month, count(*) AS total, {_cnt(WON)} AS won,
        {_cnt(PENDING)} AS pending FROM renewals_clean GROUP BY 1) ORDER BY month""",
    "outcomes_by_band": f"""SELECT band, n AS clients_in_band, won AS renewed_clients, lost AS lost_clients,
  pending AS pending_clients, {pct('won', 'n')} AS band_renewal_rate_pct, {pct('lost', 'n')} AS band_loss_rate_pct,
  {pct('pending', 'n')} AS band_pending_rate_pct
FROM (SELECT band, count(*) AS n, {_cnt(WON)} AS won, {_cnt(LOST)} AS lost, {_cnt(PENDING)} AS pending
      FROM renewals_clean GROUP BY band) ORDER BY band""",
    "clients_by_band": f"""SELECT a.band, a.avg_clients, CAST(q.median_clients AS DOUBLE) AS median_clients,
  CAST(q2.p75_clients AS DOUBLE) AS p75_clients
FROM (SELECT band, {mean('clients', 2)} AS avg_clients FROM renewals_clean GROUP BY band) a
{_percentile_join(['band'], 'renewals_clean', 'clients', 'median_clients', 0.5)}
{_percentile_join(['band'], 'renewals_clean', 'clients', 'p75_clients', 0.75).replace(' q ON', ' q2 ON').replace('q.band', 'q2.band')}
ORDER BY a.band""",
    "loss_reasons_in_band": _count_share("prospectstatus", "renewals_clean", f"{_is('band', 'Band E')} AND {LOST}")
        + " ORDER BY total DESC",
    "revenue_lost_by_band": f"""SELECT band, lost AS contractors_in_band,
  {pct('lost', 'sum(n) OVER ()')} AS pct_of_total_contractors_up_for_renewal,
  {pct('lost', 'sum(lost) OVER ()')} AS pct_of_total_contractors_lost,
  {money('rev')} AS revenue_lost, {pct('rev', 'sum(rev) OVER ()')} AS pct_of_total_lost_revenue
FROM (SELECT band, {_cnt(LOST)} AS lost, count(*) AS n, {_sum_if('price', LOST)} AS rev
      FROM renewals_clean GROUP BY band)
QUALIFY lost > 0 ORDER BY pct_of_total_lost_revenue DESC NULLS LAST""",
    "reason_category_share": f"""SELECT prospectstatus_category, total, pct_of_total FROM (
  SELECT prospectstatus_category, total, {pct('total', 'sum(lost) OVER ()')} AS pct_of_total
  FROM (SELECT prospectstatus_category, count(*) AS total, {_cnt(LOST)} AS lost
        FROM renewals_clean GROUP BY 1))
WHERE prospectstatus_category <> 'Renewed' ORDER BY total DESC""",
    "price_objections_by_band": f"""SELECT band, total, {pct('total', 'sum(total) OVER ()')} AS pct_of_total,
  {money('rev')} AS revenue_lost
FROM (SELECT band, count(*) AS total, sum(price) AS rev FROM renewals_clean WHERE {_PRICE} GROUP BY band)
ORDER BY total DESC""",
    "price_objections_detail": f"""SELECT a.prospectstatus, a.band, a.total, {money('a.rev')} AS lost_revenue,
  {pct('a.total', 'sum(a.total) OVER ()')} AS pct_total, a.avg_employees,
  CAST(q.median_employees AS DOUBLE) AS median_employees
FROM (SELECT prospectstatus, band, count(*) AS total, sum(price) AS rev, {mean('employees', 2)} AS avg_employees
      FROM renewals_clean WHERE {_PRICE} GROUP BY prospectstatus, band) a
{_percentile_join(['prospectstatus', 'band'], f'(SELECT * FROM renewals_clean WHERE {_PRICE})', 'employees', 'median_employees', 0.5)}
ORDER BY a.total DESC""",
    "value_loss_by_band": f"""SELECT band, n AS band_total, k AS total_not_value_for_money,
  {pct('k', 'n')} AS pct_total_in_band, {money('rk')} AS rev_lost, {pct('rk', 'rn')} AS pct_total_band_rev_lost
FROM ({_band_split(_NVFM, ['k', 'n', 'rk', 'rn'])}) ORDER BY k DESC""",
    "value_loss_share_by_band": f"""SELECT band, total_nvfm, total_band_lost, rev_lost_nvfm, total_rev_lost_band,
  {pct('rev_lost_nvfm', 'total_rev_lost_band')} AS pct_rev_lost_band_nvfm,
  {pct('total_nvfm', 'total_band_lost')} AS pct_total_lost_from_band
FROM ({_band_split(_NVFM, ['total_nvfm', 'total_band_lost', 'rev_lost_nvfm', 'total_rev_lost_band'])})
ORDER BY total_rev_lost_band DESC NULLS LAST""",
    "circumstantial_by_band": f"""SELECT band, total_circumstantial, total_band_lost, rev_lost_circumstantial,
  total_rev_lost_band, {pct('rev_lost_circumstantial', 'total_rev_lost_band')} AS pct_rev_lost_band_circumstantial,
  {pct('total_circumstantial', 'total_band_lost')} AS pct_total_lost_from_circumstantial
FROM ({_band_split(_CIRC, ['total_circumstantial', 'total_band_lost', 'rev_lost_circumstantial', 'total_rev_lost_band'])})
ORDER BY total_rev_lost_band DESC NULLS LAST""",
    "renewal_band_mix": _count_share("band", "renewals_clean", "true", "total", "pct_of_total") + " ORDER BY total DESC",
    "live_band_mix": _count_share("band", "live_clean", "true", "clc_total", "pct_of_total") + " ORDER BY clc_total DESC",
    "outcomes_by_client_tier": _outcome_measures("client_tier", f"(SELECT *, {_TIER} AS client_tier FROM renewals_clean)"),
    "value_loss_total": f"""SELECT total_nvfm, rev_lost, total_rev_lost, {pct('rev_lost', 'total_rev_lost')} AS pct_rev_lost,
  total_lost, {pct('total_nvfm', 'total_lost')} AS pct_total_lost
FROM (SELECT {_cnt(_NVFM)} AS total_nvfm, {_sum_if('price', _NVFM)} AS rev_lost,
        CAST(sum(price) AS DECIMAL(20,2)) AS total_rev_lost, count(*) AS total_lost
      FROM renewals_clean WHERE {LOST})""",
    "pending_by_category": f"""SELECT prospectstatus_category, count(*) AS total FROM renewals_clean WHERE {PENDING}
GROUP BY 1 ORDER BY total DESC""",
    "pending_by_status": f"""SELECT prospectstatus, count(*) AS total FROM renewals_clean WHERE {PENDING}
GROUP BY 1 ORDER BY total DESC""",
    "other_loss_revenue": f"""SELECT prospectstatus, CAST(sum(price) AS DECIMAL(20,2)) AS total FROM renewals_clean
WHERE {LOST} AND NOT {_CIRC} AND prospectstatus <> 'Not Value for Money' GROUP BY 1 ORDER BY total DESC NULLS LAST""",
    "unresponsive_by_band": f"""SELECT band, n AS total_in_band, k AS total_band_unresponsive,
  {pct('k', 'n')} AS band_unresponsive_rate, rk AS rev_at_risk_unresponsive
FROM (SELECT band, count(*) AS n, {_cnt(_UNRESP)} AS k, {_sum_if('price', _UNRESP)} AS rk
      FROM renewals_clean GROUP BY band) ORDER BY band_unresponsive_rate DESC NULLS LAST""",
    "revenue_at_risk": f"SELECT {_sum_if('price', _UNRESP)} AS rev_at_risk FROM renewals_clean",
    "circumstantial_revenue": f"SELECT {_sum_if('price', LOST + ' AND ' + _CIRC)} AS revenue FROM renewals_clean",
    "circumstantial_by_status": f"""SELECT prospectstatus, total, pct_total, rev_lost, pct_circ_rev_loss FROM (
  SELECT prospectstatus, total, {pct('total', 'sum(n) OVER ()')} AS pct_total, rev_lost,
    CASE WHEN sum(rev) OVER () IS NULL OR sum(rev) OVER () = 0 THEN NULL
         ELSE CAST(rev_lost * 100 AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) END AS pct_circ_rev_loss
  FROM (SELECT prospectstatus, {_cnt(LOST)} AS total, {_sum_if('price', LOST)} AS rev_lost, count(*) AS n,
          sum(price) AS rev FROM renewals_clean WHERE {_CIRC} GROUP BY 1))
WHERE total > 0 ORDER BY total DESC""",
    "lost_by_category": f"SELECT prospectstatus_category, count(*) AS total FROM renewals_clean WHERE {LOST} GROUP BY 1",
    "lost_status_values": f"SELECT DISTINCT prospectstatus AS total FROM renewals_clean WHERE {LOST}",
    "lost_by_status": f"SELECT prospectstatus, count(*) AS total FROM renewals_clean WHERE {LOST} GROUP BY 1 ORDER BY total DESC",
    "residual_loss_by_status": f"""SELECT prospectstatus, CAST(sum(price) AS DECIMAL(20,2)) AS rev_lost, count(*) AS total
FROM renewals_clean WHERE {LOST} AND NOT {_CIRC}
  AND prospectstatus NOT IN ('Not Value for Money', 'Non Responsive')
GROUP BY 1 ORDER BY rev_lost DESC NULLS LAST""",
    "tenure_by_outcome": f"""WITH t AS (
  SELECT *, {completed_years('registrationdate', 'renewaldate')} AS tenure FROM (
    SELECT DISTINCT r.coref, r.renewaldate, s.registrationdate, s.companytype, s.industrysector,
           r.prospectoutcome, r.prospectstatus_category
    FROM renewals_clean r JOIN supplemental_clean s ON r.coref = s.coref))
SELECT a.prospectoutcome, a.companytype, a.total, a.avg_tenure, CAST(q.median_tenure AS DOUBLE) AS median_tenure
FROM (SELECT prospectoutcome, companytype, count(*) AS total, {mean('tenure', 2)} AS avg_tenure
      FROM t GROUP BY 1, 2) a
{_percentile_join(['prospectoutcome', 'companytype'], 't', 'tenure', 'median_tenure', 0.5)}
ORDER BY a.avg_tenure DESC NULLS LAST""",
    "retained_package_mix": f"""SELECT package, total, {pct('total', f"(SELECT count(*) FROM renewals_clean WHERE {WON})")} AS pct_total
FROM (SELECT package, count(*) AS total FROM (
        SELECT DISTINCT coref, package FROM live_clean
        WHERE coref IN (SELECT coref FROM renewals_clean WHERE {WON})) GROUP BY package)""",
    "ssip_outcome_share": f"""SELECT ssipmember, prospectoutcome, total,
  {pct('total', 'sum(total) OVER (PARTITION BY ssipmember)')} AS pct_total
FROM (SELECT ssipmember, prospectoutcome, count(*) AS total FROM {_SSIP_ROWS} GROUP BY 1, 2)
ORDER BY ssipmember, prospectoutcome""",
    "ssip_renewal_rate": f"""SELECT ssipmember, n AS total_y_or_n, {pct('won', 'n')} AS renewal_rate
FROM (SELECT ssipmember, count(*) AS n, {_cnt(WON)} AS won FROM {_SSIP_ROWS} GROUP BY 1)""",
    "company_band_outcomes": f"""SELECT companytype, band, prospectoutcome, total,
  {pct('total', 'sum(total) OVER (PARTITION BY companytype)')} AS pct_of_total,
  CAST(sum(total) OVER (PARTITION BY companytype) AS BIGINT) AS total_company_type
FROM (SELECT companytype, band, prospectoutcome, count(*) AS total FROM (
        SELECT DISTINCT r.coref, r.prospectoutcome, r.prospectstatus_category, r.clients, s.ssipmember,
               s.companytype, s.industrysector, r.band
        FROM renewals_clean r JOIN supplemental_clean s ON r.coref = s.coref) GROUP BY 1, 2, 3)
ORDER BY companytype, band, pct_of_total DESC""",
    "company_types_in_band": "SELECT companytype, count(*) AS total FROM enriched WHERE band = 'Band A' GROUP BY 1",
    "competitor_by_band": f"""SELECT band, count(*) AS total_lost_to_competitors FROM enriched WHERE {_COMP}
GROUP BY 1 ORDER BY 2 DESC""",
    "competitor_by_ssip": _count_share("ssipmember", "enriched", _COMP),
    "competitor_by_company_type": _count_share("companytype", "enriched", _COMP),
    "competitor_by_sector": _count_share("industrysector", "enriched", _COMP) + " ORDER BY pct_total DESC",
    "loss_by_company_type": f"""SELECT companytype, n AS total_company_type, lost AS total_lost,
  {pct('lost', 'n')} AS pct_total, {pct('lost', 'sum(lost) OVER ()')} AS pct_total_lost
FROM (SELECT companytype, count(*) AS n, {_cnt(LOST)} AS lost FROM enriched GROUP BY 1)""",
    "loss_by_sector_band": f"""SELECT industrysector, band, n AS total_company_type, lost AS total_lost,
  {pct('lost', 'n')} AS pct_total
FROM (SELECT industrysector, band, count(*) AS n, {_cnt(LOST)} AS lost FROM enriched GROUP BY 1, 2)
ORDER BY total_lost DESC""",
    "renewal_outcomes_by_cohort": _outcome_measures("cohort_year", """(SELECT r.*, CAST(year(f.first_reg) AS INTEGER) AS cohort_year
   FROM renewals_clean r LEFT JOIN (SELECT coref, min(registrationdate) AS first_reg FROM supplemental_clean
                                    GROUP BY coref) f ON r.coref = f.coref)""") + " ORDER BY cohort_year",
    "lost_revenue_by_sector": f"""SELECT industrysector, count(*) AS lost_customers,
  CAST(sum(price) AS DECIMAL(20,2)) AS lost_revenue,
  {pct('sum(price)', f"(SELECT sum(price) FROM renewals_clean WHERE {LOST})")} AS pct_of_lost_revenue
FROM (SELECT r.coref, r.price, s.industrysector FROM renewals_clean r
      JOIN (SELECT DISTINCT coref, industrysector FROM supplemental_clean) s ON r.coref = s.coref
      WHERE {LOST})
GROUP BY industrysector ORDER BY lost_revenue DESC NULLS LAST""",
}

_PREVIOUS_FEE = """(SELECT r.*, f.fee AS previous_fee FROM renewals_clean r LEFT JOIN (
  SELECT r.coref, arg_max(p.fee, (p.cyclestart, p.fee)) AS fee FROM renewals_clean r JOIN past_fees p ON r.coref = p.coref
  WHERE p.cyclestart < r.renewaldate AND p.fee IS NOT NULL GROUP BY 1) f ON r.coref = f.coref)"""
_PRICE_CHANGE = "CASE WHEN price > previous_fee THEN 'Rose' WHEN price <= previous_fee THEN 'Did not rise' ELSE 'Unknown' END"
_TIER = "CASE WHEN clients = 1 THEN 'Single Client' WHEN clients BETWEEN 2 AND 4 THEN 'Few Clients' ELSE 'Many Clients' END"
_FIRST_REGISTRATION = "(SELECT coref, min(registrationdate) AS first, bool_or(coalesce(ssipmember = 'Y', false)) AS any_ssip FROM supplemental_clean GROUP BY 1)"
_TRAITS = ["band", "client_tier", "price_change", "ssipmember", "companytype", "industrysector"]

QUERIES |= {
    "stream_overdue_renewals": """WITH t AS (SELECT max(renewaldate) AS today FROM renewals_clean),
d AS (SELECT coref, prospectstatus, renewaldate, CAST(renewaldate + CAST(CASE prospectstatus WHEN 'Need time to consider - 60 days' THEN 60
        WHEN 'Need time to consider - 90 days' THEN 90 ELSE 30 END AS INTEGER) AS DATE) AS follow_up_date FROM renewals_clean WHERE prospectoutcome = 'Pending')
SELECT d.*, CAST(today - follow_up_date AS INTEGER) AS days_overdue FROM d, t WHERE follow_up_date < today""",
}


def reference_sql() -> dict[str, str]:
    """Every reference query, with the clean-table CTEs it needs prefixed."""
    return {name: with_clean(body) for name, body in QUERIES.items()}
