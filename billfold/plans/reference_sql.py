"""Reference SQL for the named queries, runnable in DuckDB over views named by table.

Each constant restates what one query in ``billfold.plans.queries`` returns, in plain
SQL without any of the library's execution strategy (no salting, no staging).  The
test suite runs both and compares the results as multisets of rows.  Masters use the
library's election rule: the smallest id by (length, text).
"""

from __future__ import annotations

from billfold.plans.tables import (
    ACCOUNT_COLUMNS,
    EXPORT_TABLES,
    INVOICE_COLUMNS,
    LINE_TABLES,
    ORDER_ACCOUNT_REFERENCES,
    ORDER_COLUMNS,
    PAYMENT_COLUMNS,
    REFUND_COLUMNS,
    SPECS,
)

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _numeric(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND {c} <> 'null' AND regexp_matches(trim({c}), '{_DECIMAL}') "
        f"AND regexp_matches(trim({c}), '[1-9]'))"
    )


def _literal(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '0' AND {c} <> 'null')"


def _zero(c: str) -> str:
    return f"(regexp_matches(trim({c}), '{_DECIMAL}') AND NOT regexp_matches(trim({c}), '[1-9]'))"


def _rule(c: str, rule: str) -> str:
    return _numeric(c) if rule == "numeric" else _literal(c)


def _clean(name: str) -> str:
    spec = SPECS[name]
    return f"SELECT * FROM {name} WHERE " + " AND ".join(_rule(c, r) for c, r in spec.keys)


def _cents(c: str) -> str:
    return f"CAST(TRY_CAST({c} AS DECIMAL(20,2)) * 100 AS BIGINT)"


def _cols(columns: list[str], alias: str = "", replace: dict[str, str] | None = None) -> str:
    replace = replace or {}
    prefix = f"{alias}." if alias else ""
    return ", ".join(f"{replace[c]} AS {c}" if c in replace else f"{prefix}{c}" for c in columns)


_ACC = f"acc AS ({_clean('accounts')})"
_PAIRS = "pairs AS (SELECT DISTINCT coalesce(EMAIL, '') AS email, NIC AS id FROM acc)"
_MASTERS = (
    "masters AS (SELECT DISTINCT email, first_value(id) OVER "
    "(PARTITION BY email ORDER BY length(id), id) AS master_id FROM pairs)"
)
_IDMAP = "idmap AS (SELECT p.id, p.email, m.master_id FROM pairs p JOIN masters m USING (email))"
_IDENTITY = f"WITH {_ACC}, {_PAIRS}, {_MASTERS}, {_IDMAP}"

# ------------------------------------------------------------------ cleaning

CLEAN_ACCOUNTS_SQL = _clean("accounts")
CLEAN_PURCHASE_ORDERS_SQL = _clean("purchase_orders")
CLEAN_INVOICES_SQL = _clean("invoices")
CLEAN_PAYMENTS_SQL = _clean("payments")
CLEAN_REFUNDS_SQL = _clean("refunds")
CLEAN_ORDER_LINES_SQL = _clean("order_lines")
CLEAN_INVOICE_LINES_SQL = _clean("invoice_lines")
CLEAN_REFUND_LINES_SQL = _clean("refund_lines")

CLEAN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, count(*) AS rows_in, "
    f"count(*) FILTER (WHERE {' AND '.join(_rule(c, r) for c, r in s.keys)}) AS rows_kept FROM {s.name}"
    for s in EXPORT_TABLES
)

KEY_FAILURES_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS key_column, '{r}' AS rule, count(*) AS rows_in, "
    f"count(*) FILTER (WHERE NOT {_rule(c, r)}) AS rows_failing FROM {s.name}"
    for s in EXPORT_TABLES
    for c, r in s.keys
)

KEY_FORMAT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS key_column, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = 'null') AS n_null_text, "
    f"count(*) FILTER (WHERE {_zero(c)}) AS n_zero, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'null' AND NOT regexp_matches(trim({c}), '{_DECIMAL}')) AS n_non_numeric, "
    f"count(*) FILTER (WHERE {c} <> trim({c})) AS n_outer_space, "
    f"count(DISTINCT {c}) AS n_distinct FROM {s.name}"
    for s in EXPORT_TABLES
    for c in s.profile_keys
)

KEY_VALUE_RULES_SQL = (
    "WITH cells AS ("
    + " UNION ALL ".join(f"SELECT {c} AS value FROM {s.name}" for s in EXPORT_TABLES for c in s.key_columns)
    + f") SELECT value, count(*) AS n_rows, {_numeric('value')} AS keep_numeric, "
    f"{_literal('value')} AS keep_literal FROM cells GROUP BY value"
)

DUPLICATE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS n_rows, "
    f"count(*) AS n_distinct_rows, CAST(coalesce(sum(copies), 0) - count(*) AS BIGINT) AS n_repeated_rows, "
    f"CAST(coalesce(max(copies), 0) AS BIGINT) AS max_copies "
    f"FROM (SELECT {', '.join(s.columns)}, count(*) AS copies FROM {s.name} GROUP BY ALL) d"
    for s in EXPORT_TABLES
)

# ------------------------------------------------------------------ identity

EMAIL_GROUPS_SQL = (
    f"WITH {_ACC} SELECT coalesce(EMAIL, '') AS email, list_sort(list(NIC)) AS ids, "
    "count(*) AS n_rows, count(DISTINCT NIC) AS n_ids FROM acc GROUP BY 1"
)
EMAIL_MASTERS_SQL = f"WITH {_ACC}, {_PAIRS}, {_MASTERS} SELECT email, master_id FROM masters"
IDENTITY_MAP_SQL = f"{_IDENTITY} SELECT id, email, master_id FROM idmap"
MOVED_ACCOUNTS_SQL = f"{_IDENTITY} SELECT id, email, master_id FROM idmap WHERE id <> master_id"
ACCOUNT_ID_CONFLICTS_SQL = (
    f"WITH {_ACC}, {_PAIRS} SELECT id, count(*) AS n_groups, list_sort(list(email)) AS emails "
    "FROM pairs GROUP BY id HAVING count(*) >= 2"
)

_ROW_ORDER = ", ".join(["length(NIC)", "NIC"] + [f"{c} NULLS FIRST" for c in ACCOUNT_COLUMNS])


def _survivor_rows(partition: str) -> str:
    return (
        f"SELECT {_cols(ACCOUNT_COLUMNS)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {partition} ORDER BY {_ROW_ORDER}) AS rn FROM acc) r WHERE rn = 1"
    )


def _survivors(partition: str) -> str:
    return f"WITH {_ACC} {_survivor_rows(partition)}"


_BLANK = "(EMAIL IS NULL OR trim(EMAIL) IN ('', 'null'))"
_NORM = "lower(trim(EMAIL))"
_NORM_BLANK = f"({_NORM} IS NULL OR {_NORM} IN ('', 'null'))"

_EXACT = "coalesce(EMAIL, '')"

UNIQUE_ACCOUNTS_SQL = _survivors(_EXACT)
UNIQUE_ACCOUNTS_BLANKS_SEPARATE_SQL = _survivors(
    f"CASE WHEN {_BLANK} THEN NULL ELSE EMAIL END, CASE WHEN {_BLANK} THEN NIC END"
)
UNIQUE_ACCOUNTS_NORMALIZED_EMAIL_SQL = _survivors(
    f"CASE WHEN {_NORM_BLANK} THEN NULL ELSE {_NORM} END, CASE WHEN {_NORM_BLANK} THEN NIC END"
)
_CREATED = (
    "CASE WHEN regexp_matches(DATE_CREATION, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND NOT starts_with(DATE_CREATION, '0000') THEN DATE_CREATION END"
)
UNIQUE_ACCOUNTS_EARLIEST_MASTER_SQL = (
    f"WITH {_ACC} SELECT {_cols(ACCOUNT_COLUMNS)} FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY {_EXACT} ORDER BY ({_CREATED}) IS NULL, {_CREATED}, {_ROW_ORDER}) AS rn FROM acc) r WHERE rn = 1"
)
ACCOUNTS_WITH_MERGED_IDS_SQL = (
    f"WITH {_ACC}, {_PAIRS}, {_MASTERS}, {_IDMAP}, "
    f"u AS ({_survivor_rows(_EXACT)}), "
    "merged AS (SELECT email, list_sort(list(id)) AS ids FROM idmap WHERE id <> master_id GROUP BY email) "
    f"SELECT {_cols(ACCOUNT_COLUMNS, 'u')}, coalesce(merged.ids, CAST([] AS VARCHAR[])) AS merged_ids "
    "FROM u LEFT JOIN merged ON merged.email = coalesce(u.EMAIL, '')"
)
HEAVY_EMAIL_GROUPS_SQL = (
    f"WITH {_ACC}, g AS (SELECT coalesce(EMAIL, '') AS email, count(*) AS n_rows, "
    "count(DISTINCT NIC) AS n_ids FROM acc GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, email) AS INTEGER) AS rank, email, n_rows, n_ids "
    "FROM g ORDER BY n_rows DESC, email LIMIT 20"
)

# ------------------------------------------------------------------ remapping


def _remap(name: str, columns: list[str], source: str) -> str:
    return (
        f"{_IDENTITY}, f AS ({source}) SELECT {_cols(columns, 'f', {'NIC': 'm.master_id'})} "
        "FROM f JOIN idmap m ON f.NIC = m.id"
    )


REMAP_ORDERS_SQL = _remap("purchase_orders", ORDER_COLUMNS, _clean("purchase_orders"))
REMAP_INVOICES_SQL = _remap("invoices", INVOICE_COLUMNS, _clean("invoices"))
REMAP_PAYMENTS_SQL = _remap("payments", PAYMENT_COLUMNS, _clean("payments"))
REMAP_REFUNDS_SQL = _remap("refunds", [c for c in REFUND_COLUMNS if c != "UNKNOWN"], "SELECT * FROM refunds")
REMAP_ORDERS_KEEP_UNMATCHED_SQL = (
    f"{_IDENTITY}, f AS ({_clean('purchase_orders')}) "
    f"SELECT {_cols(ORDER_COLUMNS, 'f', {'NIC': 'coalesce(m.master_id, f.NIC)'})} "
    "FROM f LEFT JOIN idmap m ON f.NIC = m.id"
)
REMAP_ORDER_CONTACTS_SQL = (
    f"{_IDENTITY}, one AS (SELECT id, min(master_id) AS master_id FROM idmap GROUP BY id), "
    f"f AS ({_clean('purchase_orders')}) SELECT "
    + _cols(
        ORDER_COLUMNS, "f",
        {c: f"coalesce((SELECT master_id FROM one WHERE one.id = f.{c}), f.{c})" for c in ORDER_ACCOUNT_REFERENCES},
    )
    + " FROM f"
)
UNMATCHED_FACTS_SQL = f"WITH {_ACC} " + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, f.NIC AS account_id, count(*) AS n_rows FROM ({_clean(n)}) f "
    "WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.NIC = f.NIC) GROUP BY f.NIC"
    for n in ("purchase_orders", "invoices", "payments")
)
REMAP_AMOUNT_RECONCILIATION_SQL = f"{_IDENTITY}, k AS (SELECT id, count(*) AS k FROM idmap GROUP BY id) " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_in, count(k.k) AS rows_matched, "
    "CAST(coalesce(sum(k.k), 0) AS BIGINT) AS rows_out, "
    f"CAST(sum({amount}) AS BIGINT) AS amount_in_cents, CAST(sum({amount} * k.k) AS BIGINT) AS amount_out_cents "
    f"FROM ({source}) f LEFT JOIN k ON f.NIC = k.id"
    for name, source, amount in (
        ("purchase_orders", _clean("purchase_orders"), _cents("f.TOTALTTC")),
        ("invoices", _clean("invoices"), _cents("f.TOTALHT")),
        ("payments", _clean("payments"), "TRY_CAST(f.AMOUNTINCENTS AS BIGINT)"),
        ("refunds", "SELECT * FROM refunds", _cents("f.TOTALPRICE")),
    )
)
PAYMENT_EMAIL_MISMATCH_SQL = (
    f"WITH {_ACC}, {_PAIRS}, p AS ({_clean('payments')}) "
    "SELECT p.CLEPAIEMENT AS payment_id, p.NIC AS account_id, p.EMAIL AS payment_email, pr.email AS account_email "
    "FROM p JOIN pairs pr ON p.NIC = pr.id "
    "WHERE p.EMAIL IS NOT NULL AND lower(trim(p.EMAIL)) <> lower(trim(pr.email))"
)

# ------------------------------------------------------------------ parents


def _with_parent(line_table: str, exists: bool) -> str:
    spec = SPECS[line_table]
    fk, parent_table, pk = spec.parent
    neg = "" if exists else "NOT "
    return (
        f"SELECT l.* FROM ({_clean(line_table)}) l WHERE {neg}EXISTS "
        f"(SELECT 1 FROM ({_clean(parent_table)}) p WHERE p.{pk} = l.{fk})"
    )


ORDER_LINES_WITH_PARENT_SQL = _with_parent("order_lines", True)
INVOICE_LINES_WITH_PARENT_SQL = _with_parent("invoice_lines", True)
REFUND_LINES_WITH_PARENT_SQL = _with_parent("refund_lines", True)
ORPHAN_LINE_ITEMS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, o.{s.record_key} AS line_key, o.{s.parent[0]} AS parent_key "
    f"FROM ({_with_parent(s.name, False)}) o"
    for s in LINE_TABLES
)
INVOICES_WITHOUT_ORDER_SQL = (
    f"SELECT i.* FROM ({_clean('invoices')}) i WHERE NOT EXISTS "
    f"(SELECT 1 FROM ({_clean('purchase_orders')}) o WHERE o.CLECOMMANDE = i.CLECOMMANDE)"
)
REFUNDS_WITHOUT_ORDER_SQL = (
    f"SELECT r.* FROM ({_clean('refunds')}) r WHERE NOT EXISTS "
    f"(SELECT 1 FROM ({_clean('purchase_orders')}) o WHERE o.CLECOMMANDE = r.ORDERID)"
)

# ------------------------------------------------------------------ reports

ORDERS_PER_CUSTOMER_SQL = (
    f"WITH {_ACC}, {_PAIRS}, f AS ({_clean('purchase_orders')}) "
    "SELECT pr.email, count(DISTINCT f.NIC) AS n_ordering_accounts, count(*) AS n_orders, "
    f"CAST(sum({_cents('f.TOTALTTC')}) AS BIGINT) AS total_cents FROM f JOIN pairs pr ON f.NIC = pr.id GROUP BY pr.email"
)
INVOICES_PER_CUSTOMER_SQL = (
    f"WITH {_ACC}, {_PAIRS}, f AS ({_clean('invoices')}) "
    f"SELECT pr.email, count(*) AS n_invoices, CAST(sum({_cents('f.TOTALHT')}) AS BIGINT) AS total_ht_cents "
    "FROM f JOIN pairs pr ON f.NIC = pr.id GROUP BY pr.email"
)
PAYMENTS_PER_CUSTOMER_SQL = (
    f"WITH {_ACC}, {_PAIRS}, f AS ({_clean('payments')}) "
    "SELECT pr.email, count(*) AS n_payments, count(*) FILTER (WHERE f.ETAT = 'done') AS n_done, "
    "CAST(sum(TRY_CAST(f.AMOUNTINCENTS AS BIGINT)) FILTER (WHERE f.ETAT = 'done') AS BIGINT) AS done_amount_cents "
    "FROM f JOIN pairs pr ON f.NIC = pr.id GROUP BY pr.email"
)
REFUNDS_PER_CUSTOMER_SQL = (
    f"WITH {_ACC}, {_PAIRS}, f AS ({_clean('refunds')}) "
    f"SELECT pr.email, count(*) AS n_refunds, CAST(sum({_cents('f.TOTALPRICE')}) AS BIGINT) AS total_price_cents "
    "FROM f JOIN pairs pr ON f.NIC = pr.id GROUP BY pr.email"
)
CUSTOMER_BILLING_SUMMARY_SQL = (
    f"WITH {_ACC}, {_PAIRS}, "
    f"o AS (SELECT NIC AS id, count(*) AS n, sum({_cents('TOTALTTC')}) AS c FROM ({_clean('purchase_orders')}) x GROUP BY 1), "
    f"i AS (SELECT NIC AS id, count(*) AS n FROM ({_clean('invoices')}) x GROUP BY 1), "
    f"p AS (SELECT NIC AS id, count(*) AS n FROM ({_clean('payments')}) x GROUP BY 1), "
    f"r AS (SELECT NIC AS id, count(*) AS n, sum({_cents('TOTALPRICE')}) AS c FROM ({_clean('refunds')}) x GROUP BY 1), "
    "s AS (SELECT pairs.email, count(*) AS n_ids, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS n_orders, "
    "CAST(coalesce(sum(i.n), 0) AS BIGINT) AS n_invoices, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_payments, "
    "CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_refunds, CAST(coalesce(sum(o.c), 0) AS BIGINT) AS order_ttc_cents, "
    "CAST(coalesce(sum(r.c), 0) AS BIGINT) AS refund_cents FROM pairs "
    "LEFT JOIN o ON o.id = pairs.id LEFT JOIN i ON i.id = pairs.id LEFT JOIN p ON p.id = pairs.id "
    "LEFT JOIN r ON r.id = pairs.id GROUP BY pairs.email) "
    "SELECT *, order_ttc_cents - refund_cents AS net_cents FROM s"
)
MONTHLY_ORDERS_BY_ZONE_SQL = (
    "SELECT CASE WHEN regexp_matches(DATE, '^[0-9]{4}-[0-9]{2}') THEN substr(DATE, 1, 7) END AS month, "
    f"ZONE AS zone, count(*) AS n_orders, CAST(sum({_cents('TOTALTTC')}) AS BIGINT) AS total_ttc_cents "
    f"FROM ({_clean('purchase_orders')}) o GROUP BY 1, 2"
)


def _seconds(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(epoch(TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
    )


LATE_FACT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE d > 86400) AS n_late, "
    f"CAST(max(d) AS BIGINT) AS max_delay_seconds FROM (SELECT {_seconds(e)} - {_seconds(b)} AS d FROM {t}) x "
    "WHERE d IS NOT NULL"
    for t, e, b in (
        ("purchase_orders", "INTERNALTS", "DATE"),
        ("invoices", "INTERNALTS", "DATE"),
        ("payments", "INTERNALTS", "DATE_PAIEMENT"),
    )
)

DAILY_PAYMENT_TOTALS_SQL = (
    "SELECT substr(DATE_PAIEMENT, 1, 10) AS day, count(*) AS n_payments, "
    "CAST(sum(TRY_CAST(AMOUNTINCENTS AS BIGINT)) AS BIGINT) AS amount_cents "
    f"FROM ({_clean('payments')}) p WHERE ETAT = 'done' GROUP BY 1"
)

# ------------------------------------------------------------------ whole consolidation


def _surviving_facts(name: str) -> str:
    return f"SELECT f.* FROM ({_clean(name)}) f WHERE EXISTS (SELECT 1 FROM acc WHERE acc.NIC = f.NIC)"


def _consolidated_lines(line_table: str) -> str:
    fk, parent_table, pk = SPECS[line_table].parent
    return (
        f"SELECT '{line_table}' AS table_name, count(*) AS row_count FROM ({_clean(line_table)}) l "
        f"WHERE EXISTS (SELECT 1 FROM ({_surviving_facts(parent_table)}) p WHERE p.{pk} = l.{fk})"
    )


CONSOLIDATED_ROW_COUNTS_SQL = (
    f"{_IDENTITY} SELECT 'accounts' AS table_name, count(DISTINCT coalesce(EMAIL, '')) AS row_count FROM acc"
    + "".join(
        f" UNION ALL SELECT '{n}', count(*) FROM ({_clean(n)}) f JOIN idmap m ON f.NIC = m.id"
        for n in ("purchase_orders", "invoices", "payments", "refunds")
    )
    + "".join(f" UNION ALL {_consolidated_lines(s.name)}" for s in LINE_TABLES)
)

# ------------------------------------------------------------------ account graphs

FORK_CHAIN_ROOTS_SQL = (
    f"WITH RECURSIVE {_ACC}, nodes AS (SELECT DISTINCT NIC AS id FROM acc), "
    "links AS (SELECT DISTINCT NIC AS id, FORKEDFROMNIC AS parent FROM acc "
    "WHERE FORKEDFROMNIC <> NIC AND FORKEDFROMNIC IN (SELECT id FROM nodes)), "
    "pc AS (SELECT id, count(*) AS n, min(parent) AS p FROM links GROUP BY id), "
    "walk(id, cur, depth) AS (SELECT id, id, 0 FROM nodes UNION ALL "
    "SELECT w.id, pc.p, w.depth + 1 FROM walk w JOIN pc ON pc.id = w.cur "
    "WHERE pc.n = 1 AND w.depth < (SELECT count(*) FROM nodes)), "
    "last AS (SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id) "
    "SELECT last.id, CASE WHEN pc.id IS NULL THEN last.cur END AS root_id, "
    "CAST(CASE WHEN pc.id IS NULL THEN last.depth END AS INTEGER) AS depth "
    "FROM last LEFT JOIN pc ON pc.id = last.cur"
)
FORK_CHAIN_REMAP_SQL = (
    f"WITH roots AS ({FORK_CHAIN_ROOTS_SQL}), ids AS ({IDENTITY_MAP_SQL}), "
    "known AS (SELECT id, coalesce(any_value(root_id), id) AS root_id, min(master_id) AS master_id FROM roots JOIN ids USING (id) GROUP BY id) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {SPECS[name].record_key} AS record_key, NIC AS account_id, root_id, master_id "
        f"FROM ({_clean(name)}) f JOIN known ON id = NIC"
        for name in ("purchase_orders", "invoices")
    )
)
LINKED_ACCOUNT_COMPONENTS_SQL = (
    f"WITH RECURSIVE {_ACC}, nodes AS (SELECT DISTINCT NIC AS id FROM acc), "
    "pairs AS (SELECT DISTINCT EMAIL AS e, NIC AS id FROM acc WHERE NOT (EMAIL IS NULL OR trim(EMAIL) IN ('', 'null'))), "
    "edges AS (SELECT a.id AS u, b.id AS v FROM pairs a JOIN pairs b ON a.e = b.e AND a.id <> b.id "
    "UNION SELECT NIC, FORKEDFROMNIC FROM acc WHERE FORKEDFROMNIC IN (SELECT id FROM nodes) AND FORKEDFROMNIC <> NIC "
    "UNION SELECT FORKEDFROMNIC, NIC FROM acc WHERE FORKEDFROMNIC IN (SELECT id FROM nodes) AND FORKEDFROMNIC <> NIC), "
    "reach(id, other) AS (SELECT id, id FROM nodes UNION SELECT r.id, e.v FROM reach r JOIN edges e ON e.u = r.other) "
    "SELECT id, first(other ORDER BY length(other), other) AS component_id, count(DISTINCT other) AS component_size "
    "FROM reach GROUP BY id"
)

SAME_PERSON_CANDIDATES_SQL = (
    f"WITH {_ACC} SELECT lower(trim(NOM)) AS nom, lower(trim(PRENOM)) AS prenom, trim(ZIP) AS zip, "
    "count(DISTINCT EMAIL) AS n_emails, list_sort(list(DISTINCT NIC)) AS ids FROM acc "
    f"WHERE NOM IS NOT NULL AND PRENOM IS NOT NULL AND ZIP IS NOT NULL AND NOT {_BLANK} "
    "GROUP BY 1, 2, 3 HAVING count(DISTINCT EMAIL) >= 2"
)

# ------------------------------------------------------------------ customers' behaviour

CUSTOMER_RETENTION_COHORTS_SQL = (
    f"WITH {_ACC}, {_PAIRS}, months AS (SELECT DISTINCT email, strptime(substr(DATE, 1, 7), '%Y-%m') AS month "
    f"FROM ({_clean('purchase_orders')}) o JOIN pairs ON id = NIC WHERE regexp_matches(DATE, '^[0-9]{{4}}-(0[1-9]|1[0-2])')), "
    "firsts AS (SELECT email, min(month) AS first FROM months GROUP BY email), "
    "sizes AS (SELECT first, count(*) AS size FROM firsts GROUP BY first) "
    "SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_later, "
    "any_value(size) AS cohort_size, count(*) AS n_customers FROM months JOIN firsts USING (email) JOIN sizes USING (first) GROUP BY first, month"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH {_ACC}, {_PAIRS}, bought AS (SELECT DISTINCT email, PLAN AS product FROM ({_clean('order_lines')}) l "
    f"JOIN ({_clean('purchase_orders')}) o USING (CLECOMMANDE) JOIN pairs ON id = o.NIC WHERE PLAN IS NOT NULL), "
    "each AS (SELECT product, count(*) AS n FROM bought GROUP BY product), "
    "couples AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both "
    "FROM bought a JOIN bought b ON a.email = b.email AND a.product < b.product GROUP BY 1, 2) "
    "SELECT product_a, product_b, n_both, a.n AS n_a, b.n AS n_b, "
    "n_both * (SELECT count(DISTINCT email) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift "
    "FROM couples JOIN each a ON a.product = product_a JOIN each b ON b.product = product_b"
)

# ------------------------------------------------------------------ what is owed


def _distinct(name: str) -> str:
    return f"(SELECT DISTINCT * FROM ({_clean(name)}) t)"


def _cents_of_sum(amount: str, where: str = "TRUE") -> str:
    return f"CAST(coalesce(sum(CASE WHEN {where} THEN {amount} END), 0) AS BIGINT)"


_INTEGER_AMOUNT = "TRY_CAST(AMOUNTINCENTS AS BIGINT)"
_LINE_CENTS = "CAST(round(TRY_CAST(QUANTITE AS DECIMAL(18,4)) * TRY_CAST(PRIXUNITAIREHT AS DECIMAL(18,4)) * 100) AS BIGINT)"

ORDER_SETTLEMENT_SQL = (
    "WITH facts AS ("
    f"SELECT CLECOMMANDE AS k, 'o' AS t, {_cents('TOTALTTC')} AS c FROM {_distinct('purchase_orders')} o UNION ALL "
    f"SELECT CLECOMMANDE, CASE WHEN TYPE = 'invoice' THEN 'i' END, {_cents('TOTALHT')} FROM {_distinct('invoices')} i UNION ALL "
    f"SELECT BC, CASE WHEN ETAT = 'done' THEN 'p' END, {_INTEGER_AMOUNT} FROM {_distinct('payments')} p UNION ALL "
    f"SELECT ORDERID, 'r', {_cents('TOTALPRICEWITHVAT')} FROM {_distinct('refunds')} r), "
    "sums AS (SELECT k AS order_id, count(*) FILTER (WHERE t = 'o') AS n_orders, "
    + ", ".join(
        f"{_cents_of_sum('c', f't = {t!r}')} AS {n}"
        for t, n in (("o", "ordered_cents"), ("i", "invoiced_ht_cents"), ("p", "paid_cents"), ("r", "refunded_cents"))
    )
    + " FROM facts GROUP BY k) SELECT *, ordered_cents - paid_cents + refunded_cents AS owed_cents FROM sums"
)

CUSTOMER_STATEMENTS_SQL = (
    f"WITH {_ACC}, {_PAIRS}, facts AS ("
    f"SELECT NIC, 'order' AS entry_type, CLECOMMANDE AS entry_key, DATE AS entry_time, {_cents('TOTALTTC')} AS c FROM {_distinct('purchase_orders')} o "
    f"UNION ALL SELECT NIC, 'payment', CLEPAIEMENT, DATE_DONE, -{_INTEGER_AMOUNT} FROM {_distinct('payments')} p WHERE ETAT = 'done' "
    f"UNION ALL SELECT NIC, 'refund', ID, DATE, {_cents('TOTALPRICEWITHVAT')} FROM {_distinct('refunds')} r) "
    "SELECT email, entry_type, entry_key, entry_time, coalesce(c, 0) AS amount_cents, "
    "CAST(sum(coalesce(c, 0)) OVER (PARTITION BY email ORDER BY entry_time NULLS FIRST) AS BIGINT) AS balance_cents "
    "FROM facts JOIN pairs ON id = NIC"
)

_DOCUMENT_FACTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS document_id, {document} AS is_document, {cents} AS c FROM {_distinct(source)} t"
    for source, table, key, document, cents in (
        ("purchase_orders", "purchase_orders", "CLECOMMANDE", True, _cents("TOTALHT")),
        ("invoices", "invoices", "CLEFACTURE", True, _cents("TOTALHT")),
        ("refunds", "refunds", "ID", True, _cents("TOTALPRICE")),
        ("order_lines", "purchase_orders", "CLECOMMANDE", False, _LINE_CENTS),
        ("invoice_lines", "invoices", "CLEFACTURE", False, _cents("TOTALHT")),
        ("refund_lines", "refunds", "REFUNDID", False, _cents("TOTALPRICE")),
    )
)
DOCUMENT_TOTALS_CHECK_SQL = (
    f"WITH sums AS (SELECT table_name, document_id, count(*) FILTER (WHERE is_document) AS n_documents, "
    f"count(*) FILTER (WHERE NOT is_document) AS n_lines, {_cents_of_sum('c', 'is_document')} AS document_cents, "
    f"{_cents_of_sum('c', 'NOT is_document')} AS lines_cents FROM ({_DOCUMENT_FACTS}) f GROUP BY 1, 2) "
    "SELECT *, document_cents - lines_cents AS difference_cents FROM sums"
)

# ------------------------------------------------------------------ export lines

_HEADER = "(SELECT arg_min(line, file_name) FROM account_export_lines WHERE line_no = 1)"
_UNQUOTED = "regexp_replace(line, '\\|[^|]*\\|', '', 'g')"

TEXT_SCAN_DROP_HEADERS_SQL = f"SELECT file_name, line_no, line FROM account_export_lines WHERE line <> {_HEADER}"
MALFORMED_EXPORT_LINES_SQL = (
    f"SELECT file_name, line_no, CAST(length({_UNQUOTED}) - length(replace({_UNQUOTED}, ',', '')) + 1 AS INTEGER) "
    f"AS n_fields, line FROM account_export_lines WHERE line <> {_HEADER} "
    f"AND length({_UNQUOTED}) - length(replace({_UNQUOTED}, ',', '')) + 1 <> 22"
)
EXPORT_PART_INVENTORY_SQL = (
    f"SELECT file_name, count(*) AS n_lines, coalesce(bool_or(line_no = 1 AND line = {_HEADER}), false) AS header_first, "
    f"count(*) FILTER (WHERE line = {_HEADER}) AS n_header_lines, count(*) FILTER (WHERE line = '') AS n_empty_lines, "
    f"count(*) - count(*) FILTER (WHERE line = {_HEADER}) - count(*) FILTER (WHERE line = '') AS n_data_lines "
    "FROM account_export_lines GROUP BY file_name"
)
COMPACT_PARTS_SQL = (
    "SELECT row_number() OVER (ORDER BY file_name, line_no) AS line_no, line FROM account_export_lines "
    "WHERE file_name = (SELECT min(file_name) FROM account_export_lines) OR line_no <> 1"
)

REFERENCE_SQL = {
    "clean_accounts": CLEAN_ACCOUNTS_SQL,
    "clean_purchase_orders": CLEAN_PURCHASE_ORDERS_SQL,
    "clean_invoices": CLEAN_INVOICES_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "clean_refunds": CLEAN_REFUNDS_SQL,
    "clean_order_lines": CLEAN_ORDER_LINES_SQL,
    "clean_invoice_lines": CLEAN_INVOICE_LINES_SQL,
    "clean_refund_lines": CLEAN_REFUND_LINES_SQL,
    "clean_counts": CLEAN_COUNTS_SQL,
    "key_failures_by_column": KEY_FAILURES_BY_COLUMN_SQL,
    "key_format_profile": KEY_FORMAT_PROFILE_SQL,
    "key_value_rules": KEY_VALUE_RULES_SQL,
    "duplicate_row_counts": DUPLICATE_ROW_COUNTS_SQL,
    "email_groups": EMAIL_GROUPS_SQL,
    "email_masters": EMAIL_MASTERS_SQL,
    "identity_map": IDENTITY_MAP_SQL,
    "moved_accounts": MOVED_ACCOUNTS_SQL,
    "account_id_conflicts": ACCOUNT_ID_CONFLICTS_SQL,
    "unique_accounts": UNIQUE_ACCOUNTS_SQL,
    "unique_accounts_blanks_separate": UNIQUE_ACCOUNTS_BLANKS_SEPARATE_SQL,
    "unique_accounts_normalized_email": UNIQUE_ACCOUNTS_NORMALIZED_EMAIL_SQL,
    "accounts_with_merged_ids": ACCOUNTS_WITH_MERGED_IDS_SQL,
    "unique_accounts_earliest_master": UNIQUE_ACCOUNTS_EARLIEST_MASTER_SQL,
    "heavy_email_groups": HEAVY_EMAIL_GROUPS_SQL,
    "remap_amount_reconciliation": REMAP_AMOUNT_RECONCILIATION_SQL,
    "payment_email_mismatch": PAYMENT_EMAIL_MISMATCH_SQL,
    "order_lines_with_parent": ORDER_LINES_WITH_PARENT_SQL,
    "invoice_lines_with_parent": INVOICE_LINES_WITH_PARENT_SQL,
    "refund_lines_with_parent": REFUND_LINES_WITH_PARENT_SQL,
    "orphan_line_items": ORPHAN_LINE_ITEMS_SQL,
    "invoices_without_order": INVOICES_WITHOUT_ORDER_SQL,
    "refunds_without_order": REFUNDS_WITHOUT_ORDER_SQL,
    "orders_per_customer": ORDERS_PER_CUSTOMER_SQL,
    "invoices_per_customer": INVOICES_PER_CUSTOMER_SQL,
    "payments_per_customer": PAYMENTS_PER_CUSTOMER_SQL,
    "refunds_per_customer": REFUNDS_PER_CUSTOMER_SQL,
    "customer_billing_summary": CUSTOMER_BILLING_SUMMARY_SQL,
    "monthly_orders_by_zone": MONTHLY_ORDERS_BY_ZONE_SQL,
    "late_fact_counts": LATE_FACT_COUNTS_SQL,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_settlement": ORDER_SETTLEMENT_SQL,
    "customer_statements": CUSTOMER_STATEMENTS_SQL,
    "document_totals_check": DOCUMENT_TOTALS_CHECK_SQL,
    "text_scan_drop_headers": TEXT_SCAN_DROP_HEADERS_SQL,
    "malformed_export_lines": MALFORMED_EXPORT_LINES_SQL,
    "export_part_inventory": EXPORT_PART_INVENTORY_SQL,
    "compact_parts": COMPACT_PARTS_SQL,
    "fork_chain_roots": FORK_CHAIN_ROOTS_SQL,
    "linked_account_components": LINKED_ACCOUNT_COMPONENTS_SQL,
    "same_person_candidates": SAME_PERSON_CANDIDATES_SQL,
}
