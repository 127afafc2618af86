"""Specifications of the eight export tables.

One place knows the tables: their columns in export order, the key rule of each key
column, the dialect of their delimited files, the column that identifies a record, the
account column a fact points at, and the parent of each line table.
Operators take column names as arguments; jobs read them from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from billfold.functions.keys import LITERAL, NUMERIC
from billfold.sources.csv import COMMA_PIPE, SEMICOLON_PIPE, Dialect

ACCOUNT_COLUMNS = [
    "CLEEMAIL", "EMAIL", "NOM", "PRENOM", "ZIP", "VILLE", "DPT", "PAYS", "LANGUE", "NIC",
    "TELEPHONE", "FAX", "CLIENT", "MARKETING", "ORGANISATION", "DATE_CREATION", "DATE_MAJ",
    "DATE_ENVOI_CODE", "ACTIF", "BILLINGCOUNTRY", "RESELLER", "FORKEDFROMNIC",
]

ORDER_COLUMNS = [
    "INTERNALTS", "NICPROPRIO", "CLECOMMANDE", "MAINACLID", "EXPIRATION", "TVA", "NIC",
    "TAUXTVA", "NICBILL", "NICTECH", "TYPE", "DATE", "TOTALHT", "VATDEFAULTREASON",
    "NICADMIN", "REMOTEIP", "SECONDARYACLID", "PAYS", "NICPAYMENT", "TOTALTTC", "ZONE",
]

INVOICE_COLUMNS = [
    "INTERNALTS", "CLECOMMANDE", "NIC", "TAUXTVA", "TYPE", "DATE", "VATDEFAULTREASON",
    "TOTALHT", "CLEFACTURE", "PERIODEDEBUT", "PERIODEFIN", "TOTALPOINTBONUS", "SYSTEMFACTU",
    "ZONE", "PAYSFACTU",
]

PAYMENT_COLUMNS = [
    "INTERNALTS", "CLEPAIEMENT", "BC", "ETAT", "DATE_PAIEMENT", "DATE_DONE", "DOMAINE", "PLAN",
    "NIC", "EMAIL", "DATE_REMISE", "COUNTRYRECEIVINGCASH", "AMOUNTINCENTS", "REMOTEIP",
    "CREDITCARDTYPE", "CASHSTATUS", "DUEDATE", "ZONE",
]

REFUND_COLUMNS = [
    "ID", "ORDERID", "BILLID", "NIC", "TOTALPRICE", "VAT", "TOTALPRICEWITHVAT", "DATE",
    "VATRATE", "TYPE", "PERIODESTART", "PERIODEEND", "PASSWORD", "TOTALPOINTBONUS", "UNKNOWN",
    "SIGNATUREVERSION", "SIGNATUREVALUE", "SYSTEMFACTU", "ZONE", "PAYSFACTU",
]

ORDER_LINE_COLUMNS = ["CLE", "CLECOMMANDE", "PLAN", "LIBELLE", "QUANTITE", "PRIXUNITAIREHT", "DUREE"]

INVOICE_LINE_COLUMNS = [
    "INTERNALTS", "LIBELLE", "QUANTITE", "PRIXUNITAIREHT", "TOTALHT", "TAUXTVA", "PLAN",
    "DOMAINE", "PERIODEDEBUT", "CLEFACTURE", "PERIODEFIN", "REMISE", "TYPE", "CLE",
]

REFUND_LINE_COLUMNS = ["ID", "REFUNDID", "LIBELLE", "QUANTITE", "TOTALPRICE", "VAT"]

# Refund column left out of remapped refunds: an unnamed code of the export.
REFUND_REMAP_DROPPED = "UNKNOWN"

# Account columns of an order that name accounts (owner, delegates and contacts).
ORDER_ACCOUNT_REFERENCES = [
    "NICPROPRIO", "MAINACLID", "NIC", "NICBILL", "NICTECH", "NICADMIN", "SECONDARYACLID",
    "NICPAYMENT",
]

# Columns of any table that name accounts, and personal data and secrets with no use in analysis.
ACCOUNT_IDS = [*ORDER_ACCOUNT_REFERENCES, "FORKEDFROMNIC"]
PERSONAL = [
    "CLEEMAIL", "NOM", "PRENOM", "ZIP", "VILLE", "TELEPHONE", "FAX", "ORGANISATION", "REMOTEIP", "DOMAINE",
    "PASSWORD", "SIGNATUREVALUE",
]


@dataclass(frozen=True)
class TableSpec:
    """What the jobs need to know about one export table."""

    name: str
    columns: list[str]
    keys: list[tuple[str, str]]
    record_key: str
    dialect: Dialect = SEMICOLON_PIPE
    account_column: str | None = None
    parent: tuple[str, str, str] | None = None  # (own column, parent table, parent column)
    profile_keys: list[str] = field(default_factory=list)

    @property
    def key_columns(self) -> list[str]:
        return [c for c, _ in self.keys]


ACCOUNTS = TableSpec("accounts", ACCOUNT_COLUMNS, [("NIC", NUMERIC)], "NIC", COMMA_PIPE, profile_keys=["NIC"])
PURCHASE_ORDERS = TableSpec(
    "purchase_orders", ORDER_COLUMNS,
    [("NICPROPRIO", NUMERIC), ("CLECOMMANDE", NUMERIC)], "CLECOMMANDE",
    account_column="NIC", profile_keys=["NICPROPRIO", "CLECOMMANDE", "NIC"],
)
INVOICES = TableSpec(
    "invoices", INVOICE_COLUMNS,
    [("CLECOMMANDE", NUMERIC), ("NIC", NUMERIC), ("CLEFACTURE", NUMERIC)], "CLEFACTURE", COMMA_PIPE,
    account_column="NIC", profile_keys=["CLECOMMANDE", "NIC", "CLEFACTURE"],
)
PAYMENTS = TableSpec(
    "payments", PAYMENT_COLUMNS,
    [("CLEPAIEMENT", LITERAL), ("NIC", NUMERIC)], "CLEPAIEMENT", COMMA_PIPE,
    account_column="NIC", profile_keys=["CLEPAIEMENT", "NIC"],
)
REFUNDS = TableSpec(
    "refunds", REFUND_COLUMNS,
    [("ID", NUMERIC), ("NIC", NUMERIC)], "ID",
    account_column="NIC", profile_keys=["ID", "NIC"],
)
ORDER_LINES = TableSpec(
    "order_lines", ORDER_LINE_COLUMNS,
    [("CLE", LITERAL), ("CLECOMMANDE", NUMERIC)], "CLE",
    parent=("CLECOMMANDE", "purchase_orders", "CLECOMMANDE"),
    profile_keys=["CLE", "CLECOMMANDE"],
)
INVOICE_LINES = TableSpec(
    "invoice_lines", INVOICE_LINE_COLUMNS,
    [("CLEFACTURE", NUMERIC), ("CLE", NUMERIC)], "CLE",
    parent=("CLEFACTURE", "invoices", "CLEFACTURE"),
    profile_keys=["CLEFACTURE", "CLE"],
)
REFUND_LINES = TableSpec(
    "refund_lines", REFUND_LINE_COLUMNS,
    [("ID", NUMERIC), ("REFUNDID", NUMERIC)], "ID",
    parent=("REFUNDID", "refunds", "ID"),
    profile_keys=["ID", "REFUNDID"],
)

EXPORT_TABLES: list[TableSpec] = [
    ACCOUNTS, PURCHASE_ORDERS, INVOICES, PAYMENTS, REFUNDS, ORDER_LINES, INVOICE_LINES,
    REFUND_LINES,
]
SPECS: dict[str, TableSpec] = {s.name: s for s in EXPORT_TABLES}
FACT_TABLES = [PURCHASE_ORDERS, INVOICES, PAYMENTS, REFUNDS]
LINE_TABLES = [ORDER_LINES, INVOICE_LINES, REFUND_LINES]
