"""Names, column lists and types of the security and accounts tables.

Everything finance-specific that the operators need lives here, so the
operators themselves take plain column names as arguments.
"""

from __future__ import annotations

import datetime as _dt

# Sample window of the monthly panel, both ends included.
SAMPLE_START = _dt.date(1971, 1, 1)
SAMPLE_END = _dt.date(2018, 12, 31)

# Date of the identifier snapshot (the last day of the sample).
SNAPSHOT_DATE = SAMPLE_END

# The quarterly columns carried from the quarterly accounts into the panel,
# in the order the cleaned panel lists them (gvkey last).
QUARTERLY_COLUMNS: tuple[str, ...] = (
    "datadate", "fyearq", "fqtr", "rdq", "atq", "aul3q",
    "aol2q", "capr1q", "seqq", "ceqq", "chq", "cheq", "ltq",
    "deracq", "deraltq", "derlcq", "derlltq", "derhedglq",
    "dlcq", "dlttq", "dvpq", "prcraq", "cshopq", "cshoq",
    "mkvaltq", "epspiq", "epspxq", "epsf12", "gdwlq", "pstkq",
    "dvpspq", "pstkrq", "oibdpq", "oiadpq", "nopiq", "dpq",
    "niq", "piq", "ibq", "nimq", "niitq", "xintq", "revtq",
    "cogsq", "xsgaq", "tieq", "tiiq", "txdiq", "txdbaq",
    "txpq", "txtq", "txditcq", "costat", "capxy", "intanq",
    "prstkcy", "aqcy", "dvy", "gvkey",
)

# The quarterly columns as the merged panel lists them: gvkey comes from the
# link instead, costat follows aol2q and the tax items run txdiq txtq txpq
# txdbaq txditcq.
MERGED_QUARTERLY_COLUMNS: tuple[str, ...] = (
    "datadate", "fyearq", "fqtr", "rdq", "atq", "aul3q",
    "aol2q", "costat", "capr1q", "seqq", "ceqq", "chq", "cheq", "ltq",
    "deracq", "deraltq", "derlcq", "derlltq", "derhedglq", "dlcq",
    "dlttq", "dvpq", "prcraq", "cshopq", "cshoq", "mkvaltq",
    "epspiq", "epspxq", "epsf12", "gdwlq", "pstkq", "dvpspq",
    "pstkrq", "oibdpq", "oiadpq", "nopiq", "dpq", "niq",
    "piq", "ibq", "nimq", "niitq", "xintq", "revtq",
    "cogsq", "xsgaq", "tieq", "tiiq", "txdiq", "txtq",
    "txpq", "txdbaq", "txditcq", "capxy", "intanq", "prstkcy",
    "aqcy", "dvy",
)

# Quarterly columns the announcement-month mask leaves alone by default.
MASK_EXEMPT: tuple[str, ...] = ("rdq", "datadate")

# Link kinds accepted as a valid security-to-company link.
ACCEPTED_LINK_TYPES: tuple[str, ...] = ("LU", "LC", "LS")

# Exchange letters and their integer codes; every other value is coded 4.
EXCHANGE_CODES: tuple[tuple[str, int], ...] = (("N", 1), ("A", 2), ("Q", 3))
OTHER_EXCHANGE_CODE = 4

# Company status letters and their codes; every other value becomes NULL.
STATUS_CODES: tuple[tuple[str, int], ...] = (("A", 1), ("I", 0))

# Columns the annual accounts contribute, each renamed with this suffix.
ANNUAL_COLUMNS: tuple[str, ...] = (
    "datadate", "sich", "pstkrv", "pstkl", "capx", "wcapch", "sstk", "dv", "indfmt",
)
ANNUAL_SUFFIX = "_annual"

# Helper columns the cleaning step drops.
HELPER_COLUMNS: tuple[str, ...] = (
    "linkdt", "linkenddt", "linktype", "begdat", "enddat", "indfmt_annual",
)

_DATE = "date"
_BIGINT = "bigint"
_INT = "int"
_DOUBLE = "double"
_STRING = "string"


def _quarterly_type(name: str) -> str:
    if name in ("datadate", "rdq"):
        return _DATE
    if name in ("fyearq", "fqtr"):
        return _INT
    if name in ("costat", "gvkey"):
        return _STRING
    return _DOUBLE


# Known types of the price table's columns. The price table is open-ended:
# columns not listed here pass through with whatever type they arrive in.
PRICE_COLUMN_TYPES: dict[str, str] = {
    "permno": _BIGINT, "date": _DATE, "permco": _BIGINT, "cusip": _STRING,
    "hexcd": _INT, "hsiccd": _INT, "prc": _DOUBLE, "ret": _DOUBLE,
    "retx": _DOUBLE, "vol": _DOUBLE, "shrout": _DOUBLE, "bidlo": _DOUBLE,
    "askhi": _DOUBLE, "cfacpr": _DOUBLE,
}

# Extract lists: for each source table, the columns staged and their types,
# in extract order. None means "every column of the table".
EXTRACT_COLUMNS: dict[str, tuple[tuple[str, str], ...] | None] = {
    "crsp_monthly": None,
    "crsp_headings": (
        ("hshrcd", _INT), ("hprimexc", _STRING), ("begdat", _DATE),
        ("enddat", _DATE), ("permno", _BIGINT),
    ),
    "crsp_hist_codes": (
        ("shrcd", _INT), ("siccd", _INT), ("exchcd", _INT), ("primexch", _STRING),
        ("permno", _BIGINT), ("date", _DATE), ("ticker", _STRING), ("cusip", _STRING),
    ),
    "comp_quarter": tuple((c, _quarterly_type(c)) for c in QUARTERLY_COLUMNS),
    "comp_bank_quarter": (("gvkey", _STRING), ("dptcq", _DOUBLE), ("rdq", _DATE)),
    "comp_annual": (
        ("gvkey", _STRING), ("datadate", _DATE), ("sich", _INT), ("pstkrv", _DOUBLE),
        ("pstkl", _DOUBLE), ("capx", _DOUBLE), ("wcapch", _DOUBLE), ("sstk", _DOUBLE),
        ("dv", _DOUBLE), ("indfmt", _STRING),
    ),
    "ccm_linking_table": (
        ("gvkey", _STRING), ("lpermno", _BIGINT), ("linkdt", _DATE),
        ("linkenddt", _DATE), ("linktype", _STRING),
    ),
    "comp_current_sic": (("gvkey", _STRING), ("sic", _STRING)),
}

# Order in which the ingest stages the tables.
SOURCE_TABLES: tuple[str, ...] = (
    "crsp_monthly", "crsp_headings", "crsp_hist_codes", "comp_quarter",
    "comp_bank_quarter", "comp_annual", "ccm_linking_table", "comp_current_sic",
)

# Where each source table is fetched from in the vendor's database
# (library, table), used when extracting over JDBC.
REMOTE_NAMES: dict[str, tuple[str, str]] = {
    "crsp_monthly": ("crspq", "msf"),
    "crsp_headings": ("crspq", "msfhdr"),
    "crsp_hist_codes": ("crspq", "mseall"),
    "comp_quarter": ("comp", "fundq"),
    "comp_bank_quarter": ("comp_bank", "bank_fundq"),
    "comp_annual": ("comp", "funda"),
    "ccm_linking_table": ("crsp_q_ccm", "ccmxpf_lnkhist"),
    "comp_current_sic": ("comp", "company"),
}


def expected_type(table: str, column: str) -> str | None:
    """Expected Spark SQL type name of a listed column, or None if unknown."""
    cols = EXTRACT_COLUMNS.get(table)
    if cols is None:
        return PRICE_COLUMN_TYPES.get(column)
    return dict(cols).get(column)


def merged_panel_columns(price_columns: list[str], quarterly=MERGED_QUARTERLY_COLUMNS) -> list[str]:
    """Output columns of the merged panel, in order."""
    return (
        list(price_columns)
        + ["begdat", "enddat", "hshrcd", "hprimexc"]
        + ["shrcd", "siccd", "exchcd", "primexch"]
        + ["gvkey", "linkdt", "linkenddt", "linktype"]
        + list(quarterly)
        + ["dptcq"]
        + [c + ANNUAL_SUFFIX for c in ANNUAL_COLUMNS]
        + ["sicc"]
    )


def clean_panel_columns(price_columns: list[str], quarterly=QUARTERLY_COLUMNS) -> list[str]:
    """Output columns of the cleaned panel, in order."""
    return (
        list(price_columns)
        + ["hshrcd", "shrcd", "siccd", "exchcd", "dptcq"]
        + [c + ANNUAL_SUFFIX for c in ANNUAL_COLUMNS if c != "indfmt"]
        + ["sicc", "primexch", "hprimexc"]
        + list(quarterly)
    )
