"""Normalize column names, company ids and company names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_SEPARATOR_PATTERN = "[^a-z0-9]+"

# Legal entity suffixes to strip from the end of a company name.
LEGAL_SUFFIXES = ("inc", "corp", "ag", "ltd", "llc", "gmbh", "co")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def snake_case(name: str) -> str:
    """Convert a column name to lower snake case: ``"Net-Income "`` becomes ``"net_income"``."""
    return re.sub(_WORD_SEPARATOR_PATTERN, "_", name.lower()).strip("_")


def snake_case_column(name: Column) -> Column:
    """Apply the ``snake_case`` rules to column values, such as header names from landed files."""
    return F.btrim(
        F.regexp_replace(F.lower(name), _WORD_SEPARATOR_PATTERN, "_"), F.lit("_")
    )


def normalize_id(company_id: Column) -> Column:
    """Trim and lowercase an id for use as a join key."""
    return F.lower(F.trim(company_id))


def standard_name(company: Column) -> Column:
    """One spelling per company: ``"Oak&Ash Co., Ltd."`` becomes ``"oak and ash"``.

    The first word stays even if it is a legal form. A name without words gives null.
    """
    expanded = F.replace(F.lower(company), F.lit("&"), F.lit(" and "))
    cleaned = F.trim(F.regexp_replace(expanded, r'[.,"\p{IsWhite_Space}]++', " "))
    suffix_pattern = rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)})(?= |\z))++\z"
    return F.nullif(F.regexp_replace(cleaned, suffix_pattern, ""), F.lit(""))
