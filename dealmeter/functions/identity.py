"""Normalisation of company attributes for record matching.

Missing and placeholder values become null, since they would otherwise match unrelated records.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealmeter.rules import ProfileDefaults

MIN_PHONE_DIGITS = 7

# The short form of a CRM ID omits its last three characters.
SHORT_ID_LENGTH = 15

# Legal entity suffixes, which do not help distinguish one company name from another.
LEGAL_FORMS = (
    "co",
    "company",
    "coop",
    "corp",
    "corporation",
    "gmbh",
    "group",
    "holdings",
    "inc",
    "limited",
    "llc",
    "ltd",
    "plc",
)


def normalize_email(email: str, defaults: ProfileDefaults) -> Column:
    """Trim and lowercase an email address."""
    normalized = F.lower(F.trim(email))
    return F.when(
        normalized.contains("@") & (normalized != defaults.email.lower()), normalized
    )


def normalize_phone(phone: str, defaults: ProfileDefaults) -> Column:
    """Strip non-digit characters from a phone number."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    placeholder = re.sub("[^0-9]", "", defaults.phone)
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & (digits != placeholder), digits
    )


def normalize_zip(zip_code: str, defaults: ProfileDefaults) -> Column:
    """Trim and lowercase a postal code, dropping any extension after a hyphen."""
    normalized = F.lower(F.trim(F.substring_index(zip_code, "-", 1)))
    return F.when(~normalized.isin("", defaults.zip.lower()), normalized)


def tokenize_company_name(name: str) -> Column:
    """Split a company name into lowercase tokens, dropping punctuation and legal suffixes."""
    normalized = F.regexp_replace(F.lower(name), r"[-.']", "")
    words = F.split(normalized, r"[^\p{L}\p{M}\p{N}]+")
    return F.filter(words, lambda word: ~word.isin("", *LEGAL_FORMS))
