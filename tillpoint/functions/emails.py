"""Email syntax check, normal form and lookup hash, as column expressions.

Rule: no white space, exactly one '@'; a local part of 1-64 characters from ASCII
letters, digits and . _ % + - that neither starts nor ends with '.' and holds no
'..'; a domain of at least two dot-separated labels of 1-63 ASCII letters, digits
or hyphens that do not start or end with '-', the last label at least two
letters; at most 254 characters in all.  The normal form keeps the local part and
lower-cases the domain, and uniqueness is always decided on the normal form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL = r"[A-Za-z0-9_%+-](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9_%+-])?"
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
EMAIL_PATTERN = rf"^(?!.*\.\.){_LOCAL}@(?:{_LABEL}\.)+[A-Za-z]{{2,63}}\z"

MAX_EMAIL_LENGTH = 254


def is_valid_email(e: Column) -> Column:
    """True for a syntactically valid address; false for anything else, null included."""
    local = F.substring_index(e, "@", 1)
    ok = e.rlike(EMAIL_PATTERN) & (F.length(e) <= MAX_EMAIL_LENGTH) & (F.length(local) <= 64)
    return F.coalesce(ok, F.lit(False))


def normalize_email(e: Column) -> Column:
    """Local part unchanged, domain lower-cased; null when the address is invalid."""
    local = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    return F.when(is_valid_email(e), F.concat(local, F.lit("@"), F.lower(domain)))


def email_hash(normalized: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 normal form."""
    return F.sha2(normalized, 256)
