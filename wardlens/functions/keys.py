"""Deterministic surrogate keys for FHIR ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.labels import first_match

_INT63_MASK = 2**63 - 1


def surrogate_key(text: Column | str) -> Column:
    """Hash the exact text to a non-negative 64-bit key. Null input returns null.

    The key is the first eight bytes of the MD5 digest with the sign bit cleared, so that any SQL
    engine can reproduce it. It identifies records but does not anonymize them.
    """
    signed_hash = F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint")
    return signed_hash.bitwiseAND(_INT63_MASK)


def extract_reference_id(reference: Column, resource_type: str) -> Column:
    """Extract the id from a FHIR reference by removing one ``<type>/`` or ``urn:uuid:`` prefix."""
    prefixes = (f"{resource_type}/", "urn:uuid:")
    cases = [
        (reference.startswith(p), F.substr(reference, F.lit(len(p) + 1)))
        for p in prefixes
    ]
    return first_match(cases, reference)
