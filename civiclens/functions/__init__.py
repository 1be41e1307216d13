"""Column expressions used by the jobs. All compile to native Spark
expressions, so they stay inside whole-stage code generation."""

from civiclens.functions.categories import company_size, donor_class, litigant_role
from civiclens.functions.dates import parse_br_date, parse_compact_date, parse_iso_date
from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import digits_only, hash_id, id_is_valid
from civiclens.functions.text import clean_sentinel, name_key, null_if_blank, strip_ws

__all__ = [
    "clean_sentinel", "company_size", "digits_only", "donor_class", "hash_id",
    "id_is_valid", "litigant_role", "name_key", "null_if_blank", "parse_br_date",
    "parse_compact_date", "parse_iso_date", "parse_number", "strip_ws",
]
