"""Expressions for building patient keys, validating contact details and inferring a file's source hospital."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.functions.text import (
    extract_digits,
    extract_first_match,
    normalize_text,
    strip,
)

HOSPITAL_A = "hospital_a"
HOSPITAL_B = "hospital_b"
HOSPITALS = (HOSPITAL_A, HOSPITAL_B)
# By default, a file belongs to the hospital whose name appears in the file name.
FILE_MARKERS = {name: name for name in HOSPITALS}

# Source systems use this date, or an earlier one, as a placeholder for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
FIELD_STATES = ("usable", "missing", "blank", "invalid")

# Email format: word characters, dots and hyphens on both sides of "@", then a dot and a top-level domain.
_WORD_CHARS = r"\p{L}\p{N}_"
_EMAIL_PATTERN = rf"^[{_WORD_CHARS}.-]+@[{_WORD_CHARS}.-]+\.[{_WORD_CHARS}]+\n?\z"


def unified_patient_id(
    source: ColumnOrName = "source", patient_id: ColumnOrName = "patient_id"
) -> Column:
    """Build a patient ID that is unique across hospitals; null if either input is null."""
    return concat(source, lit("_"), as_column(patient_id).cast("string"))


def patient_key() -> Column:
    """Build the `patient_key` join key: the unified patient ID, trimmed and lowercased."""
    return normalize_text(unified_patient_id()).alias("patient_key")


def normalize_phone(phone: ColumnOrName = "phone_number") -> Column:
    """Return the last ten digits, or null if there are fewer. Extension digits count as part of the number."""
    return extract_first_match(extract_digits(phone), r"\d{10}\z")


def format_phone(phone: ColumnOrName = "phone_number") -> Column:
    """Format the result of `normalize_phone` as +1-XXX-XXX-XXXX."""
    return regexp_replace(
        normalize_phone(phone), r"(\d{3})(\d{3})(\d{4})", "+1-$1-$2-$3"
    )


def normalize_ssn(ssn: ColumnOrName = "ssn") -> Column:
    """Return the nine digits of an SSN, or null for other lengths and repeated-digit placeholders."""
    return extract_first_match(extract_digits(ssn), r"^(?!(\d)\1{8})\d{9}\z")


def classify_field(field_name: str, as_of: date) -> Column:
    """Classify a patient field as one of `FIELD_STATES`.

    Invalid values are phone numbers with fewer than ten digits, malformed or placeholder SSNs,
    and birth dates that are placeholders or later than `as_of`.
    """
    value = col(field_name)
    state = when(value.isNull(), "missing").when(
        strip(value.cast("string")) == "", "blank"
    )
    if field_name == "phone_number":
        state = state.when(normalize_phone(value).isNull(), "invalid")
    elif field_name == "ssn":
        state = state.when(normalize_ssn(value).isNull(), "invalid")
    elif field_name == "dob":
        state = state.when(
            (value <= PLACEHOLDER_BIRTH_DATE) | (value > as_of), "invalid"
        )
    return state.otherwise("usable")


def is_valid_email(email: ColumnOrName = "email") -> Column:
    """Check whether an email is well formed. Nulls and plus signs are invalid; one trailing newline is allowed."""
    return coalesce(as_column(email).rlike(_EMAIL_PATTERN), lit(False))


def infer_source_from_filename(
    file_name: ColumnOrName = "file_name", markers: Mapping[str, str] = FILE_MARKERS
) -> Column:
    """Return the first hospital whose marker appears in the file name (case-insensitive), or null if none match.

    An empty marker matches every file name, so it can be used on the last hospital as a catch-all.
    """
    lower_name = lower(file_name)
    return coalesce(
        *[
            when(lower_name.contains(marker.lower()), source)
            for source, marker in markers.items()
        ]
    )
