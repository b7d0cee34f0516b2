"""Column expressions for tags, error messages and ISO 8601 timestamps."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelworks.statuses import ERROR_PREFIX

NO_ERROR_TEXT = "(no error text)"

_ISO_INSTANT = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether ``text`` is neither null nor empty. The result is never null."""
    return null_to_empty(text) != ""


def tag_list(tags: Column | str) -> Column:
    """Split a comma-separated string into distinct, trimmed, lowercase tags, dropping empty ones."""
    normalized_tags = F.transform(
        F.split(ascii_lower(null_to_empty(tags)), ","), lambda tag: F.trim(tag)
    )
    return F.array_except(normalized_tags, F.array(F.lit("")))


def extract_error_text(message: Column) -> Column:
    """Extract the error text from a failed run's message; null if there is none, e.g. after a crash."""
    return F.when(
        message.startswith(ERROR_PREFIX),
        F.substr(message, F.lit(len(ERROR_PREFIX) + 1)),
    )


def normalize_error_text(text: Column) -> Column:
    """Lowercase ``text``, mask numbers and collapse whitespace so that occurrences of the same error match."""
    masked = F.regexp_replace(ascii_lower(text), "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"[ \t\r]+", " "))


def error_signature(message: Column) -> Column:
    """Return the normalized first line that identifies an error, ignoring any stack trace after it."""
    first_line = F.substring_index(extract_error_text(message), "\n", 1)
    return F.coalesce(normalize_error_text(first_line), F.lit(NO_ERROR_TEXT))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset into a TIMESTAMP_NTZ in UTC; null for any other text."""
    local_timestamp = F.regexp_extract(text, _ISO_INSTANT, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, _ISO_INSTANT, 2)
    return local_timestamp - F.when(offset == "", "00:00").otherwise(offset).cast(
        "interval hour to minute"
    )
