"""Column expressions for cleaning and parsing text."""

from cinegraft.functions.text import (
    DUMP_NULL,
    NA_TOKENS,
    SPACE,
    ascii_digits_int,
    csv_field,
    csv_record,
    digits_only,
    duration_minutes,
    finite_number,
    integral_number,
    is_blank_or_na,
    is_na,
    key_in_detail_name,
    match_key,
    na_to_null,
    plain_decimal,
    slug_of_href,
    squish,
    strip_ws,
    token_sorted,
    year_in_detail_name,
    year_in_list_name,
    year_in_text,
)

__all__ = [
    "DUMP_NULL",
    "NA_TOKENS",
    "SPACE",
    "ascii_digits_int",
    "csv_field",
    "csv_record",
    "digits_only",
    "duration_minutes",
    "finite_number",
    "integral_number",
    "is_blank_or_na",
    "is_na",
    "key_in_detail_name",
    "match_key",
    "na_to_null",
    "plain_decimal",
    "slug_of_href",
    "squish",
    "strip_ws",
    "token_sorted",
    "year_in_detail_name",
    "year_in_list_name",
    "year_in_text",
]
