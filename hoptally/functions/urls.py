"""Extract hosts, pages and query parameters from URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_parse_url,
    try_url_decode,
    when,
)

from hoptally.functions.columns import as_column

# Sentinel hosts for visits without a referrer and for unparseable URLs.
DIRECT = "DIRECT"
INVALID = "INVALID"


def host_of(url: Column | str) -> Column:
    """Extract a URL's host, stripping one leading ``www.``; ``DIRECT`` or ``INVALID`` if none.

    Text after the first space is ignored, case is preserved, and a syntax error anywhere in the
    URL makes it invalid.
    """
    url = as_column(url)
    host = try_parse_url(substring_index(url, " ", 1), lit("HOST"))
    bare_host = regexp_replace(host, r"^www\.", "")
    return when(url == "direct", DIRECT).otherwise(coalesce(bare_host, lit(INVALID)))


def is_real_host(host: Column | str) -> Column:
    """Check whether a ``host_of`` result is an actual host rather than a sentinel value."""
    return ~as_column(host).isin(DIRECT, INVALID)


def is_ip_address(host: Column | str) -> Column:
    """Check whether a host is an IPv4 or bracketed IPv6 address."""
    return as_column(host).rlike(r"^(\[|[0-9.]+\z)")


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def query_parameter(url: Column | str, name: str) -> Column:
    """Extract a query parameter's first value, still URL-encoded; an empty string if absent."""
    return regexp_extract(url, rf"^[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)", 1)


def form_decoded(value: Column | str) -> Column:
    """Decode ``+`` and percent escapes, leaving values with invalid escapes or UTF-8 unchanged."""
    value = as_column(value)
    has_invalid_escape = value.rlike("%(?![0-9A-Fa-f]{2})")
    # Spark decodes invalid UTF-8 to U+FFFD, so first mask any U+FFFD already in the input.
    masked = regexp_replace(value, "(?i)%EF%BF%BD|\ufffd", "_")
    has_invalid_utf8 = try_url_decode(masked).contains("\ufffd")
    return when(has_invalid_escape | has_invalid_utf8, value).otherwise(
        try_url_decode(value)
    )
