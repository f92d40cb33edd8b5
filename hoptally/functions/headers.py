"""Parse browser, device class and preferred language from HTTP request headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    when,
)

from hoptally.functions.columns import as_column

UNKNOWN_AGENT = "unknown"
UNDETERMINED_LANGUAGE = "und"

# User-agent keyword for each device class, in order of precedence.
DEVICE_KEYWORDS = {"robot": "bot", "tablet": "tablet", "phone": "mobile"}

# One entry of an Accept-Language header. Group 1 is the language and group 2 its weight.
_LANGUAGE_ENTRY = (
    r"(?<![^,])([A-Za-z]{1,8})(?:-[A-Za-z0-9]++)*+(?:;q=(\d(?:\.\d+)?))?(?![^,])"
)


def extract_browser(user_agent: Column | str) -> Column:
    """Extract the leading product name from a user agent."""
    agent = as_column(user_agent)
    return when(agent.contains("/"), substring_index(agent, "/", 1)).otherwise(
        UNKNOWN_AGENT
    )


def classify_device(user_agent: Column | str) -> Column:
    """Classify a user agent as ``robot``, ``tablet``, ``phone``, ``desktop`` or ``unknown``."""
    agent = as_column(user_agent)
    device = when(agent.isNull() | ~agent.contains("/"), UNKNOWN_AGENT)
    for device_class, keyword in DEVICE_KEYWORDS.items():
        device = device.when(agent.rlike(f"(?i){keyword}"), device_class)
    return device.otherwise("desktop")


def preferred_language(accept_language: Column | str) -> Column:
    """Return the highest-weighted language in an Accept-Language header, taking the first on ties.

    Malformed and zero-weight entries are ignored. Returns ``und`` if no entries remain.
    """
    header = replace(as_column(accept_language), lit(" "), lit(""))
    languages = regexp_extract_all(header, lit(_LANGUAGE_ENTRY), 1)
    weights = transform(
        regexp_extract_all(header, lit(_LANGUAGE_ENTRY), 2),
        lambda weight: when(weight == "", 1.0).otherwise(weight.cast("double")),
    )
    max_weight = nullif(array_max(weights), lit(0.0))
    top_language = get(languages, (array_position(weights, max_weight) - 1).cast("int"))
    return coalesce(lower(top_language), lit(UNDETERMINED_LANGUAGE))
