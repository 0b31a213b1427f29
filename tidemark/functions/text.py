"""Text helpers: tokens, URL parts and hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's (?U)\s is the Unicode White_Space property.
UNICODE_SPACE = r"(?U)\s+"

# Placeholder hashed in place of a NULL part of a surrogate key; kept equal to
# the widely used convention so keys match ones built elsewhere.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def tokens(text: Column) -> Column:
    """Lower-cased words split on Unicode white space, empty tokens dropped.

    Punctuation stays attached to its word.
    """
    return F.filter(F.split(F.lower(text), UNICODE_SPACE), lambda t: t != F.lit(""))


def surrogate_key(*cols: str | Column, null_token: str = SURROGATE_NULL_TOKEN) -> Column:
    """MD5 hex of the parts as text joined by '-', NULL parts replaced by a token."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def _strip_scheme(url: Column) -> Column:
    return F.regexp_replace(url, r"(?i)^https?://", "")


def url_host(url: Column) -> Column:
    """Host: the URL without an http(s) scheme, up to the first '/' or '?'."""
    return F.regexp_extract(_strip_scheme(url), r"^[^/?]*", 0)


def url_path(url: Column) -> Column:
    """Path: after the first '/' up to '?', no leading slash, fragment kept; '' without '/'."""
    rest = _strip_scheme(url)
    after = F.regexp_extract(rest, r"^[^/]*/(.*)$", 1)
    return F.when(rest.isNull(), F.lit(None)).otherwise(F.regexp_extract(after, r"^[^?]*", 0))


def url_parameter(url: Column, name: str) -> Column:
    """Text after the first ``name=`` that follows '?' or '&', up to the next '&'; NULL when absent or empty."""
    import re
    pattern = r"[?&]" + re.escape(name) + r"=([^&]*)"
    value = F.regexp_extract(url, pattern, 1)
    return F.when(value == "", F.lit(None)).otherwise(value)
