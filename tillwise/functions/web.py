"""URL and hit payload parsing with built-in expressions.

URLs are split with anchored regular expressions rather than a URI parser, so
malformed or very long URLs give nulls instead of failing the task, and the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.functions.text import empty_to_null

# scheme://[userinfo@]host[:port][/path][?query][#fragment]
_HOST_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]+)"
_PATH_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"
_QUERY_RE = r"^[^?#]*\?([^#]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c) -> Column:
    """Lower-cased host of an absolute URL, null when it has none."""
    return F.lower(empty_to_null(F.regexp_extract(_col(c), _HOST_RE, 1)))


def url_path(c) -> Column:
    """Path of an absolute URL (no host, no query, no fragment); case kept."""
    c = _col(c)
    has_scheme = c.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://")
    return F.when(has_scheme, F.regexp_extract(c, _PATH_RE, 1))


def url_query_param(c, name: str) -> Column:
    """Value of query parameter ``name`` (first occurrence), null when absent."""
    query = F.regexp_extract(_col(c), _QUERY_RE, 1)
    value = F.regexp_extract(query, r"(?:^|&)" + name + r"=([^&]*)", 1)
    present = query.rlike(r"(?:^|&)" + name + r"=")
    return F.when(present, value)


def referrer_domain(c) -> Column:
    """Referrer host without a leading 'www.'; '(direct)' for null, '(unknown)' if unparsable."""
    c = _col(c)
    host = url_host(c)
    return (F.when(c.isNull(), F.lit("(direct)"))
            .when(host.isNull(), F.lit("(unknown)"))
            .otherwise(F.regexp_replace(host, r"^www\.", "")))


PAYLOAD_SCHEMA = StructType([
    StructField("screen", StringType()),
    StructField("lang", StringType()),
    StructField("ms", StringType()),
    StructField("ab", StringType()),
])


def payload_is_object(c) -> Column:
    """True when the payload parses as a JSON object."""
    c = _col(c)
    return F.coalesce(F.json_object_keys(c).isNotNull(), F.lit(False))


def payload_struct(c) -> Column:
    """Payload fields (screen, lang, ms, ab) as text; null struct when unparsable."""
    c = _col(c)
    return F.when(payload_is_object(c), F.from_json(c, PAYLOAD_SCHEMA))


def payload_ms(c) -> Column:
    """Page load time from the payload as an int; null when missing, not integral or unparsable."""
    return payload_struct(c).getField("ms").try_cast("int")
