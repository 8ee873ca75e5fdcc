"""URL canonicalization: map equivalent URLs to a single form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEB_URL_PATTERN = r"(?is)\A\s*https?://(?:[^/?#@]*@)?(?:www\.)?([^/?#\s]+?)\.?(?::(?:80|443)?)?(?=[/?#]|\s*\z)([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w+|gclid|fbclid|msclkid)(?:=|\z)"
# Hex codes of the unreserved characters (letters, digits and -._~), which never need percent-encoding.
_UNRESERVED_HEX_PATTERN = r"(?i)\A(?:2[DE]|3\d|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Return the host, path and query of an HTTP(S) URL, normalized per RFC 3986, or null for any other input.

    Following web archive conventions, this strips the scheme, ``www.``, default ports, credentials, the fragment and
    tracking parameters, and sorts the remaining parameters.
    """
    host, target = (F.regexp_extract(url, _WEB_URL_PATTERN, group) for group in (1, 2))
    path_and_query = F.split(_normalize_percent_encoding(F.rtrim(target)), r"\?", 2)
    parts = F.transform(
        path_and_query,
        lambda part, index: F.when(index == 0, _normalize_path(part)).otherwise(
            _normalize_query(part)
        ),
    )
    return F.concat(F.nullif(F.lower(host), F.lit("")), F.array_join(parts, ""))


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = F.substring(part, 1, 2)
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_HEX_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .otherwise(F.concat(F.lit("%"), F.upper(hex_code), rest))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _normalize_path(path: Column) -> Column:
    def resolve_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", stack)
            .otherwise(F.array_append(stack, segment))
        )

    relative_path = F.substr(path, F.lit(2))
    segments = F.split(F.regexp_replace(relative_path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
    )
    return F.concat(
        F.lit("/"), F.when(path.contains("/."), resolved_path).otherwise(relative_path)
    )


def _normalize_query(query: Column) -> Column:
    params = F.sort_array(
        F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    return F.regexp_replace(F.array_join(params, "&"), r"(?s)\A(?=.)", "?")
