"""URL parsing and normalization, and extraction of canonical and redirect URLs from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.llm.columns import bind

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)=|^$"
# Matches credentials, a "www." or "m." prefix, a trailing dot and a default port.
_HOST_STRIP_PATTERN = r"^(.*@)?((www|m)\.(?=.+\..))?|\.?(:80|:443)?$"
# Comments and scripts are matched too, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to the form servers typically redirect to, or null if it has no host.

    The result uses https and the bare host, without tracking parameters or a fragment.
    """
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = F.concat(
        F.lit("https://"),
        F.regexp_replace(host(url), _HOST_STRIP_PATTERN, ""),
        F.regexp_replace(path(url), r"^\z", "/"),
    )
    query = F.nullif(F.array_join(params, "&"), F.lit(""))
    return F.when(_extract_url_part(url, 1) != "", F.concat_ws("?", base_url, query))


def extract_target_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical links and meta refresh redirects as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        raw_url = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(F.trim(raw_url), F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_TAG_PATTERN), 1), "")
    links = F.filter(F.transform(tags, extract_target), lambda link: link != "")
    return F.array_compact(F.transform(links, lambda link: resolve(url, link)))


def resolve(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL, or null if it cannot be resolved."""
    origin = F.regexp_substr(base, F.lit(r"^[^/]*://[^/?#]*"))
    base_dir = F.regexp_replace(path(base), r"/[^/]*\z|^\z", "/")
    absolute_path = F.when(link.startswith("/"), link).otherwise(
        F.concat(base_dir, link)
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:|^#"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.substring_index(origin, "//", 1), link))
        .when(link.startswith("?"), F.concat(origin, path(base), link))
        .otherwise(F.concat(origin, bind(absolute_path, _remove_dot_segments)))
    )


def _remove_dot_segments(rooted: Column) -> Column:
    def collapse_parent_segment(acc: Column, _: Column) -> Column:
        return F.regexp_replace(acc, r"^([^?#]*?)(/[^/?#]*)??/\.\./", "$1/")

    iterations = F.array_repeat(F.lit(0), F.regexp_count(rooted, F.lit(r"\.\./")))
    return F.aggregate(
        iterations, F.regexp_replace(rooted, r"/\.(?=/)", ""), collapse_parent_segment
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
    )
    return F.regexp_replace(raw_value, r"""^["']|["']\z""", "")
