"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from chatweir.llm.corpus import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts without capturing them, so that tags inside them are ignored.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_PATTERN = r"""(?i)^[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not affect page identity. Return null if there is no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(nullif(extract_host(url), lit("")), path, _extract_url_part(url, 3))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL. Return null for schemes such as ``mailto:``."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = when(reference.startswith("/"), "").otherwise(
        regexp_extract(extract_path(base), r"(?s)^/(.*/)", 1)
    )
    path = concat(base_dir, regexp_extract(reference, r"^/?([^?#]*)", 1))
    return (
        when(
            reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
            when(reference.rlike(r"^[^:]*://"), reference),
        )
        .when(
            reference.startswith("//"),
            concat(substring_index(base, "://", 1), lit(":"), reference),
        )
        .when(reference.rlike(r"^(#|\z)"), base)
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .otherwise(
            concat(
                origin,
                lit("/"),
                _remove_dot_segments(path),
                regexp_extract(reference, r"(?s)[?#].*", 0),
            )
        )
    )


def extract_aliases(url: Column, html: Column) -> Column:
    """Extract the absolute target URLs of a page's canonical links and refresh redirects; empty for null HTML."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        redirect = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_PATTERN, 1
        )
        return replace(
            when(is_canonical, _extract_attribute(tag, "href")).when(
                is_refresh, redirect
            ),
            lit("&amp;"),
            lit("&"),
        )

    references = transform(
        regexp_extract_all(coalesce(html, lit("")), lit(_TAG_PATTERN), 1),
        extract_target,
    )
    non_empty = F.filter(references, lambda reference: reference != "")
    return array_distinct(
        array_compact(
            transform(non_empty, lambda reference: resolve_url(url, reference))
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return btrim(value, lit("\"' \t\r\n"))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in ``path``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(^|/)\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
