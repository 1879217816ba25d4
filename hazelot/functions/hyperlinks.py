"""Extract links from HTML and resolve them to URLs and file names."""

import html
import re
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

# Prefix that the portal adds to data file names.
PORTAL_FILE_PREFIX = "pm_data_hourly-"

_TAG_NAME_END = r"(?![^\s/>])"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF = r"href(?![^\s/>=])"

# Match each markup construct in full so that anchor-like text inside it is skipped. The only
# capture group holds an anchor's first href attribute and is empty for all other markup.
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"script{_TAG_NAME_END}{_ATTRIBUTES}.*?(?:</script{_TAG_NAME_END}|\z)",
            rf"style{_TAG_NAME_END}{_ATTRIBUTES}.*?(?:</style{_TAG_NAME_END}|\z)",
            rf"a{_TAG_NAME_END}(?:[\s/]++|(?!{_HREF}){_ATTRIBUTE})*+({_ATTRIBUTE}){_ATTRIBUTES}>",
            rf"[a-z][^\s/>]*+{_ATTRIBUTES}",
            r"[!?/][^>]*+",
        ]
    )
)

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_ENTITY = re.compile(
    r"&(?:#[0-9]{1,20}(?![0-9]);?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*[;=]?))"
)


def extract_href_attributes(page_html: Column) -> Column:
    """Extract the raw href attribute of each ``a`` element in ``page_html``, in document order."""
    return array_remove(regexp_extract_all(page_html, lit(_MARKUP), 1), "")


def parse_attribute_value(attribute: Column) -> Column:
    """Extract the value of a raw attribute, stripping quotes and decoding HTML entities."""
    value = regexp_extract(attribute, r"""(?s)=\s*+(["']?+)(.*)\1\z""", 2)
    decode_udf = arrow_udf(_decode_entities, StringType())
    return coalesce(decode_udf(when(value.contains("&"), value)), value)


def link_file_name(href: Column, prefix: str = PORTAL_FILE_PREFIX) -> Column:
    """Return the landing file name for a link: its last path segment, trimmed and with ``prefix`` removed."""
    segment = substring_index(href, "/", -1)
    stripped = regexp_replace(segment, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")
    return replace(stripped, lit(prefix))


def resolve_url(page_url: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL without escaping it. Malformed URLs are returned unchanged."""
    return arrow_udf(_join_urls, StringType())(page_url, href)


def _decode_entities(values: pa.Array) -> pa.Array:
    def decode_entity(match: re.Match) -> str:
        # Only complete entity names are decoded inside attributes, so '&region=1' is preserved.
        return (
            match[0] if match[1] and match[1] not in html5 else html.unescape(match[0])
        )

    return pa.array(
        [text and _ENTITY.sub(decode_entity, text) for text in values.to_pylist()],
        pa.string(),
    )


def _join_urls(base_urls: pa.Array, hrefs: pa.Array) -> pa.Array:
    def join_url(base_url: str, href: str) -> str:
        try:
            return urljoin(base_url, href)
        except ValueError:
            return href

    return pa.array(
        map(join_url, base_urls.to_pylist(), hrefs.to_pylist()), pa.string()
    )
