"""Parse and normalize scraped URLs using string operations that tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    rtrim,
    split,
)

from specsift.functions.text import ascii_lower, null_if_empty

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or an empty string if the URL is null or has no ``://``."""
    return coalesce(ascii_lower(regexp_extract(url, r"://([^/?#]*)", 1)), lit(""))


def normalize_url(url: Column) -> Column:
    """Normalize a URL to a canonical form that identifies the page.

    Lowercases the host and removes the scheme, trailing slashes, empty and ``utm_`` query
    parameters, and the fragment.
    """
    host, path, query = (
        regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    params = F.filter(
        split(query, "&"), lambda param: (param != "") & ~param.startswith("utm_")
    )
    base_url = concat(ascii_lower(host), rtrim(path, lit("/")))
    return concat_ws("?", base_url, null_if_empty(array_join(params, "&")))
