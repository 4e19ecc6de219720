"""Extract components of crawled URLs, which are too often malformed for ``parse_url``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Return the lowercase host without its port, or null if the URL has no scheme."""
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, "://([^/:?#]*)", 1))
    )


def host_as_written(url: Column | str) -> Column:
    """Return the raw host used in crawler reports: the third ``/``-separated field, preserving case and port."""
    return F.split_part(url, F.lit("/"), F.lit(3))


def strip_scheme(url: Column | str) -> Column:
    """Return everything after the first ``://``, or the whole URL if it has no scheme."""
    return F.regexp_replace(url, r"(?s)\A.*?://", "")
