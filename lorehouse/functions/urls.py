"""String-based URL parsing that tolerates missing schemes and invalid escapes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_schemes(url: Column | str, *schemes: str) -> Column:
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme))
    return url


def url_host(url: Column | str) -> Column:
    """Extract the host: the text before the first `/` or `?` after stripping the scheme."""
    return F.regexp_extract(
        _strip_schemes(url, "http://", "https://", "android-app://"), r"\A[^/?]*", 0
    )


def url_path(url: Column | str) -> Column:
    """Extract the path between the first `/` after the scheme and the next `?`; empty if there is no slash."""
    return F.regexp_extract(_strip_schemes(url, "http://", "https://"), r"/([^?]*)", 1)


def url_parameter(url: Column | str, name: str) -> Column:
    """Extract the parameter value between the first `name=` and the next `&`; null if missing or empty."""
    return F.nullif(F.regexp_extract(url, rf"{re.escape(name)}=([^&]*)", 1), F.lit(""))
