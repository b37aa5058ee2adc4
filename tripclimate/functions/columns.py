"""Scalar column functions used by the lookups, staging and analytics.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` only, so
it stays inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "canonical_upper", "canonical_country", "split_region", "split_coordinates",
    "leading_integer", "file_basename", "row_fingerprint", "parse_date", "shift_year",
    "fallback_key", "file_id", "relative_path", "sas_date", "is_closed", "classify_direction",
    "whole_number", "load_partition", "decode", "utc_timestamp", "TRAVEL_MODES", "VISA_CATEGORIES",
]

# Arrival codes of the I-94 data dictionary: mode of travel and visa category.
TRAVEL_MODES = {1: "air", 2: "sea", 3: "land", 9: "not reported"}
VISA_CATEGORIES = {1: "business", 2: "pleasure", 3: "student"}
# The day that numeric arrival dates count from.
SAS_EPOCH = _dt.date(1960, 1, 1)
# The two direction labels, and the label for equal temperatures in strict mode.
TO_COOLER, TO_WARMER, SAME_TEMP = "to-cooler-temp", "to-warmer-temp", "same-temp"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_upper(c) -> Column:
    """Upper-case a name or code for joining; spaces are kept."""
    return F.upper(_col(c))


def canonical_country(c) -> Column:
    """Upper-cased text before the first comma: ``China, PRC`` gives ``CHINA``."""
    return F.upper(F.substring_index(_col(c), ",", 1))


def split_region(c) -> tuple[Column, Column]:
    """Country and state of a region code ``CC-RR``, upper-cased.

    They are the word runs on either side of the first hyphen (``US-U-A`` gives
    ``US`` and ``U``); both are empty strings when there is no hyphen.
    """
    pattern = r"(\w*)-(\w*)"
    region = _col(c)
    return (F.upper(F.regexp_extract(region, pattern, 1)),
            F.upper(F.regexp_extract(region, pattern, 2)))


def split_coordinates(c, order: str = "lat_lon") -> tuple[Column, Column]:
    """Latitude and longitude from ``"a, b"``: text before and after the first comma.

    Each part is trimmed and read as a double; text that is not a number gives
    NULL. ``order="lon_lat"`` swaps the two parts.
    """
    text = _col(c)
    comma = F.instr(text, ",")
    first = F.substring_index(text, ",", 1)
    rest = F.when(comma > 0, text.substr(comma + 1, F.length(text)))
    a, b = F.trim(first).try_cast("double"), F.trim(rest).try_cast("double")
    return (a, b) if order == "lat_lon" else (b, a)


def leading_integer(c) -> Column:
    """The leading digits of a value's text as an int: ``1979.0`` gives 1979.

    NULL when the value is NULL or its text does not start with a digit.
    """
    return F.regexp_extract(_col(c).cast("string"), r"^(\d+)", 1).try_cast("int")


def whole_number(c, kind: str = "int") -> Column:
    """A whole number delivered as a double, as ``int`` or ``bigint``; NULL on overflow."""
    return _col(c).try_cast(kind)


def file_basename(c) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(c), "/", -1)


def _encode(c) -> Column:
    text = _col(c).cast("string")
    return F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.length(text), F.lit(":"), text))


def row_fingerprint(*cols) -> Column:
    """MD5 of the values' text, NULL-aware and unambiguous.

    Each value is written as ``<length>:<text>`` or ``~`` for NULL, so rows that
    differ in any position, including where a NULL sits, get different inputs.
    """
    return F.md5(F.concat_ws("|", *[_encode(c) for c in cols]))


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date in one format; other forms give NULL."""
    return F.try_to_date(_col(c), fmt)


def shift_year(c, years: int) -> Column:
    """The year of a date moved by ``years``; the date itself is unchanged."""
    return F.year(_col(c)) + F.lit(years)


def fallback_key(primary, secondary) -> Column:
    """``primary`` when present, otherwise ``secondary``."""
    return F.coalesce(_col(primary), _col(secondary))


def file_id(dataset, path) -> Column:
    """Stable surrogate id of a source file: a hash of its dataset and path.

    The same file gets the same id in every run; different paths or datasets get
    different ids.
    """
    ds = F.lit(dataset) if isinstance(dataset, str) else dataset
    return F.md5(F.concat(ds, F.lit(":"), _col(path)))


def relative_path(path_col, root: str) -> Column:
    """A file path relative to ``root``, so lineage ids survive moving the data.

    Paths outside ``root`` are returned unchanged.
    """
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    folder = re.sub(scheme, "", root).rstrip("/") + "/"
    path = F.url_decode(F.replace(_col(path_col), F.lit("+"), F.lit("%2B")))  # Spark gives paths as URLs
    bare = F.regexp_replace(path, scheme, "")
    if folder.startswith("/"):
        return F.when(bare.startswith(folder), bare.substr(F.lit(len(folder) + 1), F.length(bare))).otherwise(path)
    at = F.locate("/" + folder, bare)
    return F.when(at > 0, bare.substr(at + F.lit(len(folder) + 1), F.length(bare))).otherwise(path)


def sas_date(c) -> Column:
    """Date of a SAS day number (days since 1960-01-01); NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH), _col(c).try_cast("int"))


def is_closed(c) -> Column:
    """True for ``type = 'closed'``; NULL counts as open (False)."""
    return F.coalesce(_col(c) == F.lit("closed"), F.lit(False))


def classify_direction(origin_temp, arrival_temp, strict: bool = False) -> Column:
    """Direction of travel by temperature.

    Default: ``to-cooler-temp`` when the origin is strictly warmer, otherwise
    ``to-warmer-temp`` (also for equal or missing means). ``strict=True`` labels
    equal means ``same-temp`` and leaves missing ones NULL.
    """
    o, a = _col(origin_temp), _col(arrival_temp)
    if not strict:
        return F.when(o > a, F.lit(TO_COOLER)).otherwise(F.lit(TO_WARMER))
    return (F.when(o > a, F.lit(TO_COOLER)).when(o < a, F.lit(TO_WARMER))
            .when(o == a, F.lit(SAME_TEMP)))


def decode(c, codes: dict, other: str = "unknown") -> Column:
    """Label of a numeric code; ``other`` for codes not listed, NULL for NULL."""
    col = _col(c)
    out = None
    for code, label in codes.items():
        out = (F.when(col == F.lit(code), F.lit(label)) if out is None
               else out.when(col == F.lit(code), F.lit(label)))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(other)))


def utc_timestamp(ts: _dt.datetime) -> Column:
    """A timestamp literal; a naive ``datetime`` is read as UTC, whatever the machine's zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def load_partition(load_ts: _dt.datetime) -> dict[str, str]:
    """Zero-padded ``load_year/load_month/load_day/load_hour`` of one load time (UTC)."""
    return {"load_year": f"{load_ts:%Y}", "load_month": f"{load_ts:%m}", "load_day": f"{load_ts:%d}",
            "load_hour": f"{load_ts:%H}"}
