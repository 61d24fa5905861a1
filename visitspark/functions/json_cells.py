"""JSON cells of the session export as column expressions.

Each of ``device``, ``geoNetwork``, ``totals`` and ``trafficSource`` holds one
JSON object per row.  A cell is parsed once into a VARIANT (``parse_object``);
cells that are null, cut off, or not an object give null, so every leaf of a
broken cell is null instead of a value salvaged from a prefix.

Leaves are read as text: a JSON string gives its exact text, a number or
boolean its literal (``12``, ``true``), a nested object its JSON text.  Keys
that are absent, or JSON nulls, give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitspark.functions.parse import plain_number

# Leaves of each JSON object in the session export, in export order.
DEVICE_KEYS = [
    "browser", "browserVersion", "browserSize", "operatingSystem",
    "operatingSystemVersion", "isMobile", "mobileDeviceBranding",
    "mobileDeviceModel", "mobileInputSelector", "mobileDeviceInfo",
    "mobileDeviceMarketingName", "flashVersion", "language", "screenColors",
    "screenResolution", "deviceCategory",
]
GEO_KEYS = [
    "continent", "subContinent", "country", "region", "metro", "city", "cityId",
    "networkDomain", "latitude", "longitude", "networkLocation",
]
TOTALS_KEYS = ["visits", "hits", "pageviews", "bounces", "newVisits", "transactionRevenue"]
TRAFFIC_KEYS = [
    "campaign", "source", "medium", "keyword", "referralPath", "adContent",
    "isTrueDirect", "campaignCode", "adwordsClickInfo",
]
ADWORDS_KEYS = ["page", "slot", "gclId", "adNetworkType", "isVideoAd", "criteriaParameters"]

DECLARED_KEYS = {
    "device": DEVICE_KEYS,
    "geoNetwork": GEO_KEYS,
    "totals": TOTALS_KEYS,
    "trafficSource": TRAFFIC_KEYS,
}

# A JSON string with its quotes.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A UTF-16 surrogate escape, and a correctly paired high + low escape.
_SURROGATE_ESCAPE = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(cell: str | Column) -> Column:
    """True when the cell is a complete, valid JSON object."""
    c = _col(cell)
    return F.coalesce(c.rlike(r"^\s*\{") & F.try_parse_json(c).isNotNull(), F.lit(False))


def parse_object(cell: str | Column) -> Column:
    """VARIANT of a JSON object cell; null for null, broken or non-object cells."""
    c = _col(cell)
    return F.when(c.rlike(r"^\s*\{"), F.try_parse_json(c))


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def leaf_text(parsed: str | Column, *keys: str) -> Column:
    """Text of a leaf (``keys`` is a path into nested objects)."""
    return F.try_variant_get(_col(parsed), _path(*keys), "string")


def _member_as_written(cell: str | Column, keys: tuple[str, ...], value: str) -> Column:
    """What the group in the pattern ``value`` matches at the path ``keys``; empty if it doesn't match.

    Other members are skipped whole, with strings and objects (nested up to three deep) in them, so a key
    of the same name elsewhere is never taken.
    """
    other = r'[^"{}]++|' + _STRING
    for _ in range(3):
        other += r"|\{(?:" + other + r")*+\}"
    # The members before the key are matched possessively too, so an object may have any number of them.
    path = "".join(rf'\s*+\{{(?:(?!"{key}"\s*+:)(?:{other}))*+"{key}"\s*+:' for key in keys)
    return F.regexp_extract(_col(cell), "^" + path + r"\s*+" + value, 1)


def exact_text(cell: str | Column, parsed: str | Column, *keys: str) -> Column:
    """Text of a leaf with numbers as written (``12.50``, ``1e3``), which Spark's JSON functions don't keep."""
    text = leaf_text(parsed, *keys)
    written = F.nullif(_member_as_written(cell, keys, "(-?[0-9][0-9.eE+-]*+)"), F.lit(""))
    return F.when(text.rlike(r"^-?[0-9]") & (leaf_type(parsed, *keys) != "STRING"), F.coalesce(written, text)).otherwise(text)


def leaf_number(parsed: str | Column, *keys: str) -> Column:
    """A leaf read as a double; null if absent or not a number text."""
    return plain_number(leaf_text(parsed, *keys))


def leaf_type(parsed: str | Column, *keys: str) -> Column:
    """JSON type of a leaf as Spark names it (``STRING``, ``BIGINT``, ``BOOLEAN``...)."""
    value = F.try_variant_get(_col(parsed), _path(*keys), "variant")
    return F.when(value.isNotNull(), F.schema_of_variant(value))


def raw_string_value(cell: str | Column, key: str) -> Column:
    """The still-escaped text of a top-level string member ``key`` of a cell, with its quotes."""
    return _member_as_written(cell, (key,), "(" + _STRING + ")")


def has_unpaired_surrogate(escaped: Column) -> Column:
    """True when JSON string text holds a UTF-16 surrogate escape without its pair."""
    # An escaped backslash before "ud800" is plain text.
    escapes = F.regexp_replace(escaped, r"\\\\", " ")
    return F.regexp_replace(escapes, _SURROGATE_PAIR, " ").rlike(_SURROGATE_ESCAPE)


def valid_text_leaf(cell: str | Column, parsed: str | Column, key: str) -> Column:
    """A top-level leaf kept only when it is a JSON string holding valid Unicode.

    Numbers, booleans, absent keys and strings with an unpaired surrogate
    (escaped as ``\\udc80`` or stored as invalid UTF-8 bytes) give null.
    """
    text = leaf_text(parsed, key)
    raw = raw_string_value(cell, key)
    # Few cells hold anything suspect; only those are searched for the member itself.
    sound = ~_col(cell).rlike(_SURROGATE_ESCAPE) & F.is_valid_utf8(_col(cell))
    ok = ((leaf_type(parsed, key) == F.lit("STRING"))
          & (sound | (~has_unpaired_surrogate(raw) & F.is_valid_utf8(raw))))
    return F.when(ok, text)


def with_parsed(df: DataFrame, cells: list[str], suffix: str = "__v") -> DataFrame:
    """Parse each JSON cell once into a VARIANT column ``<cell><suffix>``."""
    return df.select("*", *[parse_object(c).alias(c + suffix) for c in cells])


# Members that hold nested objects; their text keeps the export's key order.
NESTED_KEYS = {"adwordsClickInfo"}


def nested_text(cell: str | Column, parsed: str | Column, key: str) -> Column:
    """JSON text of a nested member as written (key order kept), for valid cells only."""
    return F.when(_col(parsed).isNotNull(), F.get_json_object(_col(cell), _path(key)))


def leaf_columns(cell: str, keys: list[str], suffix: str = "__v",
                 numeric: set[str] | None = None, as_written: bool = False) -> list[Column]:
    """``<cell>_<key>`` leaf columns read from the parsed VARIANT of ``cell``; see ``exact_text`` for ``as_written``."""
    numeric = numeric or set()
    parsed = F.col(cell + suffix)
    out = []
    for key in keys:
        if key in numeric:
            value = leaf_number(parsed, key)
        elif key in NESTED_KEYS:
            value = nested_text(cell, parsed, key)
        else:
            value = exact_text(cell, parsed, key) if as_written else leaf_text(parsed, key)
        out.append(value.alias(f"{cell}_{key}"))
    return out


def flatten_declared(df: DataFrame, spec: dict[str, list[str]] | None = None,
                     keep: list[str] | None = None, numeric: dict[str, set[str]] | None = None,
                     as_written: bool = False) -> DataFrame:
    """Project declared leaves of the JSON cells as ``object_key`` text columns.

    ``keep`` lists the non-JSON columns carried through (default: all of them).
    Each cell is parsed once; Catalyst keeps the VARIANT in one projection and
    prunes every leaf that later steps do not use.
    """
    spec = spec or DECLARED_KEYS
    numeric = numeric or {}
    cells = list(spec)
    keep = keep if keep is not None else [c for c in df.columns if c not in DECLARED_KEYS]
    # Raw cells stay available for nested members read as written.
    parsed = with_parsed(df, cells)
    leaves = []
    for cell in cells:
        leaves.extend(leaf_columns(cell, spec[cell], numeric=numeric.get(cell), as_written=as_written))
    return parsed.select(*keep, *leaves)


def discover_keys(df: DataFrame, cells: list[str], nested: bool = False) -> dict[str, list[str]]:
    """Keys found in each JSON cell over all rows, in export order.

    One distributed aggregate returns one row per distinct key path (the size
    of the schema, not of the data).  Keys are ordered by their largest position
    in any object, so the fullest objects fix the order.  With ``nested`` the
    keys of nested objects are returned as ``parent_child`` paths after their
    parent.
    """
    rows = None
    for cell in cells:
        c = F.when(is_json_object(cell), F.col(cell))
        top = df.select(F.lit(cell).alias("cell"), F.posexplode(F.json_object_keys(c)).alias("pos", "key")).select(
            "cell", "key", F.lit(None).cast("string").alias("child"), "pos", F.lit(-1).alias("cpos"))
        parts = [top]
        if nested:
            members = F.from_json(c, "map<string,string>")
            exploded = df.select(F.lit(cell).alias("cell"), F.posexplode(members).alias("pos", "key", "value"))
            inner = exploded.where(is_json_object("value")).select(
                "cell", "key", "pos", F.posexplode(F.json_object_keys("value")).alias("cpos", "child"))
            parts.append(inner.select("cell", "key", "child", "pos", "cpos"))
        for part in parts:
            rows = part if rows is None else rows.unionByName(part)
    stats = (rows.groupBy("cell", "key", "child")
             .agg(F.max("pos").alias("pos"), F.max("cpos").alias("cpos"))
             .collect())
    result: dict[str, list[str]] = {}
    for cell in cells:
        mine = [r for r in stats if r["cell"] == cell]
        pos_of: dict[str, int] = {}
        for r in mine:
            if r["child"] is None:
                pos_of[r["key"]] = max(pos_of.get(r["key"], -1), r["pos"])
        ordered_parents = sorted(pos_of, key=lambda k: (pos_of[k], k))
        children: dict[str, list[tuple[int, str]]] = {}
        for r in mine:
            if r["child"] is not None:
                children.setdefault(r["key"], []).append((r["cpos"], r["child"]))
        names = []
        for key in ordered_parents:
            names.append(key)
            for _, child in sorted(children.get(key, [])):
                names.append(f"{key}_{child}")
        result[cell] = names
    return result
