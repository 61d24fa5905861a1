"""The 37 pairwise text crosses of device, geography, source and channel.

A cross is ``left + '_' + right`` and is null when either side is null
(``concat``, not ``concat_ws``, which would skip nulls).  Operands are leaf
column names of the flattened session table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEO_FIELDS = ["city", "continent", "country", "metro", "networkDomain", "region", "subContinent"]
GEO_PARTNERS = ["device_browser", "device_deviceCategory", "device_operatingSystem",
                "trafficSource_source"]


def cross(left: Column, right: Column) -> Column:
    return F.concat(left, F.lit("_"), right)


def cross_definitions() -> list[tuple[str, object, object]]:
    """(name, left, right) for all 37 crosses; an operand is a column name or a cross name."""
    defs: list[tuple[str, object, object]] = [
        ("source_country", "trafficSource_source", "geoNetwork_country"),
        ("campaign_medium", "trafficSource_campaign", "trafficSource_medium"),
        ("browser_category", "device_browser", "device_deviceCategory"),
        ("browser_os", "device_browser", "device_operatingSystem"),
        ("device_deviceCategory_channelGrouping", "device_deviceCategory", "channelGrouping"),
        ("channelGrouping_browser", "device_browser", "channelGrouping"),
        ("channelGrouping_OS", "device_operatingSystem", "channelGrouping"),
    ]
    for geo in GEO_FIELDS:
        for partner in GEO_PARTNERS:
            defs.append((f"geoNetwork_{geo}_{partner}", f"geoNetwork_{geo}", partner))
    defs.append(("content_source", "trafficSource_adContent", ("source_country",)))
    defs.append(("medium_source", "trafficSource_medium", ("source_country",)))
    return defs


def cross_columns(overrides: dict[str, Column] | None = None) -> list[Column]:
    """All 37 cross columns over the flattened leaf columns.

    ``overrides`` replaces an operand column (for instance a bucketed source)
    by another expression.
    """
    overrides = overrides or {}
    built: dict[str, Column] = {}

    def operand(o):
        if isinstance(o, tuple):
            return built[o[0]]
        return overrides.get(o, F.col(o))

    out = []
    for name, left, right in cross_definitions():
        expr = cross(operand(left), operand(right))
        built[name] = expr
        out.append(expr.alias(name))
    return out


CROSS_NAMES = [d[0] for d in cross_definitions()]
