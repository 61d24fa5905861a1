"""Ordered text rules that map raw category text to a few classes.

Input is lower-cased (not trimmed) and null becomes the text ``nan``; the
first matching rule wins and anything unmatched becomes ``others``.  Rules are
plain lists; ``rule_chain`` turns a rule list into one CASE expression, which
stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP = object()  # marker: the rule's result is the lower-cased input itself

# Browser names kept as their own family when matched exactly.
BROWSER_EXACT = ["chrome", "safari", "firefox", "internet explorer", "edge", "opera",
                 "coc coc", "maxthon", "iron"]
# Substrings that make a browser a mobile browser.
BROWSER_MOBILE = ["android", "samsung", "mini", "iphone", "in-app", "playstation", "mozilla",
                  "chrome", "blackberry", "nokia", "browser", "amazon", "lunascape", "netscape",
                  "konqueror", "puffin"]

# Ad content rules in order: (substrings, result).
AD_CONTENT_RULES = [
    (["google"], "google"),
    (["placement", "placememnt"], "placement"),
    (["(not set)", "nan"], KEEP),
    (["ad"], "ad"),
]

# Traffic source substrings that name their own class, in rule order; the
# missing-value rule sits after google and youtube.
SOURCE_LEADING = ["google", "youtube"]
SOURCE_TRAILING = ["yahoo", "facebook", "reddit", "bing", "quora", "outlook", "linkedin",
                   "pinterest", "ask", "siliconvalley", "lunametrics", "amazon", "mysearch",
                   "qiita", "messenger", "twitter", "t.co", "vk.com", "search", "edu", "mail",
                   "ad", "golang", "direct", "dealspotr", "sashihara", "phandroid", "baidu",
                   "mdn", "duckduckgo", "seroundtable", "metrics", "sogou", "businessinsider",
                   "github", "gophergala", "yandex", "msn", "dfa", "feedly", "arstechnica",
                   "squishable", "flipboard", "t-online.de", "sm.cn", "wow", "partners"]
SOURCE_RULES = ([([s], s) for s in SOURCE_LEADING]
                + [(["(not set)", "nan"], KEEP)]
                + [([s], s) for s in SOURCE_TRAILING])


def normalised(text: str | Column) -> Column:
    """Lower-cased text with null as ``nan``."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(c), F.lit("nan"))


def _contains_any(value: Column, needles: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [value.contains(n) for n in needles])


def rule_chain(value: Column, rules: list[tuple[list[str], object]], default: str = "others") -> Column:
    """CASE expression for ordered substring rules over an already normalised value."""
    expr = None
    for needles, result in rules:
        out = value if result is KEEP else F.lit(result)
        cond = _contains_any(value, needles)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr.otherwise(F.lit(default))


def bucket_browser(browser: str | Column) -> Column:
    b = normalised(browser)
    return (F.when(b.isin(BROWSER_EXACT), b)
            .when(_contains_any(b, BROWSER_MOBILE), F.lit("mobile browser"))
            .when(b.contains("(not set)"), b)
            .otherwise(F.lit("others")))


def bucket_ad_content(ad_content: str | Column) -> Column:
    return rule_chain(normalised(ad_content), AD_CONTENT_RULES)


def bucket_source(source: str | Column) -> Column:
    return rule_chain(normalised(source), SOURCE_RULES)
