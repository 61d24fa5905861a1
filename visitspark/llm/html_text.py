"""Main text of web pages by the distribution of text over lines.

A page is cut into lines at its block elements, and lines in menus, adverts, forms and the like are taken
out.  Every other line weighs its characters outside links, or in an article or main element twice all its
characters.  Over sliding windows of lines the weights are summed: the text surges where the sum leaves
zero and dives where it returns.  Every stretch between a surge and a dive in which a window reaches
``SURGE`` belongs to the main text, or the heaviest where none does; beside an article it must also weigh
half as much as the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
# What a window of a stretch of main text weighs at least: about a short sentence.
SURGE = 40
# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|math|iframe|object|select|textarea|button|title|canvas|audio|video"
# Elements that stand outside the main text, and words in a class or id that say the same.
ASIDE = frozenset("nav footer aside form menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|menu|nav\w*|"
    r"breadcrumbs?|sidebar|side|footer|header|masthead|comments?|respond|replies|share|sharing|social|related|"
    r"newsletter|subscribe|signup|login|search|toolbar|pagination|pager|widget|skip)(?:$|[\s_-])", re.I)
# Within an article only a whole class or id made up of such words stands for an aside.
_BOX = "ads? advert advertisement banner sponsor sponsored promo cookies? consent notices? popup modal menu nav navigation breadcrumbs? " \
       "sidebar footer header comments? respond replies share sharing social related newsletter subscribe signup login search toolbar " \
       "pagination pager widget"
_PART = "area articles? bar block box buttons? container content form icons? inner items? links? list posts? row section slot title top bottom " \
        "left right unit wrapper wrap"
ASIDE_BOX = re.compile(rf"(?:(?:{'|'.join(_PART.split())})[_-])*(?:{'|'.join(_BOX.split())})"
                       rf"(?:[_-](?:{'|'.join((_BOX + ' ' + _PART).split())}|\d+))*", re.I)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
MAIN = frozenset(("article", "main"))
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# The inside of a tag, matched without going back: a tag that is never closed costs no more than its length.
_REST = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b{_REST}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>{_REST})>|<[!?][^<>]*+>", re.I | re.S)
# Attributes one after another, so that a word within a value is never taken for a name.
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())


def _is_aside(name: str, attributes: str, in_main: int) -> bool:
    if name in ASIDE or name == "header" and not in_main:
        return True
    held = {key.lower(): "".join(value) for key, *value in reversed(ATTRIBUTE.findall(attributes))}
    named = [held[key] for key in ("class", "id") if key in held]
    if name in MAIN or name in ("html", "body"):
        return name in MAIN and any(map(ASIDE_NAMES.search, named))
    if "hidden" in held or held.get("role", "").lower() in ASIDE_ROLES:
        return True
    if in_main:  # the heading of a chapter on comments has such an id too
        return name not in HEADINGS and any(ASIDE_BOX.fullmatch(word) for value in named for word in value.split())
    return any(map(ASIDE_NAMES.search, named))


def _unclosed(name: str, depth: int, rest: str) -> bool:
    """Whether the rest of a page closes fewer elements of a name than it opens and ``depth`` more."""
    opened, closed = (len(re.findall(rf"<{slash}{name}\b", rest, re.I)) for slash in ("", "/"))
    return closed < opened + depth


def lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines in order, without those that stand aside: text, weight and whether in an article or main element."""
    found, held, links, at = [], [], [], 0
    aside, depth, in_main, in_link = "", 0, 0, False

    def plain(parts: list[str]) -> str:
        return " ".join(html.unescape("".join(parts)).split())

    def end() -> None:
        nonlocal in_link
        if not aside and (text := plain(held)):
            linked = 0 if in_main or not links else len("".join(plain(links).split()))
            # Space between links is no text either.
            weight = 2 * len(text) if in_main else len(text) if not linked else len("".join(text.split())) - linked
            found.append((text, weight, in_main > 0))
        held.clear()
        links.clear()
        in_link = False  # a link that is never closed ends with its block

    for tag in MARKUP.finditer(page):
        held.append(page[at:tag.start()])
        if in_link:
            links.append(held[-1])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag["close"] and "href" in tag["rest"].lower()
        if name == "br":
            held.append(" ")
        if name not in INLINE:
            end()
        if tag["close"]:
            if aside == name:
                depth -= 1
                if not depth:
                    end()
                    aside = ""
            if name in MAIN:
                in_main = max(0, in_main - 1)
            continue
        if aside and name in MAIN and not in_main and _unclosed(aside, depth, page[tag.start():]):
            aside, depth = "", 0
        if aside:
            depth += aside == name
        elif name not in VOID and not tag["rest"].endswith("/") and _is_aside(name, tag["rest"], in_main):
            end()
            aside, depth = name, 1
        in_main += name in MAIN
    held.append(page[at:])
    end()
    return found


def _stretches(weights: list[int], window: int) -> Iterator[tuple[int, int, range]]:
    """Runs of lines between a surge and a dive of the windowed sums: greatest sum, whole weight and lines."""
    sums = [sum(weights[i:i + window]) for i in range(max(1, len(weights) - window + 1))]
    for has_text, run in groupby(range(len(sums)), lambda i: sums[i] > 0):
        if has_text:
            first, *_, last = [*run] * 2
            held = range(first, min(last + window, len(weights)))
            yield max(sums[first:last + 1]), sum(weights[i] for i in held), held


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The main text of a page, one line per block."""
    found = lines(page or "")
    if not any(w for _, w, _ in found):  # a page of links only
        found = [(text, len(text), inside) for text, _, inside in found]
    # Windows end where an article does, so a line beside it is judged alone.
    stretches = [(top, weight, [at + i for i in held], inside)
                 for inside, part in groupby(range(len(found)), lambda i: found[i][2]) for part in [list(part)] for at in part[:1]
                 for top, weight, held in _stretches([found[i][1] for i in part], window)]
    least = min(surge, max((top for top, *_ in stretches), default=0))
    # Beside an article, only text that outweighs half of it is a story of its own.
    article = max((weight for _, weight, _, inside in stretches if inside), default=0) / 2
    kept = {i for top, weight, held, inside in stretches if inside or top >= least and weight >= article for i in held}
    return "\n".join(text for i, (text, *_) in enumerate(found) if i in kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", carried: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``carried`` columns with the ``text`` of each page and its ``n_chars`` (code points).

    White space within a block becomes one space and blocks are joined by a line feed.  A null page counts
    as empty, and a page without text gives the empty text.  Repeated rows are read one by one.  Other
    columns of ``pages`` are not read, so they may have any name.  An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column("_html")]
            yield pa.record_batch([*[batch.column(c) for c in carried], pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=[*carried, "text", "n_chars"])

    kinds = [f"`{c}` {k}" for c, k in pages.select(*carried).dtypes]
    return pages.select(*carried, F.col(html_col).alias("_html")).mapInArrow(
        run, ", ".join([*kinds, "text string", "n_chars long"]))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
