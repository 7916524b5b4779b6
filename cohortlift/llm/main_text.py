"""Main text of web pages by tag-path ratios.

Every piece of text has a path of block elements from the root to it.  Navigation repeats a
path with little text each time; an article's paths carry long, punctuated text.  Lengths and
punctuation are summed per path and smoothed along the page; what the surrounding elements
hold is fused with the paths' own ratios, and the paths above a threshold make up the main text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Comments, declarations and tags; a quoted attribute may hold ">".
_MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/>]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes", "template"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text: they neither end a block nor count in its path.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
# Elements that never hold main text.
APART = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "head", "object", "canvas", "audio", "video"}
# Parts of class, id and role names that mark such elements.
APART_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|disqus|replies|cookies?|consent|notices?|gdpr|footer|menu|nav|navbar|navigation"
    r"|masthead|newsletter|popup|modal|promo|related|recommended|share|sharing|social|sidebar|sponsor(?:ed)?|subscribe|toolbar|widget|complementary|contentinfo)(?:$|[-_\s])",
    re.I,
)
# Elements that hold the page or its article: their names tell of parts, as in "has-sidebar".
HOLDERS = {"html", "body", "main", "article"}
# A start tag of the first kind ends an open element of the second, if nothing from the third is in between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "option": ({"option"}, {"select"})}
PUNCTUATION = re.compile(r"[,.;:!?…。、，！？；]")

# How surely an element stands apart.  A form or a name may also belong to a frame around the whole page.
PERHAPS, SURELY = 1, 2

Path = tuple[str, ...]


def text_blocks(page: str) -> Iterator[tuple[Path, str, bool]]:
    """Blocks of text with their paths, in page order, without what stands apart by its element
    or name, and whether links hold at least half of the block.  White space inside a block is one
    space; character references are decoded."""
    stack: list[tuple[str, str, int]] = []  # element, its name in the path, how surely it stands apart
    article_seen = False
    parts: list[str] = []
    linked, in_link = 0, False  # characters of the parts that are in links
    at = 0

    def block() -> Iterator[tuple[Path, str, bool]]:
        nonlocal linked
        if parts and not (stack and stack[-1][2]):
            if text := " ".join(html.unescape("".join(parts)).split()):
                yield tuple(name for _, name, _ in stack), text, 2 * linked >= len(text)
        parts.clear()
        linked = 0

    while at < len(page):
        found = _MARKUP.search(page, at)
        parts.append(page[at : found.start()] if found else page[at:])
        if in_link:
            linked += len(parts[-1].strip())
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found[1]
        if tag == "br":
            parts.append(" ")
            continue
        apart = _stands_apart(tag, "" if found[1] else found[3] or "")
        # Inline elements are on the stack only if they stand apart or lie in what does.
        if tag in EMPTY or (tag in INLINE and not apart and not (stack and stack[-1][2])):
            continue
        if tag in RAW:
            if not found[1]:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
                at = end.start() if end else len(page)
            continue
        yield from block()
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag not in INLINE:
            _close_implied(stack, tag)
        # What holds the main element or the page's first article is a frame, as "content-sidebar-wrap" is.
        if (tag == "main" or tag == "article" and not article_seen) and stack and stack[-1][2] == PERHAPS:
            stack = [(element, name, 0) for element, name, _ in stack]
        article_seen = article_seen or tag in ("main", "article")
        # A header belongs to the page unless it heads an article.
        if tag == "header" and not any(x[0] in ("article", "main") for x in stack):
            apart = SURELY
        stack.append((tag, tag + _class_of(found[3]), max(apart, stack[-1][2] if stack else 0)))
    yield from block()


def _stands_apart(tag: str, attributes: str) -> int:
    if tag in APART and tag != "form" or _HIDDEN.search(attributes):
        return SURELY
    named = tag not in HOLDERS and any(APART_NAMES.search("".join(x)) for x in _NAMES.findall(attributes))
    return PERHAPS if named or tag == "form" else 0


def _class_of(attributes: str) -> str:
    names = _NAMES.findall(attributes) if "=" in attributes else ()
    return "".join("." + "".join(x) for x in names)


def _close_implied(stack: list[tuple[str, str, int]], tag: str) -> None:
    """End the paragraph, list item or cell that a new element ends without saying so."""
    last = next((depth for depth in range(len(stack) - 1, -1, -1) if stack[depth][0] not in INLINE), None)
    if last is not None and stack[last][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
        del stack[last:]
    ended, within = ENDS.get(tag, ((), ()))
    for depth in range(len(stack) - 1, -1, -1):
        if stack[depth][0] in within:
            return
        if stack[depth][0] in ended:
            del stack[depth:]
            return


def main_text(page: str | None, core: float = 0.6, threshold: float = 0.5) -> str:
    """The page's main text; empty for a null or empty page and for one without text.

    A piece weighs its characters plus ten for each punctuation mark, smoothed with the pieces
    beside it.  The innermost element path that holds ``core`` of all weight is the page's core.
    All text of the article around it is main text, short headings and captions too.  Elsewhere a
    path is kept when its ratio, the mean weight of its pieces, reaches ``threshold`` times that
    of the core.
    """
    blocks = list(text_blocks(page or ""))
    if not blocks:
        return ""
    weights = [len(text) + 10 * len(PUNCTUATION.findall(text)) for _, text, _ in blocks]
    paths: dict[Path, list[float]] = defaultdict(list)
    for i, (path, _, _) in enumerate(blocks):
        beside = [weights[j] for j in (i - 1, i + 1) if 0 <= j < len(blocks) and blocks[j][0][:-1] == path[:-1]]
        paths[path].append((2 * weights[i] + sum(beside)) / (2 + len(beside)))
    below: dict[Path, list[float]] = defaultdict(list)
    for path, smoothed in paths.items():
        for depth in range(max(1, len(path))):
            below[path[:depth]].extend(smoothed)
    ratio = lambda found: sum(found) / len(found)
    centre = max((p for p, found in below.items() if sum(found) >= core * sum(below[()])), key=len)
    least = threshold * ratio(below[centre])
    article = _article_around(centre, blocks)
    kept = {path for path, found in paths.items() if path[: len(article)] == article or ratio(found) >= least}
    return " ".join(text for path, text, _ in blocks if path in kept)


def _article_around(centre: Path, blocks: list[tuple[Path, str, bool]]) -> Path:
    """The outermost article element around ``centre``, or else ``centre``, widened as long as links
    do not make up half of what is added; never beyond the main element, or an article outside one."""
    elements = [name.partition(".")[0] for name in centre]
    size = elements.index("article") + 1 if "article" in elements else len(centre)
    least = elements.index("main") + 1 if "main" in elements else size if "article" in elements else 0
    while size > least:
        added = [(len(text), linked) for path, text, linked in blocks if path[: size - 1] == centre[: size - 1] and path[:size] != centre[:size]]
        if added and 2 * sum(n for n, linked in added if linked) >= sum(n for n, _ in added):
            break
        size -= 1
    return centre[:size]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to ``pages``, from ``html``."""

    @F.pandas_udf("string")
    def extract(html_pages: pd.Series) -> pd.Series:
        return html_pages.map(main_text, na_action=None)

    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    return pages.withColumn("__text", extract("html")).select(*kept, F.col("__text").alias("text"), F.length("__text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Page id, url and main text of every row of ``<sf_dir>/pages.parquet``."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
