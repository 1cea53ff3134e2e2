"""Main text of web pages, selected by tag-path ratios.

A page is cut into text blocks, each under a path of block-level tags that tells sections apart. Paths that carry much text and
punctuation for the number of their blocks hold the article; menus, notices and lists of links do not.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Elements whose content is never part of an article.
SKIPPED = frozenset("script style noscript template head nav header footer aside button select textarea "
                    "iframe object svg canvas dialog menu".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
#: Elements whose content is no markup and no text of the page.
_RAW = frozenset("script style textarea title".split())
#: Elements that stand inside a section and share its path with others of their kind.
_PARTS = frozenset("html body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption pre blockquote "
                   "figure figcaption center".split())
#: Elements that may stand in a page's head; any other one ends it.
_IN_HEAD = frozenset("title meta link base style script noscript template".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SECTION = re.compile(r".*#[^/]*")
#: What a form, or a word that marks an aside, leaves of the score of all that is inside.
ASIDE_SCORE = 0.25
#: Elements that hold the article whatever their labels say.
_WHOLE = frozenset("html body main article".split())
#: Words in class, id or role that mark what surrounds an article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"nav\w*|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"widget|contentinfo|complementary)(?:$|[\s_-])", re.I)
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?][^>]*>", re.S)
#: The rest of a tag, where a quote opens a value only after ``=``, and the same without regard to quotes.
_REST = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+>")
_PLAIN_REST = re.compile(r"[^>]*+>")
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_STOPS = re.compile(r"[.,;:!?…。，！？]")


def blocks(page: str) -> list[tuple[str, str, int]]:
    """The text blocks of a page in order: tag path, text, and characters of it inside links.

    Sections are numbered in the path (``div#7``), and ``!`` follows those that look like an aside.
    """
    out: list[tuple[str, str, int]] = []
    stack: list[tuple[str, bool]] = []  # open block elements, and whether their content is skipped
    text: list[str] = []
    linked, link, at, sections = 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append(("/".join(name for name, _ in stack), joined, linked))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not (stack and stack[-1][1]):
            text.append(piece)
            linked += len(piece) * link

    rest_of_tag = _REST
    while found := _MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        tail = rest_of_tag.match(page, at)
        if not tail:  # a quote that is never closed
            rest_of_tag = _PLAIN_REST
            tail = rest_of_tag.match(page, at)
        if not tail:  # the page ends inside a tag
            at = len(page)
            break
        at = tail.end()
        if name in INLINE:
            link = not found[1] if name == "a" else link
            continue
        close()
        if found[1]:
            link = False
            depth = next((i for i in range(len(stack) - 1, -1, -1) if re.split("[#!]", stack[i][0])[0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if stack and name not in _IN_HEAD and stack[-1][0].startswith("head#"):
                stack.pop()
            if stack and (opened := re.split("[#!]", stack[-1][0])[0]) in ("p", name) and (opened == "p" or name in _ENDS_ITSELF):
                stack.pop()
            labels = () if name in _WHOLE else _LABEL.findall(tail[0])
            hidden = name in SKIPPED
            aside = name == "form" or any(_ASIDE.search(x.strip("\"'")) for x in labels)
            if name in _RAW:
                end = re.compile(f"</{name}", re.I).search(page, at)
                at = end.start() if end else len(page)
            if name not in _PARTS or aside:
                sections += 1
                name = f"{name}#{sections}{'!' * aside}"
            stack.append((name, hidden or bool(stack and stack[-1][1])))
    add(page[at:])
    close()
    return out


def article_text(page: str) -> str:
    """The article of one page: selected blocks in page order, joined by one space.

    Each path gets two ratios over its blocks: unlinked characters and punctuation marks per block.
    Both are smoothed, so that none is below both of its neighbours in page order, scaled to their
    largest value and fused by their mean; asides keep a part of it. The main section is the one that is best by
    this score and the square root of its length, and an aside only where nothing else holds prose. Half its score
    is the threshold for all others. A chosen section stays whole with the sections inside it,
    but for asides and lists of links, so that short paragraphs and captions remain, and so does a
    heading right before chosen text.
    """
    found = blocks(page)
    if not found:
        return ""
    paths = list(dict.fromkeys(path for path, _, _ in found))
    index = {path: i for i, path in enumerate(paths)}
    sums, links = np.zeros((len(paths), 3)), np.zeros(len(paths))
    for path, text, linked in found:
        sums[index[path]] += (max(0, len(text) - linked), len(_STOPS.findall(text)) * (2 * linked < len(text)), 1)
        links[index[path]] += linked
    ratios = sums[:, :2] / sums[:, 2:]
    padded = np.pad(ratios, ((1, 1), (0, 0)))
    smooth = np.maximum(ratios, np.minimum(padded[:-2], padded[2:]))
    fused = (smooth / np.maximum(smooth.max(axis=0), 1e-9)).mean(axis=1)
    score = fused * ASIDE_SCORE ** np.array([path.count("!") for path in paths])
    sections = [m[0] if (m := _SECTION.match(path)) else "" for path in paths]
    best, weight, length, stops = (dict.fromkeys(sections, 0.0) for _ in range(4))
    for section, one, (size, marks, _) in zip(sections, score.tolist(), sums.tolist()):
        best[section] = max(best[section], one)
        weight[section] += one * size
        length[section] += size
        stops[section] += marks
    if not any(weight.values()):
        return ""
    prose = [section for section in weight if "!" not in section and stops[section]] or weight
    main = max(prose, key=lambda section: weight[section] / max(1.0, length[section]) ** 0.5)
    strong = {section for section in best if 2 * best[section] >= best[main]}

    def stays(section: str) -> bool:
        asides = section.count("!")
        while section not in strong and "/" in section:
            section = section.rpartition("/")[0]
        return section in strong and section.count("!") == asides

    chosen = [stays(section) for section in sections]
    for i, path in enumerate(paths):
        if "li" in path.split("/") and 2 * links[i] > sums[i, 0] + links[i]:
            chosen[i] = False
    for i in range(len(paths) - 2, -1, -1):
        if paths[i].rpartition("/")[2] in _HEADINGS and paths[i].count("!") <= paths[i + 1].count("!"):
            chosen[i] |= chosen[i + 1]
    return " ".join(text for path, text, _ in found if chosen[index[path]])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; null, empty and article-free pages give an empty text.

    Repeated rows are extracted again, other columns are left out, and no text is cut.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    wanted = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                          F.coalesce("html", F.lit("")).alias("html"))
    return wanted.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages with its length in characters."""
    return main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
