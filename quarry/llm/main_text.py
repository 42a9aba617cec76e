"""The article of a web page, found where the pages of its host agree that it stands.

Pages of one host share templates. Every page scores its containers (``article``, ``div`` and
the like) by the prose in them and names its best one. Containers are told apart by their generalised path: the tags and classes
from the root down, without digits. The paths of a host are then counted in Spark, and
every page's text is taken from the containers on the path that most pages of its host
named. So a short article with a long comment section is still found where
its neighbours have theirs.
"""

from __future__ import annotations

import functools
import html
import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import NO_ID, id_or_lowest, stage

# Elements whose content is never part of an article.
LEFT_OUT = set("head nav footer aside form button select menu dialog figure object canvas".split())
# Elements whose content is no markup; they are left out as well.
RAW = "script|style|noscript|template|textarea|iframe|svg|title|xmp"
# Elements within a line; all others part blocks of text.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby rt rp s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end at the next one of these.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
# Blocks of text that are no containers of their own.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote ul ol dl tr tbody thead tfoot caption".split())
ARTICLES = {"main", "article"}
NEVER_LEFT_OUT = ARTICLES | {"html", "body"}
# Words in a class, id or role that mark something other than the article.
LABELS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notices alert menu menus nav navbar navigation breadcrumb breadcrumbs sidebar
    aside footer masthead comment comments disqus respond replies reply share sharing social newsletter subscribe
    subscription popup modal overlay related recommended widget widgets login signup search pagination pager toolbar
    complementary contentinfo""".split())
LINK_SHARE, LINKS = 0.8, 3  # an element is a menu with this share of its text in this many links
OTHER_TEXT = 3  # one character of anything else outweighs this many of prose when containers are scored

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*)((?:[^"'<>]|"[^"<]*"|'[^'<]*')*+>|[^<>]*>)|<[!?/][^<>]*>""", re.S | re.I)
LABEL = re.compile(r"""\s(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile("[a-z]+")


class Page:
    """The elements of a page and the text in each, in page order.

    Element 0 stands for the whole page. An element has its parent, the path of its nearest container,
    whether it is one itself and whether it is left out; a piece of text has its element
    and whether it begins a block.
    """

    def __init__(self, source: str):
        self.parent, self.path, self.container, self.left_out = [0], [0], [True], [False]
        self.in_article, self.links, self.kept_whole = [False], [0], [True]
        self.prose, self.linked = [0], [0]  # characters
        self.pieces: list[tuple[int, str, bool]] = []
        tags, elements = [""], [0]
        end, new_block, in_link = 0, True, False
        for token in TOKEN.finditer(source):
            if token.start() > end:
                self._text(elements[-1], source[end:token.start()], new_block, in_link)
                new_block = False
            end = token.end()
            tag = (token[3] or "").lower()
            if tag == "a":
                in_link = not token[2]
                self.links[elements[-1]] += in_link
            if not tag or tag in INLINE:
                continue
            new_block = True
            if token[2]:
                if tag in tags:
                    in_link = False
                    while tags.pop() != tag:
                        elements.pop()
                    elements.pop()
                continue
            while tags[-1] == "p" or tags[-1] in CLOSED_BY.get(tag, ()):
                tags.pop()
                elements.pop()
            if tag not in VOID:
                tags.append(tag)
                elements.append(self._element(elements[-1], tag, token[4][:-1]))
        if end < len(source):
            self._text(elements[-1], source[end:], new_block, in_link)
        self._leave_out_menus()

    def _text(self, element: int, text: str, new_block: bool, in_link: bool):
        text = html.unescape(text)
        self.pieces.append((element, text, new_block))
        (self.linked if in_link else self.prose)[element] += len(text.strip())

    def _element(self, parent: int, tag: str, attributes: str) -> int:
        if tag == "p" and not attributes:
            return parent
        classes, marked = set(), tag in LEFT_OUT or tag == "header" and not self.in_article[parent]
        for kind, *values in LABEL.findall(attributes):
            for value in "".join(values).lower().split():
                words = WORD.findall(value)
                if kind.lower() == "class":
                    classes.add("-".join(words))
                # "has-sidebar" says that something else is one.
                if words and words[0] not in ("has", "with", "no", "without"):
                    marked |= not LABELS.isdisjoint(words)
        container = tag not in PARAGRAPHS
        self.parent.append(parent)
        self.path.append(_path(self.path[parent], ".".join([tag, *sorted(classes)])) if container else self.path[parent])
        self.container.append(container)
        self.kept_whole.append(tag in NEVER_LEFT_OUT)
        self.left_out.append(self.left_out[parent] or marked and tag not in NEVER_LEFT_OUT)
        self.in_article.append(self.in_article[parent] or tag in ARTICLES)
        for numbers in (self.links, self.prose, self.linked):
            numbers.append(0)
        return len(self.parent) - 1

    def _up(self, numbers: list[int]) -> list[int]:
        """Totals of every element with all within it."""
        total = list(numbers)
        for element in range(len(total) - 1, 0, -1):
            total[self.parent[element]] += total[element]
        return total

    def _leave_out_menus(self):
        links, prose, linked = self._up(self.links), self._up(self.prose), self._up(self.linked)
        for e in range(1, len(links)):
            menu = links[e] >= LINKS and linked[e] >= LINK_SHARE * (linked[e] + prose[e]) and not self.kept_whole[e]
            self.left_out[e] |= menu or self.left_out[self.parent[e]]

    def containers(self) -> dict[int, int]:
        """Path and score of all containers with prose, outer ones first."""
        good = self._up([0 if out else n for n, out in zip(self.prose, self.left_out)])
        every = self._up([a + b for a, b in zip(self.prose, self.linked)])
        scores: dict[int, int] = {}
        for e, path in enumerate(self.path):
            if self.container[e] and good[e] and not self.left_out[e]:
                scores[path] = scores.get(path, 0) + good[e] - OTHER_TEXT * (every[e] - good[e])
        return scores

    def text(self, path: int) -> str:
        """What stands in the containers with this path, each run of white space and each break as one blank."""
        inside = []
        for e, parent in enumerate(self.parent):
            inside.append(self.container[e] and self.path[e] == path or e > 0 and inside[parent])
        return " ".join("".join(" " * block + text for e, text, block in self.pieces
                                if inside[e] and not self.left_out[e]).split())


@functools.lru_cache(100_000)
def _path(outer: int, label: str) -> int:
    return int.from_bytes(blake2b(f"{outer}/{label}".encode(), digest_size=8).digest(), "little", signed=True)


def main_texts(pages: DataFrame) -> DataFrame:
    """Every row's ``page_id`` and ``url`` with the ``text`` of its article.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Character
    references are decoded; menus, page headers and footers, sidebars, notices, adverts, forms and reader
    comments are left out. Null or empty pages and pages without prose
    have an empty text. Pages without ``url`` vote as one host. Repeated rows and ids each return a row.
    """
    key = F.xxhash64("url", "html").alias("key")
    rows = pages.select(id_or_lowest("page_id").alias("owner"), key, "url", F.coalesce("html", F.lit("")).alias("html"))
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#]*@)?([^/?#:]*)", 1), F.lit("")))

    def score(frames):
        for frame in frames:
            found = [Page(source).containers() for source in frame["html"]]
            yield frame[["owner", "key", "host"]].assign(
                paths=[list(f) for f in found], scores=[list(f.values()) for f in found],
                best=[max(f, key=f.get) if f else 0 for f in found])

    scored = stage(rows.select("owner", "key", host.alias("host"), "html").mapInPandas(
        score, "owner long, key long, host string, paths array<long>, scores array<long>, best long"))
    votes = scored.where(F.size("paths") > 0).groupBy("host", F.col("best").alias("path")).agg(F.count("*").alias("votes"))
    own = scored.select("owner", "key", "host", F.explode(F.arrays_zip("paths", "scores")).alias("own")).select(
        "owner", "key", "host", F.col("own.paths").alias("path"), F.col("own.scores").alias("score"))
    chosen = own.join(votes, ["host", "path"]).groupBy("owner", "key").agg(
        F.max(F.struct("votes", "score", "path"))["path"].alias("path"))

    def extract(frames):
        for frame in frames:
            yield frame[["owner", "url"]].assign(text=[
                "" if pd.isna(path) else Page(source).text(int(path)) for source, path in zip(frame["html"], frame["path"])])

    return (rows.join(chosen, ["owner", "key"], "left").select("owner", "url", "html", F.col("path").cast("string"))
            .mapInPandas(extract, "owner long, url string, text string")
            .select(F.nullif("owner", F.lit(NO_ID)).alias("page_id"), "url", "text"))
