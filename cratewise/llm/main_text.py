"""Main text of web pages by paths that the pages of a host agree on.

Pages of one host share a few templates. Each page scores its containers and votes for the one that
holds most of its running text, named by its generalised path: tags and class names from the body
down, without digits. The votes are counted per host in Spark, and every page is then read again with
the best paths of its host. Of these it takes the one with the largest product of votes and share of
the page's running text. A page on which none holds a fair share uses its own best container.

Menus, headers and footers of the page, sidebars, notices, adverts, forms, reader comments, scripts,
styles and markup never belong to the text. A class name or id marks such a part only if all of its
words do: ``cookie-notice`` does, ``notice-period`` does not. Character references are decoded, white
space within a block becomes one space, and blocks follow each other on lines of their own.

Tags are read as browsers read them, stray quotes included, and in time that grows with the length of
the page. A null or empty page has an empty text. A page without containers is read as a whole. Pages
without a host form one group; repeated pages stay separate rows, and other columns are not read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.llm.storage import materialise

VALUE = r"""\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
# a comment, another declaration, or a tag with its attributes; all may lack their end at the end of the page
MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
                    rf"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|={VALUE}|=)*+)(?:>|\Z)", re.S)
# elements whose content is not markup
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "xmp", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"article", "body", "center", "content", "div", "main", "section", "td"}
BOILERPLATE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "object", "select"}
TEXT_BLOCKS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
# words in class names and ids that mark boilerplate
NOISE = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
         "comment", "comments", "consent", "cookie", "cookies", "discussion", "disqus", "footer", "gdpr", "login",
         "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination",
         "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "share", "sharing", "sidebar",
         "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# words that say nothing of their own beside them
LAYOUT = {"", "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "fixed",
          "form", "global", "group", "header", "inner", "item", "items", "left", "links", "list", "main", "media", "outer",
          "page", "panel", "posts", "primary", "reader", "right", "secondary", "section", "site", "slot", "sticky",
          "stories", "text", "thread", "top", "unit", "user", "wrap", "wrapper"}
# an opening tag of the first kind ends an open element of the second kind
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "a": {"a"}}
DEPTH = 200  # deeper elements count as siblings
LEAST_SHARE = 0.25  # of a page's running text that a path of its host must hold
PATHS = 5  # templates of a host
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def marks_boilerplate(names: str) -> bool:
    """Whether one of the class names or ids consists of words for boilerplate."""
    for name in names.split():
        words = {w.strip("0123456789").lower() for w in re.split(r"[_-]+", CAMEL.sub("-", name))}
        if words & NOISE and words <= NOISE | LAYOUT:
            return True
    return False


class Element:
    """An open element: its name, its generalised path, its container and whether it is left out."""

    __slots__ = ("name", "path", "container", "skip", "link")

    def __init__(self, name: str, parent: "Element | None", attributes: str):
        found: dict[str, str] = {}
        for m in ATTRIBUTE.finditer(attributes):
            found.setdefault(m[1].lower(), html.unescape(m[2] or m[3] or m[4] or ""))
        # the id of a heading or paragraph is a place to link to
        names = found.get("class", "") + " " + (found.get("id", "") if name not in TEXT_BLOCKS else "")
        on_top = parent is None or parent.name in ("", "html", "body") or re.search(r"\bsite\b", names) is not None
        self.name = name
        self.skip = (parent is not None and parent.skip or name in BOILERPLATE or name == "header" and on_top
                     or found.get("role", "").lower() in ROLES or "hidden" in found
                     or name not in ("body", "html", "article", "main") and marks_boilerplate(names))
        self.link = name == "a" or parent is not None and parent.link
        self.path, self.container = (parent.path, parent.container) if parent else ("", -1)
        if name in CONTAINERS:
            kind = re.sub(r"[-_]*\d+", "", found.get("class") or found.get("id") or "").split()
            self.path += f">{name}" + "".join(f".{c}" for c in kind)


class Page:
    """The text blocks of a page and the containers around each."""

    def __init__(self, source: str):
        self.containers: list[tuple[int, str]] = []  # parent and path
        self.blocks: list[tuple[int, str, int]] = []  # innermost container, text, characters in links
        root = Element("", None, "")
        self.containers.append((-1, ""))
        root.container = 0
        stack, text, links = [root], [], 0
        last = 0

        def finish() -> None:
            nonlocal text, links
            joined = " ".join("".join(text).split())
            if joined:
                self.blocks.append((stack[-1].container, joined, links))
            text, links = [], 0

        def add(part: str) -> None:
            nonlocal links
            if part and not stack[-1].skip:
                part = html.unescape(part)
                text.append(part)
                links += len(part) * stack[-1].link

        end = len(source)
        while last < end:
            tag = MARKUP.search(source, last)
            if tag is None:
                add(source[last:])
                break
            add(source[last:tag.start()])
            last = tag.end()
            if tag[2] is None:
                continue
            name = tag[2].lower()
            if name in RAW:
                if not tag[1] and not tag[3].endswith("/"):
                    close = re.compile(f"</{name}(?=[\\s/>])[^>]*>?", re.I).search(source, last)
                    last = close.end() if close else end
                continue
            if name == "br":
                add(" ")
            if name not in INLINE:
                finish()
            if name in VOID:
                continue
            if tag[1]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].name == name:
                        del stack[i:]
                        break
                    if name in INLINE and stack[i].name not in INLINE and stack[i].name != "p":
                        break
                continue
            if name not in INLINE or name == "a":
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].name in CLOSES.get(name, ()) or stack[i].name == "p" and name != "a":
                        del stack[i:]
                        break
                    if stack[i].name in CONTAINERS or stack[i].name in ("ul", "ol", "dl", "table"):
                        break
            element = Element(name, stack[-1], tag[3])
            if name in CONTAINERS:
                if len(stack) >= DEPTH:
                    element.path = stack[-1].path
                self.containers.append((stack[-1].container, element.path))
                element.container = len(self.containers) - 1
            if len(stack) >= DEPTH:
                stack.pop()
            stack.append(element)
        finish()

    def scores(self) -> list[float]:
        """For each container the share of the page's running text inside it."""
        sums = [0.0] * len(self.containers)
        for container, text, links in self.blocks:
            sums[container] += max(0, len(text) - 2 * links)
        for i in range(len(sums) - 1, 0, -1):  # parents come before their children
            sums[self.containers[i][0]] += sums[i]
        return [s / sums[0] if sums[0] else 0.0 for s in sums]

    def best(self) -> int:
        """The innermost container with most of the running text."""
        scores = self.scores()
        return max((i for i, s in enumerate(scores) if s > 0.6), default=0)

    def text(self, votes: dict[str, float]) -> str:
        """The blocks inside the best path of those voted for, or else inside the page's best container."""
        scores = self.scores()
        shares: dict[str, float] = {}
        for (_, path), score in zip(self.containers, scores):
            if path in votes:
                shares[path] = shares.get(path, 0.0) + score
        fair = {p: (votes[p] * s, votes[p], p) for p, s in shares.items() if s >= LEAST_SHARE or not scores[0]}
        path = max(fair, key=fair.get, default=None)
        chosen = {i for i, (_, p) in enumerate(self.containers) if p == path}
        for roots in (chosen, {self.best()}, {0}):
            inside = set(roots)
            for i, (parent, _) in enumerate(self.containers):
                if parent in inside:
                    inside.add(i)
            if found := [text for container, text, _ in self.blocks if container in inside]:
                return "\n".join(found)
        return ""


def _vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes = []
        for host, source in zip(batch["host"], batch["html"]):
            page = Page(source)
            best = page.best()
            votes.append((host, page.containers[best][1], page.scores()[best]))
        yield pd.DataFrame(votes, columns=["host", "path", "vote"])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [Page(source).text({v["path"]: v["votes"] for v in votes}) if source else ""
                 for source, votes in zip(batch["html"], batch["paths"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html",
                      broadcast_hosts: int = 100_000) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page, null or empty ones included.

    The best paths of up to ``broadcast_hosts`` hosts go to every task; those of more hosts are
    joined by host.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"), host.alias("host"))
    votes = (rows.filter(F.length("html") > 0).select("host", "html")
             .mapInPandas(_vote, "host string, path string, vote double")
             .groupBy("host", "path").agg(F.sum("vote").alias("votes"))
             .withColumn("place", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path")))
             .filter(F.col("place") <= PATHS)
             .groupBy("host").agg(F.collect_list(F.struct("path", "votes")).alias("paths")))
    # kept, so that the size is known before the join
    votes = materialise(votes, "paths")
    if votes.count() <= broadcast_hosts:
        votes = F.broadcast(votes)
    kind = pages.schema[page_id].dataType.simpleString()
    return (rows.join(votes, "host", "left")
            .select("page_id", "url", "html", F.coalesce("paths", F.array().cast("array<struct<path:string,votes:double>>")).alias("paths"))
            .mapInPandas(_extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))
