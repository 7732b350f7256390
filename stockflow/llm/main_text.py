"""Main text of web pages, by a vote of each host's pages on where the article lives.

Every page scores its containers and names the one that holds its article by a
generalised path: the tags and classes from the root, with digits replaced, so that all
pages of one template give the same path.  Spark counts the votes per host.  Each page
is then read again with the best-voted path that it has, and with its own choice where
it has none of them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.storage import broadcast_if_small, persist, read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>",
                 re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is never markup.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A start tag of the key closes an open element of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Block elements that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "footer", "form", "h1",
                  "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre",
                  "section", "table", "ul"}
#: Where the search for an element to close stops.
SCOPES = {"p": {"td", "th", "table", "button"}, "li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"},
          "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
UNWANTED = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object"}
#: Words in class, id or role that mark an element as no part of an article.
UNWANTED_NAME = re.compile(
    r"(?<!has-)(?<!with-)(?<!no-)(?<![a-z])(?:ads?|advert\w*|adsense|promo\w*|sponsor\w*|banner|cookies?"
    r"|consent|gdpr|notices?|alert|popup|modal|overlay|sidebar|rail|menus?|nav|navbar|navigation"
    r"|breadcrumbs?|footer|comments?|commentlist|comment\w*|disqus|respond|replies|reply|share|sharing|social"
    r"|related|recommend\w*|newsletter|subscri\w*|signup|login|(?<!elementor-)widgets?|toolbar|pagination|pager"
    r"|copyright|disclaimer|skip-link|search)(?![a-z])", re.I)
#: Those of them that never name a wrapper around an article, however long their text is.
NEVER_ARTICLE = re.compile(r"(?<![a-z])(?:comment|disqus|respond|repl(?:y|ies)|cookie|consent|gdpr|notice|newsletter"
                           r"|subscri|disclaimer|copyright|related|recommend|ads?(?![a-z])|advert|sponsor)", re.I)
#: Of the words above, those that articles also use in names of their own, as in ``related-work``.
PLAIN_WORD = re.compile(r"comments?|notices?|alert|menus?|rail|repl(?:y|ies)|respond|share|sharing|social|related"
                        r"|recommend\w*|search", re.I)
#: Words of layout that may stand beside a plain word in the name of page furniture.
LAYOUT_WORD = re.compile(
    r"(?:the|and|us|this|on|by|of|to|in|site|page|main|top|bottom|left|right|inner|outer|mobile|desktop|sticky|open"
    r"|list|items?|box|area|form|field|input|section|wrap(?:per)?|container|content|body|block|group|row|col(?:umn)?"
    r"|panel|bar|buttons?|btn|icons?|links?|count|title|heading|header|text|posts?|articles?|stor(?:y|ies)|news"
    r"|reading|topics?|thread|user|reader|author|media|tools?|results?|toggle|facebook|twitter|wp|js|id|no)?", re.I)
#: Headers with such names belong to an article, not to the site.
ARTICLE_HEADER = re.compile(r"(?<![a-z])(?:entry|post|article|story|content)(?![a-z])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WHOLE = {"html", "body", "main", "article"}


def names_furniture(names: str) -> bool:
    """Whether one of the names says that an element is no part of an article.

    A plain word alone says so, or with words of layout (``share-buttons``), but not with
    others (``share-price``).
    """
    for name in names.split():
        for found in UNWANTED_NAME.finditer(name):
            rest = re.split(r"[^a-zA-Z]+", name[:found.start()] + "-" + name[found.end():])
            if not PLAIN_WORD.fullmatch(found[0]) or all(
                    LAYOUT_WORD.fullmatch(w) or UNWANTED_NAME.fullmatch(w) for w in rest):
                return True
    return False


@dataclass
class Page:
    """Blocks of text and the tree of generalised containers that they lie in.

    Nodes are numbered in order of appearance, so a parent comes before its children.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: [""])
    index: dict[tuple[int, str], int] = field(default_factory=dict)
    blocks: list[tuple[int, str, bool, int, bool, int]] = field(default_factory=list)
    #: Elements with an unwanted name: the one around it, its container (-1: none of its own),
    #: whether it may be a wrapper of the article, and whether it is one.  The first is the page.
    named: list[tuple[int, int, bool]] = field(default_factory=lambda: [(-1, 0, True)])
    wraps: list[bool] = field(default_factory=lambda: [True])

    def child(self, parent: int, name: str) -> int:
        key = parent, name
        if key not in self.index:
            self.index[key] = len(self.parents)
            self.parents.append(parent)
            self.names.append(name)
        return self.index[key]

    def name(self, around: int, node: int, may_wrap: bool) -> int:
        self.named.append((around, node, may_wrap))
        self.wraps.append(False)
        return len(self.named) - 1

    def wrap(self, name: int) -> None:
        """The named element and all around it are wrappers of the article."""
        while name > 0:
            self.wraps[name] = True
            name = self.named[name][0]

    def find_wrapper(self) -> None:
        """A named element with more text of its own than no name rules out holds the article."""
        shown, own = self.shown([True] + [False] * (len(self.parents) - 1), 0), [0] * len(self.named)
        for _, text, wanted, linked, _, name in self.blocks:
            if wanted:
                own[0 if shown[name] else name] += max(len(text) - linked, 0)
        most = max((n for n, (_, _, may_wrap) in enumerate(self.named) if may_wrap), key=lambda n: (own[n], -n))
        self.wrap(most)

    def shown(self, inside: list[bool], node: int) -> list[bool]:
        """Which named elements count as article if ``node`` holds it: wrappers, and those around it."""
        shown = [True]
        for (around, container, _), wraps in zip(self.named[1:], self.wraps[1:]):
            shown.append(shown[around] and (wraps or (
                node > 0 and container >= 0 and (container == node or not inside[container]))))
        return shown

    def path(self, node: int) -> str:
        parts = []
        while node > 0:
            parts.append(self.names[node])
            node = self.parents[node]
        return "/".join(reversed(parts))

    def find(self, path: str) -> int | None:
        node: int | None = 0
        for name in path.split("/"):
            node = self.index.get((node, name))
            if node is None:
                return None
        return node

    def sums(self) -> list[int]:
        """Characters of headings, and of other wanted text outside links, below each node."""
        chars = [0] * len(self.parents)
        shown = self.shown([True] * len(self.parents), 0)
        for node, text, wanted, linked, heading, name in self.blocks:
            if wanted and shown[name]:
                chars[node] += len(text) if heading else max(len(text) - linked, 0)
        for node in range(len(self.parents) - 1, 0, -1):
            chars[self.parents[node]] += chars[node]
        return chars

    def best(self) -> int:
        """The article or main element with most text, or the narrowest container that holds all of it."""
        chars = self.sums()
        for tag in ("article", "main"):
            named = [n for n, name in enumerate(self.names) if name.split(".")[0] == tag]
            if named and 2 * chars[(top := max(named, key=lambda n: (chars[n], -n)))] > chars[0]:
                return top
        children: dict[int, list[int]] = {}
        for node in range(1, len(self.parents)):
            children.setdefault(self.parents[node], []).append(node)
        node = 0
        while node in children:
            inner = max(children[node], key=lambda n: (chars[n], -n))
            if not chars[inner] or chars[inner] < chars[node]:
                break
            node = inner
        return node

    def text(self, node: int) -> str:
        inside = [False] * len(self.parents)
        for n in range(len(self.parents)):
            inside[n] = n == node or (n > 0 and inside[self.parents[n]])
        shown = self.shown(inside, node)
        return " ".join(text for n, text, wanted, _, _, name in self.blocks if wanted and inside[n] and shown[name])


def parse(source: str) -> Page:
    """Blocks of a page in order; malformed markup is closed as browsers close it."""
    page = Page()
    # (tag, node, wanted, in a header, in an article or main element, innermost named element)
    stack: list[tuple[str, int, bool, bool, bool, int]] = [("", 0, True, False, False, 0)]
    parts: list[str] = []
    linked, links, at = 0, 0, 0
    #: Elements of an article that only their id names, and those that may hold reader comments.
    by_id: dict[int, str] = {}
    last_part: set[int] = set()

    def head_section(title: str, name: int) -> None:
        """An element with the id of its own heading is a section of the article.

        Reader comments have such a heading too, but no other section follows them.
        """
        for other in [n for n in last_part if page.named[n][0] == name]:
            page.wraps[other] = True
            last_part.discard(other)
        if by_id.pop(name, None) == re.sub(r"\W+", "-", title.lower()).strip("-"):
            if NEVER_ARTICLE.match(title) and title.lower().startswith(("comment", "repl", "respon")):
                last_part.add(name)
            else:
                page.wraps[name] = True

    def flush() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                _, node, wanted, in_header, in_article, name = stack[-1]
                heading = next((s[0] for s in reversed(stack) if s[0] not in INLINE), "")
                if in_header and not (in_article and heading in HEADINGS):
                    wanted = False
                if in_article and wanted and heading in HEADINGS:
                    head_section(text, name)
                page.blocks.append((node, text, wanted, linked, heading in HEADINGS, name))
            parts.clear()
        linked = 0

    def close(tags: set[str], stops: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                flush()
                del stack[i:]
                return
            if stack[i][0] in stops:
                return

    while found := TAG.search(source, at):
        if found.start() > at:
            parts.append(source[at:found.start()])
            if links:
                linked += found.start() - at
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            if tag == "br":
                parts.append(" ")
                continue
            flush()
        if found[1]:
            if tag == "a":
                links = 0
            if tag in INLINE:  # an inline element ends inside its block
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == tag:
                        if stack[i][2::3] != stack[i - 1][2::3]:
                            flush()
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE:
                        break
            else:
                close({tag}, set())
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in VOID:
            continue
        if tag in ENDS_PARAGRAPH:
            close({"p"}, SCOPES["p"])
        if tag in CLOSES:
            close(CLOSES[tag], SCOPES[tag])
        links = links or tag == "a"
        _, node, wanted, in_header, in_article, name = stack[-1]
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(found[3])}
        names = " ".join(values.values())
        unwanted = bool(names) and tag not in HEADINGS and names_furniture(names)
        wanted = wanted and tag not in UNWANTED
        own = tag not in INLINE and tag not in CLOSES and tag not in HEADINGS
        if own:
            classes = ".".join(sorted(re.sub(r"\d+", "#", values.get("class", "").lower())
                                      .replace("/", "").split()))
            node = page.child(node, f"{tag}.{classes}" if classes else tag)
        if wanted and unwanted and tag not in WHOLE:
            if tag in INLINE:
                flush()
            name = page.name(name, node if own else -1, page.named[name][2] and not NEVER_ARTICLE.search(names))
            if in_article and tag in ("section", "div") and names == values.get("id"):
                by_id[name] = names.lower()
        elif wanted and tag == "main":
            page.wrap(name)
        elif wanted and tag == "article" and not unwanted and not in_article and not page.named[name][2]:
            name = page.name(name, node, True)
        stack.append((tag, node, wanted, in_header or tag == "header", in_article or tag in ("article", "main")
                      or (tag == "header" and bool(ARTICLE_HEADER.search(names))), name))
    if at < len(source):
        parts.append(source[at:])
    flush()
    page.find_wrapper()
    return page


def extract(source: str | None, paths: list[str] | None) -> str:
    """The text below the first of ``paths`` that has any, or below the page's own choice."""
    page = parse(source or "")
    for path in paths or ():
        node = page.find(path)
        if node is not None and (text := page.text(node)):
            return text
    return page.text(page.best())


def host_paths(pages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """The container paths that at least ``min_share`` of a host's pages vote for, best first: host, paths.

    Pages of rarer templates keep their own choice.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            choices = []
            for source in batch.column(1):
                page = parse(source.as_py() or "")
                node = page.best()
                choices.append(page.path(node) if page.text(node) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(choices, pa.string())],
                                             names=["host", "path"])

    votes = (pages.select("host", "html").mapInArrow(vote, "host string, path string")
             .where("host IS NOT NULL AND path <> ''")
             .groupBy("host", "path").agg(F.count("*").alias("votes")))
    every = F.sum("votes").over(Window.partitionBy("host"))
    return (votes.withColumn("every", every).where(F.col("votes") >= min_share * F.col("every"))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("votes"), "path")))
                                 .alias("p"))
            .select("host", F.col("p.path").alias("paths")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` of every row of ``pages`` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments
    are left out; headings in the article's own header stay.  Character references are
    decoded, white space becomes one blank and blocks are joined by one.  Pages without a
    host use their own choice; null or empty html gives an empty text.  The paths are sent
    to all executors while their table is small, else joined.
    """
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    paths = broadcast_if_small(persist(pages.sparkSession, host_paths(rows), "host-paths"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(source.as_py(), winners.as_py())
                     for source, winners in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (rows.join(paths, "host", "left").select("page_id", "url", "html", "paths")
            .mapInArrow(read, f"page_id {kind}, url string, text string"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages and its length in code points."""
    return (main_texts(read_table(spark, sf_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
