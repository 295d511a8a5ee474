"""Main text of web pages, by consensus of the pages of a host.

Each page scores its containers by the running text they hold. Pages of a host
vote on generalised paths (tags and classes, numbers left out), and the text is
taken from the article around the container on the winning path. A page that lacks it, or has no
host, uses its own best container."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, written

# Quotes only count right after "=". A "<" outside of them ends an unfinished tag, which is text then.
_ATTRIBUTES = r"((?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s<>]*+))*+)>"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<skipped>script|style|noscript|template|svg|iframe|textarea|title)\b{_ATTRIBUTES}.*?(?:</(?P=skipped)\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>{_ATTRIBUTES})"
    r"|<[!?][^<>]*+>", re.I | re.S)
_CLASSES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))", re.I)
_PARTS = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
DROPPED = frozenset("aside button dialog footer form head header menu nav select".split())
# Words in a class, id or role that mark what is not part of an article.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr header login menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
ARTICLE_NAMES = frozenset("article content entry main post story text".split())
# A name with one of these words, such as "has-sidebar", tells what goes with an element, not what it is.
STATES = frozenset("closed disabled enabled has no off on open with without".split())
#: Containers nested deeper than this count as part of the one around them.
DEEPEST = 60


class Page:
    """The containers of a page and its text, in page order.

    Unclosed tags are closed by the tag around them; a new block also closes an
    open paragraph. A "<" that begins no tag is text."""

    def __init__(self, source: str):
        self.texts: list[tuple[str, int]] = []  # text and its innermost container; -1 between blocks
        self.parents, self.paths, self.likely = [-1], [""], [False]
        self.links: dict[int, int] = defaultdict(int)
        self.depths, self.open = [0], Counter()
        stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, dropped
        end = 0
        for tag in _MARKUP.finditer(source):
            self._text(source[end:tag.start()], stack)
            end = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), bool(tag["closing"]), tag["attributes"][:-1], stack)
        self._text(source[end:], stack)

    def _text(self, text: str, stack: list) -> None:
        _, container, dropped = stack[-1]
        if text and not dropped:
            text = html.unescape(text)
            self.texts.append((text, container))
            if any(tag == "a" for tag, _, _ in stack[-4:]):
                self.links[container] += len(text)

    def _tag(self, name: str, closing: bool, attributes: str, stack: list) -> None:
        if name not in INLINE:
            self.texts.append((" ", -1))
        if closing:
            self._close(name, stack)
        elif name not in VOID:
            if name not in INLINE:
                self._close("p", stack, within=CONTAINERS)
            _, container, dropped = stack[-1]
            names = " ".join(filter(None, (m[1] or m[2] or m[3] for m in _CLASSES.finditer(attributes)))).lower()
            words = [set(_PARTS.findall(n)) for n in names.split()]
            parts = set().union(*words)
            dropped = dropped or name in DROPPED or name not in ("html", "body") and any(
                w & DROPPED_NAMES and not w & STATES for w in words)
            if name in CONTAINERS and not dropped and self.depths[container] < DEEPEST:
                self.depths.append(self.depths[container] + 1)
                self.parents.append(container)
                self.paths.append(f"{self.paths[container]}>{'.'.join([name, *sorted(parts)])}")
                self.likely.append(name in ("article", "main") or bool(parts & ARTICLE_NAMES))
                container = len(self.paths) - 1
            stack.append((name, container, dropped))
            self.open[name] += 1

    def _close(self, name: str, stack: list, within: frozenset = frozenset()) -> None:
        if not self.open[name]:
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == name:
                self.open.subtract(tag for tag, _, _ in stack[k:])
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    def scores(self) -> dict[str, int]:
        """Thousandths of the page's text credit per path: text counts in full
        for its container, half for the one around it, and so on; link text
        counts against it, and names that suggest an article count double."""
        own: dict[int, float] = defaultdict(float)
        for text, container in self.texts:
            if container >= 0:
                own[container] += len(text.strip())
        score: dict[str, float] = defaultdict(float)
        for container, size in own.items():
            credit, at = max(0.0, size - 2.0 * self.links[container]), container
            while at > 0 and credit >= 1:
                score[self.paths[at]] += credit * (2 if self.likely[at] else 1)
                credit, at = credit / 2, self.parents[at]
        total = sum(score.values())
        return {path: round(1000 * s / total) for path, s in score.items()} if total else {}

    def _article(self, container: int) -> int:
        """The outermost container around this one that suggests an article, or itself."""
        found, at = container, self.parents[container]
        while at > 0:
            if self.likely[at] and not re.search(r">body[^>]*$", self.paths[at]):
                found = at
            at = self.parents[at]
        return found

    def text(self, path: str | None) -> str:
        """The text of the articles around all containers on ``path``, or else the best of the page's own.

        A body of text often has a container of its own beside the title and the lead."""
        if path not in self.paths:
            own = self.scores()
            path = max(own, key=lambda p: (own[p], p)) if own else ""
        inside = [False] * len(self.paths)
        for k, at in enumerate(self.paths):
            if at == path:
                inside[self._article(k)] = True
        for k in range(1, len(self.paths)):
            inside[k] = inside[k] or inside[self.parents[k]]
        return " ".join("".join(t for t, k in self.texts if k < 0 or inside[k]).split())


@F.arrow_udf(T.MapType(T.StringType(), T.LongType()))
def _path_scores(pages: pa.Array) -> pa.Array:
    return pa.array([list(Page(p or "").scores().items()) for p in pages.to_pylist()],
                    pa.map_(pa.string(), pa.int64()))


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([Page(p or "").text(path) for p, path in zip(pages.to_pylist(), paths.to_pylist())], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Null or empty html gives empty text; repeated rows give repeated results."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    votes = named.where("host != ''").select("host", F.explode(_path_scores("html")).alias("path", "votes"))
    winners = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).groupBy("host").agg(
        F.max(F.struct("votes", "path"))["path"].alias("path"))
    return named.join(written(winners, "host-paths"), "host", "left").select(
        "page_id", "url", _main_text("html", "path").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_main_text(read_corpus(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
