"""Main text of web pages: what pages of a host have in common is template, what varies is content."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage

MAX_DEPTH = 100  # elements nested deeper become children of the last level; their text stays

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
HIDDEN = set("head title script style noscript template nav footer aside form button select textarea iframe object svg "
             "canvas audio video menu dialog".split())
#: Words in class, id and role that mark parts beside the article.
BESIDE = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav "
             "navbar navigation breadcrumb breadcrumbs footer comment comments disqus respond cookie cookies consent gdpr "
             "notice notices newsletter subscribe subscription signup login share sharing social related recommended popup "
             "modal overlay widget masthead complementary contentinfo search pagination pager".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SPACE = re.compile(r"\s+")


class Node:
    """A block element: its kind (tag and class), and its texts and blocks in page order."""

    __slots__ = ("tag", "kind", "hidden", "items")

    def __init__(self, tag: str, kind: str = "", hidden: bool = False):
        self.tag, self.kind, self.hidden, self.items = tag, kind, hidden, []


class _Blocks(HTMLParser):
    """Builds the tree of block elements; inline elements only add to the text around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", "html")
        self.open, self.text = [self.root], []

    def flush(self) -> None:
        if text := SPACE.sub(" ", "".join(self.text)).strip():
            self.open[-1].items.append(text)
        self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            marked = self._names(attrs) if attrs and tag != "a" else ()
            if tag == "br":
                self.text.append(" ")
            if not BESIDE.intersection(marked):
                return
        if tag in VOID or tag in ("html", "body"):
            return
        self.flush()
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], {"ul", "ol", "dl", "table", "tbody", "thead"})
        elif tag != "p" or any(x.tag == "p" for x in self.open):
            self._close({"p"}, {"div", "article", "section", "main", "td", "li", "blockquote", "body"})
        names = self._names(attrs)
        inside = any(x.tag == "article" for x in self.open)
        hidden = (tag in HIDDEN or bool(BESIDE.intersection(names)) or any(k == "hidden" for k, _ in attrs)
                  or (tag == "header" or "header" in names) and not inside)
        node = Node(tag, " ".join([tag, *names]), hidden)
        self.open[-1].items.append(node)
        if len(self.open) < MAX_DEPTH:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body") or not any(x.tag == tag for x in self.open[1:]):
            return
        self.flush()
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    @staticmethod
    def _names(attrs: list) -> list[str]:
        return [w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower()) if w]

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """End the innermost open element among ``tags``, unless one of ``limits`` is inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return


def parse(html: str | None) -> Node:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.root


def texts_of(node: Node, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and text of every text that is not in a hidden part, in page order."""
    waiting = [(path, iter(node.items))]
    while waiting:
        path, items = waiting[-1]
        for item in items:
            if isinstance(item, str):
                yield path, item
            elif not item.hidden:
                waiting.append((f"{path}/{item.kind}", iter(item.items)))
                break
        else:
            waiting.pop()


def common_texts(a: Node, b: Node, path: str = "") -> tuple[int, set[tuple[str, str]]]:
    """Simple tree matching of two elements: matched nodes, and the texts that are equal in both.

    Children are aligned in order so that most nodes match. Neighbours of one kind, such as paragraphs or
    list items, are one slot that may be filled any number of times.
    """
    def slots(node: Node) -> list[tuple[str, list]]:
        shown = [x for x in node.items if isinstance(x, str) or not x.hidden]
        return [(k, list(v)) for k, v in groupby(shown, lambda x: "#text" if isinstance(x, str) else x.kind)]

    def matched(kind: str, left: list, right: list) -> tuple[int, set]:
        if kind != "#text" and len(left) == len(right) == 1:
            return common_texts(left[0], right[0], f"{path}/{kind}")
        holder = lambda items: (h := Node("slot"), h.items.extend(items))[0]
        return min(len(left), len(right)), set(texts_of(holder(left), path)) & set(texts_of(holder(right), path))

    left, right = slots(a), slots(b)
    row = [(1, frozenset())] * (len(right) + 1)
    for kind, items in left:
        new = [row[0]]
        for j, (other, others) in enumerate(right):
            best = max(row[j + 1], new[j], key=lambda x: x[0])
            if kind == other:
                n, same = matched(kind, items, others)
                if row[j][0] + n > best[0]:
                    best = (row[j][0] + n, row[j][1] | same if same else row[j][1])
            new.append(best)
        row = new
    return row[-1][0], set(row[-1][1])


def _mark(path: str, text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"), zlib.crc32(path.encode("utf-8", "surrogatepass")))


def repeated_texts(pages: list[str]) -> Counter:
    """Align every page with the next one, the last with the first; count the pages in which a text is also the neighbour's."""
    trees = [parse(html) for html in pages]
    same = [common_texts(trees[i - 1], tree)[1] for i, tree in enumerate(trees)] if len(trees) > 1 else []
    return Counter(_mark(*x) for i in range(len(same)) for x in same[i] | same[i + 1 - len(same)])


def main_text(html: str | None, template: set[int] = frozenset()) -> str:
    """The article's blocks, joined by a space: what is neither template nor beside the article."""
    blocks = [(path, text) for path, text in texts_of(parse(html)) if not template or _mark(path, text) not in template]
    inner = [text for path, text in blocks if re.search(r"/(article|main)\b", path)]
    return " ".join(inner or [text for _, text in blocks])


def host_templates(rows: DataFrame, least_share: float = 0.5, least_pages: int = 3, together: int = 30) -> DataFrame:
    """Marks of the texts that stay the same in most pages of a host: ``of, template``, for hosts that have any.

    ``rows`` hold ``host, key, html``, where ``key`` tells pages with different html apart: copies of a page count
    once, as an article under several addresses is no template. A host's pages are dealt by a hash to groups of about ``together``, so that
    hosts of any size are spread over tasks; neighbours within a group are aligned, and the counts of all groups
    are added up.
    """
    hosts = cut_lineage(rows.select("host", "key").distinct().groupBy("host").agg(F.count("*").alias("pages")))
    part = F.pmod(F.xxhash64("key"), F.ceil(F.col("pages") / together))
    groups = (rows.join(broadcast_if_small(hosts), "host").select("host", part.alias("part"), "key", "html")
              .repartition("host", "part").dropDuplicates(["host", "part", "key"]).groupBy("host", "part"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_texts(list(group.sort_values("key")["html"]))
        return pd.DataFrame({"of": group["host"].iloc[0], "mark": list(found.keys()), "n": list(found.values())})

    return (groups.applyInPandas(count, "of string, mark long, n long").groupBy("of", "mark").agg(F.sum("n").alias("n"))
            .join(broadcast_if_small(hosts), F.col("of") == F.col("host"))
            .where(F.col("n") >= F.greatest(F.lit(least_pages), least_share * F.col("pages")))
            .groupBy("of").agg(F.collect_list("mark").alias("template")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    The trees of each host's pages are aligned with each other; texts that stay the same in most pages are the
    host's template. It is left out of all pages of the host, besides menus, footers, adverts, forms, comments
    and the like, which tags, classes and roles tell.

    Returns one row per input row: ``page_id, url, text`` and ``n_chars``. NULL and empty pages have an empty
    text; pages without a URL form one host; pages with equal html count once per host and get equal results; broken markup is read
    as browsers do, roughly; other columns are not read; an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"),
                        F.xxhash64("html").alias("key"))
    templates = cut_lineage(host_templates(rows))

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset() if t is None else set(t)) for h, t in zip(html, template)], dtype=object)

    return (rows.join(broadcast_if_small(templates), F.col("host") == F.col("of"), "left")
            .select("page_id", "url", text("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
