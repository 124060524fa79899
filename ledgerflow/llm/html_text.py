"""Extract the main text of web pages, with templates learned from pages of the same host.

A host's pages are grouped by layout, and every page's element tree is aligned
with a typical page of its group by simple tree matching. Text that stays the
same in the aligned places of most pages belongs to the host's template; text
that varies is content.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import slices
from ledgerflow.llm.storage import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|select|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*>""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end when another one of their kind begins beside them.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset(["article", "main"])
#: Elements, and words of class, id or role, that mark what isn't the article.
NOISE_TAGS = frozenset("aside button dialog footer form head menu nav object title".split())
NOISE_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal nav "
    "navbar navigation newsletter notice notification popup promo promoted related replies respond share sharing sidebar signup social sponsor sponsored subscribe".split()
)
#: Words that may stand beside a mark in one name (`comment-list`, `site-footer`). With any other the name tells
#: something about the element, such as `comments-open` or `has-sidebar`, and not what it is.
PLAIN_NAMES = frozenset(
    "area article bar blog block bottom box button buttons container entry form global group inner item items left links list main page panel post posts primary right "
    "secondary section site slot text top unit user widget wrap wrapper".split()
)
#: Such marks that count only outside the article, which has a headline of its own.
OUTER = frozenset(["header", "masthead", "topbar"])
DEEPEST = 60

#: Pages have the same layout if their elements do, down to so many levels. Each page counts in a wide and in a narrow group.
LAYOUT_LEVELS = (3, 5)
#: Share of a layout's different pages, and their least number, that must agree for text to be template.
CONSTANT_SHARE, CONSTANT_PAGES = 0.5, 5
#: A host's pages are dealt out in so many shares, so that a large host isn't one task's work.
HOST_SHARES = 64


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, tag or text, attributes) in page order; kind is start, end or text. Scripts and comments are left out."""
    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            yield "text", page[at : token.start()], ""
        at = token.end()
        if token["tag"]:
            yield "end" if token["end"] else "start", token["tag"].lower(), token["rest"]
    if at < len(page):
        yield "text", page[at:], ""


def noisy(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds something else than the article."""
    if tag in NOISE_TAGS or (tag in OUTER and not in_main):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if HIDDEN.search(attributes):
        return True
    if tag in MAIN:
        return False
    marks = NOISE_NAMES if in_main else NOISE_NAMES | OUTER
    for found in NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            parts = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
            if not parts.isdisjoint(marks) and parts <= marks | PLAIN_NAMES:
                return True
    return False


def parse(page: str) -> tuple[list, list[tuple[str, bool, int]]]:
    """The page's tree without noise, and its blocks of text with whether they lie in a marked article, and their checksums.

    A tree node is [tag, children]; a block is the checksum of its text and of
    the tags around it. Inline elements are part of their block.
    """
    root: list = ["", []]
    stack = [("", root, False, False, "")]  # tag, node, in the article, noise, tags down to the node
    blocks: list[tuple[str, bool, int]] = []
    pieces: list[str] = []

    def flush() -> None:
        _, node, in_main, _, path = stack[-1]
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            node[1].append(zlib.crc32(f"{path} {text}".encode()))
            blocks.append((text, in_main, node[1][-1]))

    for kind, value, attributes in elements(page):
        if kind == "text":
            if not stack[-1][3]:
                pieces.append(html.unescape(value))
            continue
        if value == "br":
            pieces.append(" ")
        if value not in INLINE:
            flush()
        if value in VOID:
            continue
        if kind == "end":
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == value:
                    del stack[i:]
                    break
            continue
        if value in UNCLOSED:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == value:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE and stack[i][0] not in UNCLOSED:
                    break
        _, node, in_main, noise, path = stack[-1]
        noise = noise or noisy(value, attributes, in_main)
        child = node
        if not noise and value not in INLINE and len(stack) < DEEPEST:
            child, path = [value, []], f"{path}/{value}"
            node[1].append(child)
        stack.append((value, child, in_main or value in MAIN, noise, path))
    flush()
    return root, blocks


def layout(tree: list, levels: int) -> int:
    """Checksum of the kinds of elements in the upper levels of a tree, however often each occurs."""
    found, level = set(), [("", tree)]
    for _ in range(levels):
        level = [(f"{path}/{child[0]}", child) for path, node in level for child in node[1] if not isinstance(child, int)]
        found.update(path for path, _ in level)
    return zlib.crc32(" ".join([str(levels), *sorted(found)]).encode())


def shape(node: list | int) -> object:
    return "#" if isinstance(node, int) else (node[0], len(node[1]))


def match(a: list, b: list, same: set[int]) -> int:
    """Nodes of the largest matching of two trees with equal roots; adds to `same` the texts that agree in matched places.

    Children are aligned in order. Those at the start and the end that look
    alike are matched directly, the rest by dynamic programming.
    """

    def pair(x: list | int, y: list | int) -> int:
        if isinstance(x, int) or isinstance(y, int):
            if x == y:
                same.add(x)
            return int(isinstance(x, int) and isinstance(y, int))
        return match(x, y, same) if x[0] == y[0] else 0

    left, right, total = a[1], b[1], 1
    start, end = 0, 0
    shortest = min(len(left), len(right))
    while start < shortest and shape(left[start]) == shape(right[start]):
        total += pair(left[start], right[start])
        start += 1
    while end < shortest - start and shape(left[-1 - end]) == shape(right[-1 - end]):
        total += pair(left[-1 - end], right[-1 - end])
        end += 1
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    if left and right:
        found = [[set() for _ in right] for _ in left]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        gain = [[0] * len(right) for _ in left]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                if isinstance(x, int) == isinstance(y, int):
                    if isinstance(x, int):
                        gain[i][j] = 1
                        if x == y:
                            found[i][j].add(x)
                    elif x[0] == y[0]:
                        gain[i][j] = match(x, y, found[i][j])
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i][j])
        i, j = len(left), len(right)
        total += best[i][j]
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                same |= found[i][j]
    return total


def host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """host and constant: checksums of the blocks that most pages of one of the host's layouts have in the same place.

    Pages with the same elements and texts count as one, so that copies don't make their text a template.
    """

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(1)):
                part = batch.slice(start, length)
                made = [parse(p)[0] for p in part.column(1).to_pylist()]
                layouts = pa.array([[layout(t, n) for n in LAYOUT_LEVELS] for t in made], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), layouts, pa.array(map(json.dumps, made), pa.string())], names=["host", "layouts", "tree"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            agreed = []
            for one, other in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
                same: set[int] = set()
                match(json.loads(one), json.loads(other), same)
                agreed.append(sorted(same))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(agreed, pa.list_(pa.int64()))], names=["host", "layout", "page", "same"])

    group = ["host", "layout"]
    parsed = stored(pages.where(F.col(page).isNotNull()).select(host(F.col(url)).alias("host"), page).mapInArrow(trees, "host string, layouts array<long>, tree string"))
    rows = parsed.select("host", F.explode("layouts").alias("layout"), F.xxhash64("tree").alias("page"), "tree", F.length("tree").alias("size"))
    different = rows.select(*group, "page", "size").distinct().groupBy(*group)
    sizes = stored(different.agg(F.percentile_approx("size", 0.5).alias("middle"), F.count("*").alias("pages")).where(F.col("pages") >= CONSTANT_PAGES))
    distance = F.struct(F.abs(F.col("size") - F.col("middle")), "page")
    typical = stored(rows.join(sizes, group).groupBy(*group).agg(F.min_by("tree", distance).alias("typical")))
    same = rows.join(typical, group).select(*group, "page", "tree", "typical").mapInArrow(compare, "host string, layout long, page long, same array<long>")
    counts = same.select(*group, "page", F.explode("same").alias("text")).distinct().groupBy(*group, "text").agg(F.count("*").alias("n"))
    constant = counts.join(sizes, group).where((F.col("n") >= CONSTANT_PAGES) & (F.col("n") >= CONSTANT_SHARE * F.col("pages")))
    return constant.groupBy("host").agg(F.collect_set("text").alias("constant"))


def extract(pages: DataFrame, learned: DataFrame, url: str = "url", page: str = "html", output: str = "text") -> DataFrame:
    """`pages` with the main text of `page` in `output` (replaced if it exists); blocks of text are joined by line ends.

    Text of the host's template goes, wherever it stands. Of the rest, an article
    that the page marks is taken, or all if it marks none or one of template text
    only. Menus, adverts, forms, comments and the like are left out of both. A
    page without any such text, or a null one, gives an empty text.
    """
    names = [c for c in pages.columns if c != output]
    share = F.pmod(F.xxhash64(url, page), F.lit(HOST_SHARES))
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_SHARES - 1).cast("long")))
    spread = learned.select(F.col("host").alias("__host"), F.col("constant").alias("__constant"), shares.alias("__share"))
    rows = pages.withColumn("__host", host(F.col(url))).withColumn("__share", share).join(spread, ["__host", "__share"], "left")
    rows = rows.select(*names, "__constant", F.col(page).alias("__page"))

    def text(value: str | None, constant: list[int] | None) -> str:
        template = set(constant or ())
        varying = [(t, in_main) for t, in_main, checksum in parse(value or "")[1] if checksum not in template]
        return "\n".join([t for t, in_main in varying if in_main] or [t for t, _ in varying])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(len(names) + 1)):
                part = batch.slice(start, length)
                made = map(text, part.column(len(names) + 1).to_pylist(), part.column(len(names)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], pa.array(made, pa.string())], names=[*names, output])

    schema = rows.select(*names, F.lit("").alias(output)).schema
    return rows.mapInArrow(run, schema)
