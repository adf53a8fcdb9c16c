"""Main text of web pages by their structure and by comparison with the nearest page.

A page becomes lines, one for each block of text. Elements made for menus,
headers, footers, adverts, forms and the like give none. If a page marks its
article, the lines of that element are the main text. Else each page is paired
with the page of the same host whose URL path is nearest; the lines of the two
are aligned by a longest common subsequence, and what both share is the
site's, not the page's, and goes.

Pages are sorted by host and path across the cluster; every task compares
neighbours as they pass by, so a host of any size is spread over many tasks.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|title|iframe|svg|canvas|object|audio|video"
#: Elements for a site's furniture.
FURNITURE = set("head nav header footer aside form menu dialog select button fieldset".split())
#: Words in class, id or role that mark such elements.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice alert popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar widget related recommended share sharing social "
    "newsletter subscribe subscription signup login search comment comments disqus replies contentinfo complementary".split()
)
#: Elements that start and end a block.
BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold an article's text itself; inside one, their names never make them furniture.
TEXT = set("a abbr b cite code em h1 h2 h3 h4 h5 h6 i p pre q s small span strong sub sup u".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<about>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z|(?=<))",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


def _is_furniture(name: str, about: str, in_article: bool) -> bool:
    if name in FURNITURE:
        return not (name == "header" and in_article)  # an article's own header holds its title
    if not about or name in ("body", "html", *ARTICLE):
        return False
    if in_article and name in TEXT:
        return False
    names = " ".join("".join(value) for key, *value in ATTRIBUTE.findall(about) if key.lower() in ("class", "id", "role")).lower()
    # an article's own parts may have such words in their names: related-work, share-price
    return not MARKS.isdisjoint(names.split() if in_article else re.split(r"[^a-z]+", names))


def page_lines(page: str) -> tuple[list[str], bool]:
    """The page's blocks of text, without furniture, and whether they come from a marked article."""
    outside: list[str] = []
    inside: list[str] = []
    open_elements: list[str] = []
    text: list[str] = []
    hidden = article = 0  # depth at which furniture or the article began; 0: not in one
    found = False

    def finish() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            (inside if article else outside).append(line)

    at = 0
    for m in MARKUP.finditer(page):
        if not hidden and m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS and not hidden:
            finish()
        elif name == "br" and not hidden:
            text.append(" ")
        if m["end"]:
            if name in open_elements:
                while open_elements.pop() != name:
                    pass
                if hidden > len(open_elements):
                    hidden = 0
                    text.clear()
                if article > len(open_elements):
                    article = 0
        elif name not in EMPTY and not m["about"].rstrip().endswith("/"):
            if name in ("p", "li") and open_elements and open_elements[-1] == name:
                open_elements.pop()  # these end where the next one starts
            open_elements.append(name)
            if not hidden and _is_furniture(name, m["about"], article > 0):
                finish()
                hidden = len(open_elements)
            elif not hidden and not article and name in ARTICLE:
                article, found = len(open_elements), True
    if not hidden:
        text.append(page[at:])
        finish()
    return (inside, True) if found else (outside, False)


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Numbers of the lines of ``a`` in a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = i, chains[k - 1] if k else None
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    shared, link = set(), chains[-1] if chains else None
    while link:
        i, link = link
        shared.add(i)
    return shared


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html), one row for each.

    Returns page_id, url and ``text``: blocks in page order, joined by line breaks,
    with white space inside a block as one space. Null or empty html gives an empty
    text. A page without a marked article that has no neighbour on its host keeps
    all lines that aren't furniture; so does one whose neighbour is the same
    throughout.
    """
    kinds = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    address = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|[?#].*$", "")
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), F.lower(F.substring_index(address, "/", 1)).alias("host"), address.alias("address"))
    rows = rows.repartitionByRange("host", "address", "page_id").sortWithinPartitions("host", "address", "page_id")

    def main(before: tuple | None, page: tuple, after: tuple | None) -> str:
        lines, marked = page[2]
        near = [n for n in (before, after) if n and n[3] == page[3] and n[3]]
        if not marked and near:
            other = max(near, key=lambda n: len(commonprefix([n[4], page[4]])))
            shared = common_lines(lines, other[2][0])
            if len(shared) < len(lines):
                lines = [line for i, line in enumerate(lines) if i not in shared]
        return "\n".join(lines)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for page_id, url, source, host, path in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    after = page_id, url, page_lines(source or ""), host, path
                    if page:
                        out.append((*page[:2], main(before, page, after)))
                    before, page = page, after
                yield _table(out, batch.schema)
                schema = batch.schema
        if page:
            yield _table([(*page[:2], main(before, page, None))], schema)

    return rows.mapInArrow(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string")


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    types = schema.field(0).type, schema.field(1).type, pa.string()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["page_id", "url", "text"])


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages`` with its length."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
