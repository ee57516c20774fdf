"""The main text of web pages, found by the shape of their text blocks.

A page is cut into flat blocks at the tags that begin a new line.  The words and links of a block and of its
neighbours tell whether it is part of the article: menus are short and full of links, and what stands between
long blocks belongs to them.  The kind of element that a block lies in counts as well.  A decision tree learns
the limits from a small table of labelled pages.
"""

from __future__ import annotations

import html as entities
import re

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.labelled_pages import PAGES
from kestrel.session import fresh_dir, ship_package
from kestrel.sources.tables import read_table

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "element")
BLOCK = f"struct<text:string,{','.join(f'{f}:double' for f in FEATURES)}>"
DEPTH = 6

#: Elements that go on in the same line; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template title textarea iframe svg select button object canvas".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
#: A new element of these kinds ends an open one of the same kind.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Elements, and words in their class, id or role, that hold no main text.
ASIDE_ELEMENTS = frozenset("nav aside footer menu dialog".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond replies".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies copyright dialog footer hidden login"
    " menu modal nav navbar navigation newsletter notice pagination popup promo promotion recommended related search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_WORDS = frozenset("article content entry main post story".split())

_TAG = re.compile(r"<(?:!--|[!?]|(/?)([A-Za-z][^\s/>]*))")
_REST_OF_TAG = re.compile(r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: How sure an element is to hold no main text, or that it does.
COMMENTS, ASIDE, NEUTRAL, MAIN = -2, -1, 0, 1


def element_kind(name: str, attributes: str, around: int) -> int:
    """``COMMENTS`` to ``MAIN`` for an element, given the kind of the one around it."""
    if around == COMMENTS or name in ("html", "body"):
        return around
    named = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split()
    words = {w for n in named if not n.startswith(("has-", "with-", "no-")) for w in re.findall(r"[a-z]+", n)}
    if name in ASIDE_ELEMENTS or words & COMMENT_WORDS:
        return COMMENTS
    if words & ASIDE_WORDS or name == "form":
        return ASIDE
    if name in ("article", "main"):
        return MAIN
    if around == NEUTRAL:
        return ASIDE if name == "header" or "header" in words else MAIN if words & MAIN_WORDS else NEUTRAL
    return around


class _Blocks:
    """Collects the text of a page block by block: ``(text, words, share of words in links, kind)``."""

    def __init__(self) -> None:
        self.found: list[tuple[str, int, float, int]] = []
        self.text: list[str] = []
        self.link_words = 0
        self.in_link = False
        self.open: list[tuple[str, int]] = [("", NEUTRAL)]
        self.counts: dict[str, int] = {}

    def add(self, text: str) -> None:
        if text:
            text = entities.unescape(text)
            self.text.append(text)
            if self.in_link:
                self.link_words += len(text.split())

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.found.append((" ".join(words), len(words), min(1.0, self.link_words / len(words)), self.open[-1][1]))
        self.text, self.link_words = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.text.append(" ")
        elif name == "a":
            self.in_link = True
        elif name not in INLINE:
            self.end_block()
            if self.open[-1][0] == name and name in CLOSED_BY_NEXT or self.open[-1][0] == "p":
                self._close_last()
            if name not in VOID:
                self.open.append((name, element_kind(name, attributes, self.open[-1][1])))
                self.counts[name] = self.counts.get(name, 0) + 1

    def end(self, name: str) -> None:
        if name == "a":
            self.in_link = False
        elif name not in INLINE:
            self.end_block()
            if self.counts.get(name):
                while self._close_last() != name:
                    pass

    def _close_last(self) -> str:
        name = self.open.pop()[0]
        self.counts[name] -= 1
        return name


def text_blocks(html: str | None) -> list[tuple[str, int, float, int]]:
    """The blocks of a page in order, read in one pass however broken the markup is."""
    page, blocks, at, unclosed = html or "", _Blocks(), 0, set()
    while tag := _TAG.search(page, at):
        blocks.add(page[at : tag.start()])
        if tag[0] == "<!--":
            end = page.find("-->", tag.end())
            at = len(page) if end < 0 else end + 3
            continue
        rest = _REST_OF_TAG.match(page, tag.end())
        at = rest.end() if rest else len(page)
        name = (tag[2] or "").lower()
        if tag[1]:
            blocks.end(name)
        elif name in HIDDEN and name not in unclosed:
            blocks.text.append(" ")
            end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif name in ("script", "style"):
                at = len(page)
            else:
                unclosed.add(name)
        elif name and name not in HIDDEN:
            blocks.start(name, rest[0] if rest else "")
    blocks.add(page[at:])
    blocks.end_block()
    return blocks.found


def with_neighbours(blocks: list[tuple[str, int, float, int]]) -> list[dict]:
    """``blocks`` as rows of ``BLOCK``; beyond the first and last lies a block without words."""
    nothing = ("", 0, 0.0, 0)
    rows = []
    for before, own, after in zip([nothing, *blocks], blocks, [*blocks[1:], nothing], strict=False):
        values = (own[1], own[2], before[1], before[2], after[1], after[2], max(own[3], ASIDE))
        rows.append({"text": own[0]} | dict(zip(FEATURES, map(float, values), strict=True)))
    return rows


def blocks_of(html: Column) -> Column:
    """An array of ``BLOCK`` for each page."""

    def of_batch(pages: pd.Series) -> pd.Series:
        return pd.Series([with_neighbours(text_blocks(p)) for p in pages])

    return F.pandas_udf(of_batch, f"array<{BLOCK}>")(html)


def labelled_pages(spark: SparkSession) -> DataFrame:
    """``(html, main)``: made-up pages, and the lines of each that are main text."""
    rows = []
    for page in PAGES.split("\n====\n"):
        lines = page.strip().split("\n")
        rows.append(("\n".join(x.removeprefix("+ ") for x in lines), [x[2:] for x in lines if x.startswith("+ ")]))
    return spark.createDataFrame(rows, "html string, main array<string>")


def learn(labelled: DataFrame, depth: int = DEPTH) -> DecisionTreeClassificationModel:
    """A decision tree for blocks from ``labelled (html, main)``, a small table of pages and the pieces of html that are their main text."""
    ship_package(labelled.sparkSession)
    main = F.array_distinct(F.transform(blocks_of(F.array_join("main", "\n")), lambda b: b["text"]))
    blocks = labelled.select(blocks_of(F.col("html")).alias("blocks"), main.alias("main")).select(F.inline("blocks"), "main")
    rows = blocks.withColumn("label", F.array_contains("main", F.col("text")).cast("double"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return DecisionTreeClassifier(maxDepth=depth, maxBins=64, seed=1).fit(assembled)


def is_main(block: Column, model: DecisionTreeClassificationModel) -> Column:
    """Whether the tree takes ``block`` for main text, as one expression of nested conditions."""
    spark = SparkSession.active()
    folder = fresh_dir(spark, "block_tree")
    model.write().save(folder)
    nodes = {n["id"]: n for n in spark.read.parquet(f"{folder}/data").collect()}

    def below(number: int) -> Column:
        node = nodes[number]
        if node["leftChild"] < 0:
            return F.lit(node["prediction"] == 1.0)
        split = node["split"]
        low = block[FEATURES[split["featureIndex"]]] <= split["leftCategoriesOrThreshold"][0]
        return F.when(low, below(node["leftChild"])).otherwise(below(node["rightChild"]))

    return below(0)


def extract(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages (page_id, url, html)``: the main text, its blocks joined by a space.

    ``labelled`` is what :func:`learn` takes, by default :func:`labelled_pages`.  Character references are decoded and white
    space within a block becomes one space.  A null or empty page, and one without main text, gives an empty text;
    repeated rows and pages of any length are treated like others.
    """
    model = learn(labelled_pages(pages.sparkSession) if labelled is None else labelled)
    kept = F.filter("blocks", lambda b: is_main(b, model))
    blocks = pages.select("page_id", "url", blocks_of(F.col("html")).alias("blocks"))
    return blocks.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract(read_table(spark, data_dir, "pages"))
