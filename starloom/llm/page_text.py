"""Extract the main text of web pages.

Markup tells most of it: scripts, menus, headers, footers, sidebars, forms,
adverts, notices and comments are left out, and an ``article`` or ``main``
element holds the text. Where a page marks no main element, its host tells the
rest: the word streams of all its pages are searched for long runs of words
that occur on several pages, as a suffix array over the host would show them.
Runs that repeat are boilerplate and removed; what is unique to a page stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hashing import WordHashes, sequence_hashes
from starloom.session import new_work_dir

RUN_WORDS = 8  # a run of so many words on two pages of a host is boilerplate

# A tag ends at the first > that is in no quoted value; quotes elsewhere in it mean nothing.
_TOKEN = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]+|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+)?)*+)>|<(?:[!?]|/(?![a-zA-Z]))[^>]*>|<[/!?a-zA-Z][^>]*\Z", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_RAW = {"script", "style", "template", "noscript", "textarea", "iframe", "svg", "math", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CHROME = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "dialog", "menu", "object", "canvas"}

# End tags that may be left out: a start tag ends these open elements, unless
# one of the others was opened inside them.
_CELLS = ("table", "td", "th", "caption", "object", "button")
_LISTS = ("ul", "ol", "menu", "dl", "section", "article", "blockquote", *_CELLS)
_ENDS_PARAGRAPH = {*_HEADINGS, *"address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()}
_ENDS = {
    "li": (("li",), _LISTS),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), _LISTS)),
    **dict.fromkeys(("td", "th"), (("td", "th", "caption"), ("table",))),
    "tr": (("tr", "caption"), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "caption"), ("table",))),
    "option": (("option",), ("select", "datalist")),
}
# What shields an outer element from an end tag inside; a block ("") shields inline ones.
_SHIELDS = {**dict.fromkeys(_INLINE, ("",)), **dict.fromkeys(("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"), ("table",)), "li": ("ul", "ol", *_CELLS)}

# A class, id or role marks an element as no part of the text if all its words
# say so: a kind of page furniture, where it stands before, what holds it after.
# "related-posts" does, "related-work" and "has-sidebar" don't.
_PLACES = "site|page|main|primary|secondary|global|top|bottom|left|right|sticky|floating|post|entry|article|user|reader|blog|email|div|gpt|google|js"
_FURNITURE = "ads?|adsbygoogle|advert|adverts|advertisement|advertisements|advertising|sponsor|sponsored|promo|promos|promotion|banner|cookie|cookies|consent|gdpr|notice|notices|alert|nav|navbar|navigation|menu|breadcrumb|breadcrumbs|side|sidebar|widget|widgets|footer|masthead|comment|comments|respond|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|popup|modal|complementary|contentinfo|search"
_HOLDERS = "area|articles|bar|block|body|box|buttons|column|container|content|count|form|header|icons|inner|items?|links|list|media|message|outer|overlay|panel|posts?|section|signup|slot|stories|thread|title|toolbar|tools|unit|wrap|wrapper|[0-9][0-9a-z]*"
_FURNITURE_NAME = re.compile(rf"(?:(?:{_PLACES})-)*(?:{_FURNITURE})(?:-(?:{_FURNITURE}|{_HOLDERS}))*")
# Sections are often given their heading as an id, so only these ids count there.
_SECTION_IDS = re.compile(r".*\b(?:ads?|advert.*|sponsored|comments|replies|disqus)\b.*|(?:related|recommended)-.+")
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[-_:]+")
_KEPT, _FORM, _OTHER, _OUT = range(4)  # how surely an element is no part of the text
_SPACE = re.compile(r"\s+")


@lru_cache(10_000)
def _names_furniture(name: str) -> str:
    """The name's words, joined by hyphens, if they name page furniture."""
    words = "-".join(filter(None, _WORD_BREAK.split(name))).lower()
    return words if _FURNITURE_NAME.fullmatch(words) else ""


def _is_furniture(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element's class, role or id says that it is no part of the text."""
    if tag in _HEADINGS or tag in ("html", "body", "article", "main"):
        return False
    if any(map(_names_furniture, f"{attributes.get('class', '')} {attributes.get('role', '')}".split())):
        return True
    name = _names_furniture(attributes.get("id", ""))
    return bool(name and (tag != "section" or _SECTION_IDS.fullmatch(name)))


class _OpenElements:
    """The elements open at a place in a page, from the outermost in, with how
    surely each is left out and its main text: 0 if none, 1, or 2 among other
    texts. Where a name is open is kept too, so no tag searches them all."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int, int]] = []
        self.places: dict[str, list[int]] = {}

    def _innermost(self, name: str) -> int:
        return places[-1] if (places := self.places.get(name)) else -1

    def open(self, name: str, out: int, main: int) -> None:
        for key in (name,) if name in _INLINE else (name, ""):
            self.places.setdefault(key, []).append(len(self.stack))
        self.stack.append((name, out, main))

    def end(self, names: tuple[str, ...], shields: tuple[str, ...]) -> None:
        """End the innermost element of these names and all inside it, unless a
        shield is open inside it."""
        depth = max(map(self._innermost, names))
        if depth < 0 or depth < max(map(self._innermost, shields)):
            return
        while len(self.stack) > depth:
            name = self.stack.pop()[0]
            for key in (name,) if name in _INLINE else (name, ""):
                self.places[key].pop()

    def state(self) -> tuple[int, int]:
        return self.stack[-1][1:] if self.stack else (_KEPT, 0)


def page_blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks of a page in order, and whether it marks its main text;
    if so, only the blocks in the elements that hold it.

    Elements end where browsers end them, also without an end tag. A main
    element counts also in a form or in a wrapper left out for its name.
    Articles among other texts, such as comments, count if there is no other.
    """
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    elements = _OpenElements()
    mains: set[int] = set()
    at, end = 0, len(page)

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append((text, elements.state()[1]))
        parts.clear()

    while at < end:
        token = _TOKEN.search(page, at)
        stop = token.start() if token else end
        if stop > at and not elements.state()[0]:
            parts.append(page[at:stop])
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if name not in _INLINE:
            close()
        if token[1]:
            elements.end((name,), _SHIELDS.get(name, _CELLS))
            continue
        if name in _ENDS_PARAGRAPH:
            elements.end(("p",), _CELLS)
        if name in _ENDS:
            elements.end(*_ENDS[name])
        if name in _RAW:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else end
        elif name not in _VOID and not token[3].endswith("/"):
            out, main = elements.state()
            attributes: dict[str, str] = {}
            for key, *values in _ATTRIBUTE.findall(token[3]) if token[3] else ():
                attributes.setdefault(key.lower(), "".join(values))
            if name in ("article", "main") or "articleBody" in attributes.get("itemprop", ""):
                if out < _OUT:
                    main = max(main, 2 if out == _OTHER and name != "main" else 1)
                    out = _KEPT
            elif name in _CHROME and not (name == "header" and main):  # the article's own header holds its title
                out = max(out, _FORM if name == "form" else _OUT)
            # Highlighted program text has comments of its own.
            if attributes and not (elements.stack and elements.stack[-1][0] in ("code", "pre")) and _is_furniture(name, attributes):
                out = max(out, _OTHER)
            if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true":
                out = _OUT
            if main and not out:
                mains.add(main)
            elements.open(name, out, main)
    close()
    wanted = min(mains, default=0)
    return [text for text, main in blocks if main == wanted or not wanted], bool(wanted)


def _run_hashes(blocks: list[str], words: WordHashes) -> np.ndarray:
    hashes = words.of([w for block in blocks for w in block.encode("utf-8", "replace").split()])
    return sequence_hashes(hashes, RUN_WORDS) if len(hashes) >= RUN_WORDS else hashes[:0]


def _unique_text(blocks: list[str], repeated: np.ndarray, words: WordHashes) -> str:
    """The blocks without the words that a repeated run covers."""
    tokens = [w for block in blocks for w in block.split()]
    covered = np.zeros(len(tokens), bool)
    for start in np.flatnonzero(np.isin(_run_hashes(blocks, words).astype(np.int64), repeated)):
        covered[start : start + RUN_WORDS] = True
    return " ".join(w for w, out in zip(tokens, covered, strict=True) if not out)


def _without_repeats(pages: DataFrame) -> DataFrame:
    """Text of unmarked pages (id, url, blocks) without runs of words that also
    occur on another page of their host."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            runs = [np.unique(_run_hashes(list(b), words)).astype(np.int64) for b in batch["blocks"]]
            yield pd.DataFrame({"host": batch["host"], "page": batch["page"], "runs": runs})

    def unique(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            none = np.zeros(0, np.int64)
            text = [_unique_text(list(b), none if r is None else r, words) for b, r in zip(batch["blocks"], batch["repeated"], strict=True)]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": text})

    kind = pages.schema["id"].dataType.simpleString()
    host = F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit(""))
    # Pages with the same text are one page; they don't make it boilerplate.
    streams = pages.select("*", host.alias("host"), F.xxhash64("blocks").alias("page"))
    runs = streams.select("host", "page", "blocks").mapInPandas(read, "host string, page long, runs array<long>")
    runs = runs.select("host", "page", F.explode("runs").alias("run"))
    # A suffix array would show runs that share their first words side by side.
    repeated = runs.groupBy("host", "run").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a <> b").select("host", "run")
    by_page = runs.distinct().join(repeated, ["host", "run"]).groupBy("host", "page").agg(F.collect_set("run").alias("repeated"))
    found = streams.join(by_page, ["host", "page"], "left").select("id", "url", "blocks", "repeated")
    return found.mapInPandas(unique, f"id {kind}, url string, text string")


def extract_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return id, url, text and n_chars of every page.

    The blocks of the main text are joined by one space. Null, empty or
    textless pages have the text "". Every row yields one row, repeated rows
    and null ids or urls included; pages without a url count as one host.
    """
    source = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_blocks(page) for page in batch["html"]]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "blocks": [b for b, _ in found], "marked": [m for _, m in found]})

    # Only a page that was read shows whether it marks its text.
    path = new_work_dir(df.sparkSession, "page-blocks")
    source.mapInPandas(read, f"id {source.schema['id'].dataType.simpleString()}, url string, blocks array<string>, marked boolean").write.parquet(path)
    found = df.sparkSession.read.parquet(path)
    marked = found.where("marked").select("id", "url", F.array_join("blocks", " ").alias("text"))
    pages = marked.unionByName(_without_repeats(found.where("not marked").drop("marked")))
    return pages.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
