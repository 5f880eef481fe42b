"""The main text of web pages, without what a site repeats around it.

A page is cut into blocks of text.  Scripts, styles, forms, menus, headers,
footers, sidebars, notices, adverts and reader comments go by their markup.
What is boilerplate only because the site repeats it is found by counting: every
page lists the runs of ``RUN`` words outside its declared main text, and runs that
stand on ``PAGES`` or more different pages of a host are removed.  Unique runs stay,
and so does everything inside an element that declares the main text (``article``,
``main``), since articles may well quote each other.  A page that repeats as a
whole is a copy, not boilerplate, and stays too.

Runs are counted over the whole host.  To take them out, pages are dealt over groups;
a host with more than ``_HOST_PAGES`` pages is split, and each part gets the repeated
runs that its own pages hold.  Runs are compared by 64-bit hashes.

Defined results: null and empty pages give an empty text; a null url is a host
of its own; unclosed elements end with the element around them; repeated rows
stay and count as one page when repetitions are counted.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.llm.stages import read_table, stage, text_groups

RUN = 6  # words
PAGES = 3
_HOST_PAGES = 1000
_GROUP_PAGES = 1000
_BATCH_BYTES = 16 << 20

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?(?:>|\Z)", re.S)
_BLANK = re.compile(r"\s+")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MAIN = {"article", "main"}
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "object", "annotation", "annotation-xml"}
_DROPPED = _RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "figcaption"}
_VOID = {"br", "img", "hr", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Formulas stand in the line of their text.
_INLINE |= {"annotation", "annotation-xml", "math", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
# Names in class, id or role that mark a part of the page other than its text.
_ASIDE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_ASIDE |= {"ad-banner", "ad-container", "ad-slot", "comment-list", "comments-area", "cookie-banner", "cookie-consent", "cookie-notice", "main-menu", "main-nav", "nav-menu", "page-footer", "page-header", "related-posts", "share-buttons", "side-bar", "site-footer", "site-header", "site-nav", "social-links", "widget-area"}


def _is_aside(attributes: str) -> bool:
    return any(w.replace("_", "-") in _ASIDE for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split())


def _all_blocks(html: str, keep_articles: bool = False) -> tuple[list[tuple[str, bool]], bool]:
    """Blocks of visible text in page order with whether each is declared main text, and whether only those count.

    If any main text is declared, the blocks outside it do not count.  ``main``
    counts wherever it stands.  An article inside a dropped element may be a
    comment or a teaser; it stays, beside the other text, if the page declares nothing else.
    """
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, dropped, main
    n_open: Counter[str] = Counter()
    at, dropped, main, declared, hidden = 0, False, False, False, False

    def flush():
        text = _BLANK.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, main))

    while True:
        found = _TOKEN.search(html, at)
        if not dropped:
            parts.append(html[at : found.start() if found else len(html)])
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            flush()
        elif name == "br" and not dropped:
            parts.append(" ")
        if found[1]:
            if n_open[name]:
                closed = None
                while closed != name:
                    closed = open_tags.pop()[0]
                    n_open[closed] -= 1
                _, dropped, main = open_tags[-1] if open_tags else ("", False, False)
        elif name not in _VOID and not found[0].endswith("/>"):
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
                n_open["p"] -= 1
            inside = main or name in _MAIN
            # The header of an article holds its title.
            off = name in _DROPPED and not (main and name in ("header", "figcaption"))
            off = dropped or off or (name not in ("html", "body") and name not in _MAIN and _is_aside(found[3]))
            if off and (name == "main" or (keep_articles and name == "article")):
                off = False
            hidden |= off and name == "article"
            if name in _RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            open_tags.append((name, off, inside))
            n_open[name] += 1
            dropped, main = off, inside
            declared |= inside and not off
    flush()
    if hidden and not declared:
        return _all_blocks(html, keep_articles=True)
    return blocks, declared and not keep_articles and any(main for _, main in blocks)


def page_blocks(html: str) -> list[tuple[str, bool]]:
    """The blocks that count as text of the page, and whether each is declared main text."""
    blocks, only_main = _all_blocks(html)
    return [b for b in blocks if b[1] or not only_main]


def _run_hashes(blocks: list[tuple[str, bool]], host: int) -> np.ndarray:
    """Of each run of ``RUN`` words outside the main text, a hash that differs between hosts."""
    words = np.array([zlib.crc32(w.encode()) for text, main in blocks if not main for w in text.split(" ")], np.uint64)
    n = max(0, len(words) - RUN + 1)
    found = np.full(n, host & (2**64 - 1), np.uint64)
    for k in range(RUN):
        found = (found ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found.view(np.int64)


def _list_runs(batches):
    """``run, page, part`` of the runs of every page; ``PAGES`` pages of a batch are enough for each run and part."""
    for batch in text_groups(batches, "html", _BATCH_BYTES):
        runs, pages, parts = [np.empty(0, np.int64)], [], []
        for part, host, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
            blocks, _ = _all_blocks(html or "")
            runs.append(np.unique(_run_hashes(blocks, host)))
            text = "\n".join(t for t, _ in blocks).encode()
            pages.append(int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True))
            parts.append(part)
        sizes = [len(r) for r in runs[1:]]
        run, page, part = np.concatenate(runs), np.repeat(np.array(pages, np.int64), sizes), np.repeat(np.array(parts, np.int64), sizes)
        order = np.lexsort((page, part, run))
        run, page, part = run[order], page[order], part[order]
        new = np.r_[True, (np.diff(run) != 0) | (np.diff(part) != 0)][: len(run)]
        differs = new | np.r_[True, np.diff(page) != 0][: len(run)]
        run, page, part, new = run[differs], page[differs], part[differs], new[differs]
        starts = np.flatnonzero(new)
        kept = np.arange(len(run)) - np.repeat(starts, np.diff(np.r_[starts, len(run)])) < PAGES
        yield pa.record_batch([pa.array(run[kept]), pa.array(page[kept]), pa.array(part[kept])], names=["run", "page", "part"])


def _long_stretches(off: np.ndarray) -> np.ndarray:
    """What goes of a block: all of it, or stretches of ``RUN`` words; not the odd word at its border."""
    if off.all():
        return off
    edges = np.flatnonzero(np.diff(np.r_[False, off, False]))
    kept = np.zeros(len(off), bool)
    for i, j in edges.reshape(-1, 2):
        kept[i:j] = j - i >= RUN
    return kept


def _extract(table: pa.Table, repeated: pa.Table) -> pa.Table:
    """Texts of the pages of a part, without the repeated runs."""
    shared = np.unique(repeated["run"].to_numpy())
    pages = [page_blocks(h.as_py() or "") for h in table["html"]]
    covered = []
    for blocks, host in zip(pages, table["host"].to_pylist()):
        hit = np.isin(_run_hashes(blocks, host), shared)
        gone = np.zeros(sum(len(text.split(" ")) for text, main in blocks if not main), bool)
        for k in range(RUN if len(hit) else 0):
            gone[k : k + len(hit)] |= hit
        covered.append(gone)
    texts = []
    for blocks, gone in zip(pages, covered):
        at, kept = 0, []
        if gone.all():
            gone = np.zeros(len(gone), bool)
        for text, main in blocks:
            if not main:
                words = text.split(" ")
                off = _long_stretches(gone[at : at + len(words)])
                at += len(words)
                text = " ".join(w for w, x in zip(words, off) if not x) if off.any() else text
            if text:
                kept.append(text)
        texts.append("\n\n".join(kept))
    return pa.table({"row": table["row"], "text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every row of ``pages`` without its html, as struct ``row``, and its main ``text``."""
    name = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rest = [c for c in pages.columns if c != html_col]
    keyed = pages.select(F.xxhash64(name).alias("host"), F.xxhash64(url_col, html_col).alias("own"), F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(html_col).cast("string").alias("html"))
    sizes = pages.select(F.xxhash64(name).alias("host")).groupBy("host").count()
    # Written out, so that Spark knows its size before it deals out any page for the join.
    large = stage(sizes.where(F.col("count") > _HOST_PAGES).select("host", F.ceil(F.col("count") / _HOST_PAGES).alias("splits")), "large-hosts")
    groups = 1 + pages.count() // _GROUP_PAGES
    split = F.pmod("own", F.coalesce("splits", F.lit(1)))
    dealt = keyed.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("host", split), F.lit(groups)))
    listed = dealt.select("part", "host", "html").mapInArrow(_list_runs, "run long, page long, part long")
    counted = listed.groupBy("run").agg(F.collect_set("page").alias("pages"), F.collect_set("part").alias("parts"))
    repeated = counted.where(F.size("pages") >= PAGES).select(F.explode("parts").alias("part"), "run")
    schema = dealt.select("row", F.lit("").alias("text")).schema
    return dealt.select("part", "host", "row", "html").groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(_extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = main_texts(read_table(spark, tables_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
