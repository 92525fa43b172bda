"""Main text of web pages.

Each page is cut into blocks of text. Blocks inside ``article`` or ``main`` are the main
text; menus, headers, footers, side bars, notices, adverts, forms, scripts, styles and
reader comments are not, wherever they stand. A passage that an article shares with
other pages stays in the article.

Where markup is unclear, repetition decides: on pages that mark no main part, and in parts
of an article whose class or id sounds like boilerplate, since "related-work" may well be
a section of the text. All pages of a host form one token stream, with their menus, headers,
footers and notices. Its suffixes are brought together by their first ``run_tokens`` tokens.
Equal ones are the long substrings that the host repeats. Those that several different pages
have are boilerplate; copies of one page count as one page, so an article stays under each
of its addresses. Only text in a clear main part is left out of the stream: it stays
whatever repeats it, and is no sign of boilerplate where another page quotes it. Repeated
blocks go whole. In a block with words of its own, a short repeated run is a quotation and
stays. Truncated suffixes cover the same tokens as a suffix array over the whole stream, but
no task has to hold a host.
"""

from __future__ import annotations

import hashlib
import html
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm import text_arrays as ta
from syncweave.session import cut_lineage, run_dir

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|"
                     r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
#: Elements whose content is no text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas", "xmp",
       "annotation", "annotation-xml"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "label", "fieldset"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that do not end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          # Formulas are part of their sentence.
          "math", "semantics", "mrow", "mi", "mn", "mo", "mtext", "mspace", "msup", "msub", "msubsup", "mfrac", "msqrt", "mroot", "mover",
          "munder", "munderover", "mstyle", "mpadded", "mfenced", "mtable", "mtr", "mtd", "menclose", "merror", "mphantom", "mmultiscripts",
          "annotation", "annotation-xml"}
#: Words in class, id or role that name boilerplate.
HINTS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
         "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
         "sponsored", "subscribe", "widget", "contentinfo", "complementary", "toolbar", "replies", "respond"}
_WORDS = re.compile(r"[a-z]+")
#: What reader comments are called. They are often articles of their own.
_COMMENTS = re.compile(r"(?:^|\s)(?:comment|disqus|replies|respond)")
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?:[\s=/]|\Z)|aria-hidden\s*=\s*[\"']?true)", re.I)
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
              "option": {"option"}}


def _boilerplate(name: str, attributes: str, inside_main: bool) -> int:
    """2 if the element is boilerplate by its name or holds comments, 1 by its other
    attributes, else 0."""
    # An article's own header holds its title.
    if name in BOILERPLATE and not (inside_main and name == "header"):
        return 2
    if not attributes or name in ("body", "html"):
        return 0
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key in ("class", "id") and _COMMENTS.search(value):
            return 2
        if name in MAIN:
            continue
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return 1
        named = HINTS.intersection(_WORDS.findall(value)) if key in ("class", "id", "role") else set()
        if named - ({"header"} if inside_main else set()):
            return 1
    return 0


def page_blocks(page: str | None) -> tuple[list[tuple[str, bool]], list[str]]:
    """Text blocks of a page in order, each with whether markup leaves it unclear, and the
    blocks that markup rules out.

    References are decoded, white space within a block becomes one space. Unclosed and
    misnested elements are read as browsers do, as far as blocks are concerned.
    """
    if not page:
        return [], []
    blocks: tuple[list[tuple[str, bool]], list[tuple[str, bool]]] = ([], [])
    ruled_out: list[str] = []
    # Open elements: name, inside boilerplate, inside main, unclear.
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, True)]
    text: list[str] = []
    other: list[str] = []
    at, end = 0, len(page)

    def close_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                blocks[stack[-1][2]].append((words, stack[-1][3]))
        if other:
            words = " ".join(html.unescape("".join(other)).split())
            other.clear()
            if words:
                ruled_out.append(words)

    while at < end:
        found = _MARKUP.search(page, at)
        (other if stack[-1][1] else text).append(page[at:found.start() if found else end])
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            if name not in INLINE:
                close_block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                # An inline end tag closes nothing beyond its block, no end tag leaves the main part by mistake.
                if name in INLINE and stack[depth][0] not in INLINE or stack[depth][0] in MAIN and name not in ("body", "html"):
                    break
            continue
        if name not in INLINE:
            close_block()
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        if name in VOID:
            continue
        if name in _CLOSED_BY and stack[-1][0] in _CLOSED_BY[name]:
            stack.pop()
        _, out, main, unclear = stack[-1]
        named = _boilerplate(name, found[3], main)
        if name in MAIN and not main and out == 1:
            out = 0  # a class such as "with-sidebar" around the main part
        if name in MAIN and not main and named < 2:
            unclear = False
        if main and named == 1 and not _HIDDEN.search(found[3]):
            named, unclear = 0, True
        stack.append((name, max(out, named), main or name in MAIN, unclear))
    close_block()
    if blocks[1]:
        return blocks[1], ruled_out + [words for words, _ in blocks[0]]
    return blocks[0], ruled_out


def _suffixes(texts: list[str], run_tokens: int) -> list[np.ndarray]:
    """Per text, the hash of the ``run_tokens`` tokens from each token on."""
    words, at = ta.word_hashes(*ta.column_bytes(pa.array(texts, pa.string())))
    found, starts = ta.shingle_hashes(words, at, run_tokens)
    # A text shorter than a run has none.
    return [found[low:high].view(np.int64) if n >= run_tokens else np.zeros(0, np.int64)
            for low, high, n in zip(starts[:-1], starts[1:], np.diff(at))]


def _stream(run_tokens: int):
    """Column function: what a page adds to the token stream of its host.

    ``page`` tells different texts apart, ``bare`` pages mark no main part. ``unclear`` has
    the suffix at each token of the page's text, NULL where the run is clear throughout, and
    is NULL itself if markup decides the whole page; ``ruled_out`` has those of the text that markup rules out.
    """

    @F.arrow_udf("struct<page: bigint, bare: boolean, unclear: array<bigint>, ruled_out: array<bigint>>")
    def stream(pages: pa.Array) -> pa.Array:
        parsed = [page_blocks(page.as_py()) for page in pages]
        texts = [" ".join(words for words, _ in blocks) for blocks, _ in parsed]
        doubted = [any(doubt for _, doubt in blocks) for blocks, _ in parsed]
        unclear = []
        own = _suffixes([text if doubt else "" for text, doubt in zip(texts, doubted)], run_tokens)
        for (blocks, _), doubt_left, suffixes in zip(parsed, doubted, own):
            if len(suffixes):
                doubts = np.repeat([doubt for _, doubt in blocks], [words.count(" ") + 1 for words, _ in blocks])
                before = np.concatenate([[0], np.cumsum(doubts)])
                unclear.append(pa.array(suffixes, mask=before[run_tokens:] == before[:-run_tokens]))
            else:
                unclear.append([] if doubt_left else None)
        ids = [int.from_bytes(hashlib.blake2b((text or " ".join(other)).encode(), digest_size=8).digest(), "big", signed=True)
               for text, (_, other) in zip(texts, parsed)]
        ruled_out = _suffixes([" ".join(other) for _, other in parsed], run_tokens)
        return pa.StructArray.from_arrays([
            pa.array(ids, pa.int64()), pa.array([d and all(doubt for _, doubt in blocks) for d, (blocks, _) in zip(doubted, parsed)], pa.bool_()),
            pa.array(unclear, pa.list_(pa.int64())), pa.array(ruled_out, pa.list_(pa.int64()))], ["page", "bare", "unclear", "ruled_out"])

    return stream


def _own_text(run_tokens: int, passage_tokens: int):
    """Column function: a page's blocks without the unclear ones that repeated suffixes cover,
    and without the covered runs of ``passage_tokens`` tokens or more inside other unclear ones."""

    @F.arrow_udf("string")
    def own(pages: pa.Array, repeated: pa.Array) -> pa.Array:
        texts = []
        for page, starts in zip(pages, repeated.to_pylist()):
            blocks, _ = page_blocks(page.as_py())
            covered = {at for start in starts or () for at in range(start, start + run_tokens)}
            kept, at = [], 0
            for block, doubted in blocks:
                if not covered or not doubted:
                    kept.append(block)
                    at += block.count(" ") + 1
                    continue
                tokens = block.split(" ")
                words: list[str] = []
                for again, run in groupby(enumerate(tokens, at), lambda token: token[0] in covered):
                    run = [token for _, token in run]
                    if not again or len(run) < min(passage_tokens, len(tokens)):
                        words += run
                at += len(tokens)
                if words:
                    kept.append(" ".join(words))
            texts.append("\n".join(kept))
        return pa.array(texts, pa.string())

    return own


def main_text(pages: DataFrame, run_tokens: int = 8, passage_tokens: int = 50, several: int = 3) -> DataFrame:
    """``page_id, url, text`` of every page: its main text, one block a line.

    NULL and empty pages, and pages without main text, have an empty text. Repeated
    rows stay; other columns are ignored. Pages without a host are one host.

    Where markup is unclear, a run of ``run_tokens`` tokens is boilerplate if
    ``several`` pages of the host with different texts have it. On a host with fewer unclear
    pages, all of these are enough, but at least two. It goes if it fills its block, or from
    ``passage_tokens`` tokens on; a page of nothing else is left empty.
    """
    address = F.xxhash64("url", "html").alias("address")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1)).alias("host")
    streams = cut_lineage(pages.select(address, host, _stream(run_tokens)("html").alias("stream")).select("address", "host", "stream.*"))
    # Hosts don't share runs.
    run = F.xxhash64("host", "suffix").alias("run")
    unclear = streams.select("address", "host", "page", F.posexplode("unclear").alias("at", "suffix")).where("suffix is not null").select(
        "address", "host", "page", "at", run)
    ruled_out = streams.select("host", "page", F.explode("ruled_out").alias("suffix")).select(run, "page", F.lit(False).alias("unclear"))
    repeated = (unclear.select("run", "page", F.lit(True).alias("unclear")).unionByName(ruled_out)
                .groupBy("run", "page").agg(F.bool_or("unclear").alias("unclear"))
                .groupBy("run").agg(F.count("page").alias("pages"), F.count_if("unclear").alias("unclear_pages")).where("pages > 1"))
    # Pages without a main part are measured by their like, if the host has any.
    alike = F.coalesce(F.nullif(F.count_if("bare"), F.lit(0)), F.count("page"))
    hosts = (streams.where("unclear is not null").groupBy("host", "page").agg(F.bool_and("bare").alias("bare"))
             .groupBy("host").agg(F.greatest(F.lit(2), F.least(F.lit(several), alike)).alias("enough")))
    starts = (unclear.join(repeated, "run").join(hosts, "host").where((F.col("pages") >= several) | (F.col("unclear_pages") >= F.col("enough")))
              .groupBy("address").agg(F.collect_set("at").alias("starts")))
    # Read back, the runs have a known size: few of them are sent to the pages, not the pages to them.
    folder = run_dir(pages.sparkSession, "repeated-runs")
    starts.write.parquet(folder)
    starts = pages.sparkSession.read.schema(starts.schema).parquet(folder)
    return pages.select("page_id", "url", "html", address).join(starts, "address", "left").select(
        "page_id", "url", _own_text(run_tokens, passage_tokens)("html", "starts").alias("text"))
