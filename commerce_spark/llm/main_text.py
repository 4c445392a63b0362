"""Extract the main text of web pages with a style tree for each site.

The pages of a host share their layout. Merged by element path, their trees show which branches say
something new on each page and which repeat: the entropy of a branch's contents over the host's
pages is its importance. Unimportant branches are removed, as are elements that say what they are
(menus, headers, footers, adverts, forms, scripts, comments). Inside article and main elements each
text is a branch of its own: it goes if most of the host's articles share it and have little else
in common. What the versions of one article share is their own text and stays.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_spark.llm import hashing

#: A branch is judged once so many different pages of its host have it.
LEAST_PAGES, LEAST_IMPORTANCE = 5, 0.4
#: A text inside articles is layout if so large a share of the host's articles has it, and their other contents differ so much.
LEAST_SHARE, LEAST_VARIETY = 0.5, 0.6
#: Tasks that the pages of one host are dealt to.
SPREAD = 64
#: Stands for all articles of a host among its branches.
ARTICLES = "articles"

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "xmp"}
DROPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object", "canvas", "audio", "video"}
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HEAD = {"base", "link", "meta", "head"}
#: A class or id names an element's role if that comes last, whatever stands before it, or has only parts of an element behind
#: it: "user-comments" and "header-box" do, "has-header" and "header-story" tell something else.
_ROLE = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|(?:top|side|sub)?nav|navbar|navigation|menu|breadcrumbs?"
         r"|sidebar|header|footer|masthead|comments?|replies|disqus|share|sharing|social|related|pagination|search|login|adsbygoogle|outbrain|taboola)")
_PART = (r"(?:site|page|main|global|top|bottom|primary|secondary|list|items?|box|container|wrapper|wrap|inner|outer|content|body|bar|area|section|block|widget"
         r"|links?|buttons?|icons?|posts?|articles?|stories|form|signup|slot|unit|text|overlay|dialog|thread|media|law|respond|reply|[0-9]+)")
ROLES = re.compile(rf"(?<!\S)(?!(?:\S*[_-])?(?:has|no|with|without)[_-])(?:[^\s_-]+[_-]+)*{_ROLE}(?:[_-]+(?:{_ROLE}|{_PART}))*+(?!\S)", re.I)
MAIN = re.compile(r"\brole\s*=\s*[\"']?main\b", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_TAG = re.compile(r"<!--|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>")


def page_blocks(page: str) -> list[tuple[str, bool, str]]:
    """The text blocks of a page without elements that are named as something else: the path of the
    enclosing elements, whether an article or main element holds it, and the text."""
    blocks: list[tuple[str, bool, str]] = []
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, dropped, in the main element
    parts: list[str] = []
    at = 0

    def close_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())) and not (stack and stack[-1][2]):
            blocks.append((stack[-1][1] if stack else "", bool(stack) and stack[-1][3], text))
        parts.clear()

    while at < len(page):
        tag = _TAG.search(page, at)
        parts.append(page[at:tag.start() if tag else len(page)])
        # The end tag of a head may be left out: whatever a head can't hold ends it.
        if stack and stack[-1][0] == "head" and ("".join(parts).strip() or tag and tag[2] and not tag[1] and tag[2].lower() not in HEAD | RAW):
            stack.pop()
        if not tag:
            break
        at = tag.end()
        if tag[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in ("br", "td", "th", "img"):
            parts.append(" ")
        named = " ".join(filter(None, (x for m in _NAMES.finditer(tag[3]) for x in m.groups()))) if tag[3] and not closing else ""
        dropped = name in DROPPED or bool(named and name not in ("html", "body", "main", "article") and ROLES.search(named))
        if name not in BLOCKS and not dropped and not (closing and any(s[0] == name for s in stack)):
            continue
        close_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if stack and stack[-1][0] == name and name in ("p", "li", "tr", "dt", "dd"):
                stack.pop()
            _, path, above, main = stack[-1] if stack else ("", "", False, False)
            first = named.split()[0] if named else ""
            if len(path) > 400:  # deep branches stay apart
                path = "/" + hashlib.blake2b(path.encode(), digest_size=16).hexdigest()
            stack.append((name, f"{path}/{name}.{first}", name != "main" and (above or dropped),
                          main or name in ("article", "main") or bool(MAIN.search(tag[3]))))
    close_block()
    return blocks


def _in_article(path: str, text: str) -> str:
    """Names a text inside an article, wherever the article keeps it."""
    return hashlib.blake2b(f"{_element(path)} {text}".encode(), digest_size=8).hexdigest()


def _element(path: str) -> str:
    return path[path.rfind("/") + 1:].partition(".")[0]


def _sketches(texts: list[str]) -> np.ndarray:
    """The least hash of each text's runs of three words, or of its words if it has fewer."""
    found = [np.empty(0, np.uint64)]
    for _, data, bounds in hashing.blocks(pa.array(texts, pa.string())):
        least = np.full(len(bounds) - 1, np.iinfo(np.uint64).max)
        of, words = hashing.word_hashes(data, bounds, hashing.NOT_SPACE)
        grams = hashing.ngram_hashes(words, 3)
        whole = np.flatnonzero(of[:len(grams)] == of[2:][:len(grams)])
        np.minimum.at(least, of[whole], grams[whole])
        short = np.bincount(of, minlength=len(least))[of] < 3
        np.minimum.at(least, of[short], words[short])
        found.append(least)
    return np.concatenate(found)


def kept_blocks(blocks: list[tuple[str, bool, str]], removed: set[str]) -> list[str]:
    """The texts that remain without the removed branches: those of article and main elements, or else the others.
    A heading that repeats stays if the text below it does."""
    kept, below = [], False
    for path, inside, text in reversed(blocks):
        if inside:
            stays = _in_article(path, text) not in removed
            if stays or (below and re.fullmatch("h[1-6]", _element(path))):
                kept.append(text)
            below = stays
    return kept[::-1] or [text for path, inside, text in blocks if not inside and path not in removed]


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """By host, the paths whose contents hardly differ between its pages, and the texts that its articles share: host, branches.

    Importance is the entropy of a path's contents over the pages that have it, divided by its
    greatest possible value. Equal pages count once, so copies don't make a text look like layout.
    For a text inside articles, the same measure over what else these hold tells layout from versions of one article."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, keys, paths, texts = [], [], [], []
            for host, key, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own: dict[str, list[str]] = {}
                article: dict[str, str] = {}
                for path, main, text in page_blocks(page.as_py() or ""):
                    if main:
                        article[_in_article(path, text)] = text
                    else:
                        own.setdefault(path, []).append(text)
                contents = {path: "\n".join(t) for path, t in own.items()}
                if article:
                    sketches = _sketches(list(article.values()))
                    least = np.append(np.sort(sketches)[:2], 0)
                    contents |= {name: str(least[int(sketch == least[0])]) for name, sketch in zip(article, sketches)}
                    contents[ARTICLES] = ""
                hosts += [host] * len(contents)
                keys += [key] * len(contents)
                paths += contents
                texts += contents.values()
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.int64()), pa.array(paths, pa.string()),
                                              pa.array(texts, pa.string())], ["host", "page", "path", "content"])

    rows = pages.select(_host("url").alias("host"), F.xxhash64("html").alias("page"), F.col("html").cast("string"))
    contents = rows.mapInArrow(run, "host string, page long, path string, content string") \
        .select("host", "page", "path", F.xxhash64("content").alias("content")).distinct() \
        .groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    n, total = F.col("n"), F.sum("n")
    outside = F.col("path").startswith("/") | (F.col("path") == "")
    judged = contents.groupBy("host", "path").agg(total.alias("pages"), ((F.log(total) - F.sum(n * F.log(n)) / total) / F.log(total)).alias("importance")) \
        .where((F.col("pages") >= LEAST_PAGES) & ((F.col("path") == ARTICLES) | F.when(outside, F.col("importance") < LEAST_IMPORTANCE)
                                                  .otherwise(F.col("importance") >= LEAST_VARIETY))).checkpoint()
    articles = judged.where(F.col("path") == ARTICLES).select("host", F.col("pages").alias("articles"))
    return judged.where(F.col("path") != ARTICLES).join(articles, "host", "left") \
        .where(outside | (F.col("pages") >= LEAST_SHARE * F.col("articles"))) \
        .groupBy("host").agg(F.collect_set("path").alias("branches"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url and text.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line ends in page order. A page gives what its site's style tree leaves of its article
    and main elements, or of the whole page if that is nothing. Null and empty pages give an empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [zlib.compress(json.dumps(page_blocks(page.as_py() or ""), ensure_ascii=False).encode()) for page in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(blocks, pa.binary())], [*batch.schema.names[:4], "blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, branches in zip(batch.column(2), batch.column(3)):
                texts.append("\n".join(kept_blocks(json.loads(zlib.decompress(blocks.as_py())), set(branches.as_py() or ()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # One host may hold a large share of all pages, so its pages are spread over many tasks.
    rows = pages.select("page_id", "url", _host("url").alias("host"), F.pmod(F.xxhash64("html"), F.lit(SPREAD)).alias("part"),
                        F.col("html").cast("string").alias("html"))
    # Pages move to their site's branches as compressed blocks, which take far less room than their markup.
    rows = rows.mapInArrow(read, rows.drop("html").schema.add("blocks", "binary"))
    branches = unimportant_branches(pages).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    rows = rows.join(branches, ["host", "part"], "left").select("page_id", "url", "blocks", "branches")
    return rows.mapInArrow(run, rows.select("page_id", "url").schema.add("text", "string"))
