"""Main text of web pages, by wrappers learned from all pages of a host.

Pages of one host come from a few templates. Each page is read as a stream of
tags and text slots, in which repeated runs are folded into a group. Aligning
the streams of a host one after another gives its wrapper: an expression
without unions, where parts that some pages lack are optional and runs of any
length are repeated groups. The wrapper tells which containers of the host hold
the article; menus, notices, adverts, forms, comments and the like hold none.
Tasks build a wrapper for each host from their own pages and these are aligned
in turn, so no host's pages have to meet in one place.

A container whose own text stands word for word on nearly all pages of a host
is part of the template, whatever its name, and is left out. Pages with the same
texts count once, and a host needs ``LEAST_PAGES`` different ones to tell.

A missing or empty page has no text. A page that lacks the containers of its
host's wrapper is read by a wrapper of its own.
"""

from __future__ import annotations

import difflib
import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.urls import host_and_path
from ledgerline.llm.words import read
from ledgerline.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|button|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("html head body article main section div nav header footer aside form ul ol dl table figure".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
# Containers, and words in their class, id or role, that hold no article text.
ASIDE = frozenset("head nav header footer aside form".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
                        "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related respond "
                        "search share sharing sidebar social sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))
# A text is part of the template if it stands on this share of a host's different pages, and there are so many of these.
TEMPLATE_SHARE = 0.9
LEAST_PAGES = 3


def texts_in(page: str) -> Iterator[tuple[str, str, str, int]]:
    """(containers around it, what stands there, text, number of the innermost container) for every tag and text of a page.

    Scripts and comments are left out.
    """
    stack: list[str] = []
    numbers, opened = [0], 0
    for match in _TOKEN.finditer(page):
        closing, tag, rest, text = match.group(2), (match.group(3) or "").lower(), match.group(4), match.group(5)
        if text is not None:
            yield "/".join(stack), "#", text, numbers[-1]
        elif tag in CONTAINERS:
            if closing:
                names = [s.partition(".")[0] for s in stack]
                if tag in names:
                    del stack[len(names) - 1 - names[::-1].index(tag):]
            elif tag in ("body", "main") or tag == "article" and not replies(stack):  # these never stand in a menu that was left open
                while stack and aside(stack[-1]):
                    stack.pop()
            if not closing:
                # Themes note on these what the page has elsewhere (has-sidebar); only an article in another or in comments is a comment.
                plain = tag in ("html", "body", "main") or tag == "article" and not replies(stack)
                found = set() if plain else {w for m in _NAMES.finditer(rest or "") for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
                del numbers[len(stack) + 1:]
                stack.append(".".join([tag, *sorted(found & ASIDE_NAMES)]))
                opened += 1
                numbers.append(opened)
            del numbers[len(stack) + 1:]
            yield "/".join(stack), f"<{closing}{tag}>", "", numbers[-1]
        elif tag:
            yield "/".join(stack), " " if tag == "br" else "" if tag in INLINE else f"<{closing}{tag}>", "", numbers[-1]


def aside(container: str) -> bool:
    return "." in container or container in ASIDE


def replies(stack: list[str]) -> bool:
    """Whether an article that starts here answers another one."""
    return any(s.partition(".")[0] == "article" or {"comment", "comments"} & set(s.split(".")[1:]) for s in stack)


Wrapper = list[tuple[str, bool, bool]]  # tokens, whether some pages lack them, whether they repeat


def fold(tokens: list[str], longest: int = 8) -> Wrapper:
    """A page's tokens with runs that follow themselves folded into one repeated group."""
    items: Wrapper = [(t, False, False) for t in tokens]
    for size in range(1, longest + 1):
        out: Wrapper = []
        for item in items:
            out.append(item)
            keys = [i[0] for i in out[-2 * size:]]
            if len(keys) == 2 * size and keys[:size] == keys[size:] and (size == 1 or len(set(keys)) > 1):
                del out[-size:]
                out[-size:] = [(k, o, True) for k, o, _ in out[-size:]]
        items = out
    return items


def align(one: Wrapper, two: Wrapper) -> Wrapper:
    """The wrapper of all pages that either fits: what one of them lacks becomes optional."""
    out: Wrapper = []
    matcher = difflib.SequenceMatcher(None, [i[0] for i in one], [i[0] for i in two], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [(x[0], x[1] or y[1], x[2] or y[2]) for x, y in zip(one[a:b], two[c:d])]
        else:
            out += [(k, True, r) for k, _, r in one[a:b] + two[c:d]]
    return out


def page_wrapper(page: str) -> Wrapper:
    """One page as a wrapper: a slot for each run of text, named by the containers around it."""
    slots: list[str] = []
    for path, token, text, _ in texts_in(page):
        if token == "#" and text.strip():
            slots.append(f"{path}#")
        elif token.startswith("<"):
            slots.append(token)
    return fold(slots)


def article_slots(wrapper: Wrapper) -> list[str]:
    """Containers that hold the article: those in an article or main element if the host has any, else all but asides."""
    paths = {k[:-1] for k, *_ in wrapper if k.endswith("#")}
    open_paths = sorted(p for p in paths if not any(map(aside, p.split("/"))))
    return [p for p in open_paths if ARTICLE & set(p.split("/"))] or open_paths


def own_texts(tokens: Iterable[tuple[str, str, str, int]]) -> dict[int, int]:
    """A hash of the text right inside each container that may hold an article, by the container's number."""
    parts: dict[tuple[int, str], list[str]] = {}
    for path, token, text, number in tokens:
        if token == "#" and text.strip():
            parts.setdefault((number, path), []).append(text)
    return {number: int.from_bytes(hashlib.blake2b(f"{path} {' '.join(' '.join(texts).split())}".encode("utf-8", "replace"),
                                                   digest_size=8).digest(), "big", signed=True)
            for (number, path), texts in parts.items() if not any(map(aside, path.split("/")))}


def main_text(page: str, slots: set[str], template: set[int] = frozenset()) -> str:
    """Text of the containers ``slots`` that is not in the ``template``, one paragraph for each block."""
    blocks, now = [], []
    tokens = list(texts_in(page))
    fixed = {number for number, text in own_texts(tokens).items() if text in template} if template else ()
    for path, token, text, number in tokens:
        if token == "#" and path in slots and number not in fixed:
            now.append(text)
        elif token == " ":
            now.append(" ")
        elif token.startswith("<"):
            blocks.append("".join(now))
            now = []
    blocks.append("".join(now))
    return "\n\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(``host``, ``wrapper``) for every host of ``pages`` (``host``, ``html``)."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        seen: set[tuple[str, str]] = set()
        for batch in batches:
            for host, page in zip(*batch.columns):
                host, wrapper = host.as_py(), page_wrapper(page.as_py() or "")
                if (key := (host, json.dumps(wrapper))) not in seen:
                    seen.add(key)
                    known[host] = align(known[host], wrapper) if host in known else wrapper
            if len(seen) > 50_000:
                yield rows(known)
                known, seen = {}, set()
        yield rows(known)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = {}
            for row, (host, parts) in enumerate(zip(*batch.columns)):
                wrappers = [json.loads(p) for p in sorted(parts.as_py())]
                for wrapper in wrappers:
                    merged[row, host.as_py()] = align(merged[row, host.as_py()], wrapper) if (row, host.as_py()) in merged else wrapper
            yield pa.RecordBatch.from_pydict({"host": pa.array([k[1] for k in merged], pa.string()),
                                              "wrapper": pa.array([json.dumps(w) for w in merged.values()], pa.string())})

    def rows(known: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": pa.array(list(known), pa.string()),
                                           "wrapper": pa.array([json.dumps(w) for w in known.values()], pa.string())})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(learn, schema).withColumn("part", F.spark_partition_id())
    # First a few hundred tasks' wrappers of a host together, then what these give.
    some = parts.groupBy("host", F.floor(F.col("part") / 200).alias("part")).agg(F.collect_set("wrapper").alias("parts"))
    some = some.select("host", "parts").mapInArrow(merge, schema)
    return some.groupBy("host").agg(F.collect_set("wrapper").alias("parts")).mapInArrow(merge, schema)


def host_templates(pages: DataFrame) -> DataFrame:
    """(``host``, ``template``): hashes of the texts that nearly all different pages of a host have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, whole, texts = [], [], []
            for host, page in zip(*batch.columns):
                if found := sorted(set(own_texts(texts_in(page.as_py() or "")).values())):
                    hosts.append(host.as_py())
                    texts.append(found)
                    whole.append(hashlib.blake2b(repr(found).encode(), digest_size=16).hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(whole, pa.string()),
                                              pa.array(texts, pa.list_(pa.int64()))], ["host", "page", "texts"])

    different = pages.select("host", "html").mapInArrow(run, "host string, page string, texts array<long>").dropDuplicates(["host", "page"])
    # The page itself is counted as the text null.
    counts = (different.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "texts")).alias("text"))
                       .groupBy("host", "text").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_PAGES))
    counts = materialize(counts, "text-counts")
    totals = counts.filter(F.col("text").isNull()).select("host", F.col("n").alias("total"))
    return (counts.filter(F.col("text").isNotNull()).join(totals, "host").filter(F.col("n") >= TEMPLATE_SHARE * F.col("total"))
                  .groupBy("host").agg(F.collect_list("text").alias("template")))


def extract_text(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``url``, ``text``, ``n_chars``) of every row of ``pages``."""
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    wrappers = materialize(host_wrappers(pages).join(host_templates(pages), "host", "left"), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, set[str]] = {}
        for batch in batches:
            texts = []
            for page, wrapper, template in zip(*batch.columns[2:]):
                page, wrapper, template = page.as_py() or "", wrapper.as_py(), set(template.as_py() or ())
                if wrapper not in slots:
                    slots[wrapper] = set(article_slots(json.loads(wrapper or "[]")))
                texts.append(main_text(page, slots[wrapper], template)
                             or main_text(page, set(article_slots(page_wrapper(page))), template))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper", "template").mapInArrow(
        run, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, location, "pages"))
