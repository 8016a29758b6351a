"""Extract the main text of web pages by a consensus of each host's pages.

Pages of one host share a template. Every page scores its own containers by the running
text they hold; the scores are votes for the container's path of tags and classes, with
digits generalised. The path with the most votes on a host then says where the main text of
all its pages is. Where a container around it adds a title, a lead or other running text that
differs from page to page, the outermost such container is taken instead.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.session import broadcast_if_bounded, materialize

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>""")
_UNQUOTED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}  # dropped up to their end tag
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "mark", "q", "s", "samp", "small", "span", "strike",
           "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "ins", "del", "img"}
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "object", "head"}
# Words in a class, id or role that mark an element as something beside the article.
_ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
                "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
                "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
_FAVOUR = {"article": 3.0, "main": 2.0}
# Containers nested deeper than this count as part of the one at this depth; their texts stay.
DEEPEST = 64
# A container around the main text counts if it adds text on one in so many of the host's pages, so a few odd pages don't decide.
ADDS_ON_ONE_IN = 10


def _is_aside(tag: str, attributes: dict[str, str], path: str) -> tuple[bool, bool]:
    """Whether an element is beside the article, and whether that is certain whatever it holds."""
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(" ", ""):
        return True, True
    names = " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower()
    words = set(re.split(r"[^a-z]+", names))
    if tag == "header" and (">article" in path or ">main" in path):  # holds the article's title
        return False, False
    if tag in _ASIDE:
        return True, tag != "form"
    return tag not in {"html", "body", "main", "article"} and not _ASIDE_WORDS.isdisjoint(words), not _COMMENT_WORDS.isdisjoint(words)


def pieces(page: str) -> list[tuple[str, str, bool]]:
    """Texts outside menus, adverts and the like, in order, each with its container's path and whether it is a link.

    Block boundaries give a blank. Unclosed elements end with their container. An element that looks
    like a menu or form by its name stays if it holds most of the running text of a page that has no
    article elsewhere: a page can be one form, or its content can be named after a missing sidebar.
    The time taken grows with the page's length alone, however its tags are nested or broken.
    """
    found: list[tuple[str, str, bool, int]] = []
    stack: list[tuple[str, str, int, int]] = [("", "", 0, 0)]  # tag, path of the nearest container, its depth, nearest aside
    asides = [(0, False)]  # the aside around each, and whether it is certain
    sizes, opened = [0], Counter()
    at = start = 0
    last, last_comment, tags = page.rfind(">"), page.rfind("-->"), _TAG

    def add(text: str) -> None:
        if text:
            _, path, _, aside = stack[-1]
            found.append((path, text, opened["a"] > 0, aside))
            sizes[aside] += 0 if opened["a"] else len(text.strip())

    def close(depth: int) -> None:
        opened.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]

    while 0 <= (at := page.find("<", at)) < last:
        if page[at + 1] in "!?":
            comment = page.startswith("<!--", at) and at + 4 <= last_comment
            add(html.unescape(page[start:at]))
            at = start = page.find("-->", at + 4) + 3 if comment else page.find(">", at) + 1
            continue
        match = tags.match(page, at)
        if not match and tags is _TAG and page[at + 1: at + 3].lstrip("/")[:1].isalpha():
            tags = _UNQUOTED_TAG  # a quote that never ends: from here on quotes don't count
            match = tags.match(page, at)
        if not match:
            at += 1
            continue
        add(html.unescape(page[start:at]))
        at = start = match.end()
        tag = match[2].lower()
        if tag not in _INLINE:
            add(" ")
        if match[1]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = start = end.end() if end else len(page)
        elif tag not in _VOID and not match[3].endswith("/"):
            if tag not in _INLINE:  # a new block ends an open paragraph, and an item the item before it
                ends = {"p", tag} if tag in {"li", "dd", "dt", "tr", "td", "th", "option"} else {"p"}
                for i in range(len(stack) - 1, 0, -1) if any(opened[e] > 0 for e in ends) else ():
                    if stack[i][0] in ends:
                        close(i)
                        break
                    if stack[i][0] in _CONTAINERS | {"ul", "ol", "table"}:
                        break
            attributes = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(match[3])} if match[3].strip() else {}
            _, path, depth, aside = stack[-1]
            beside, certain = _is_aside(tag, attributes, path)
            if tag in _CONTAINERS and depth < DEEPEST:
                classes = "".join(sorted(f".{c}" for c in attributes.get("class", "").split()))
                path, depth = path + ">" + tag + re.sub(r"\d+", "#", classes), depth + 1
            if beside:
                asides.append((aside, certain))
                sizes.append(0)
                aside = len(asides) - 1
            stack.append((tag, path, depth, aside))
            opened[tag] += 1
    add(html.unescape(page[start:]))

    article = any(not aside and text.strip() and (">article" in path or ">main" in path) for path, text, _, aside in found)
    for i in range(len(asides) - 1, 0, -1):
        around, certain = asides[i]
        sizes[around] += 0 if certain else sizes[i]
    kept = [True]
    for (around, certain), size in zip(asides[1:], sizes[1:]):
        kept.append(kept[around] and not certain and not article and 2 * size > sizes[0])
    return [(path, text, link) for path, text, link, aside in found if kept[aside]]


def _tag(path: str) -> str:
    return re.split(r"[>.]", path[path.rfind(">"):])[1]


def container_scores(found: list[tuple[str, str, bool]]) -> Counter[str]:
    """Share of the page's running text per container path.

    A container gets nine tenths of what its children hold, so it wins over a child that lacks
    more than a tenth of the article.
    """
    scores: Counter[str] = Counter()
    for path, text, link in found:
        size = 0 if link else len(text.strip())
        while path and size:
            scores[path] += size * _FAVOUR.get(_tag(path), 1.0)
            path, size = path[: path.rfind(">")], size * 0.9
    total = sum(scores.values())
    return Counter({path: score / total for path, score in scores.items()})


def texts_around(found: list[tuple[str, str, bool]], path: str) -> list[tuple[str, str]]:
    """The running text at ``path``, then what each container around it adds, from the inside out; those that add none are left out.

    An article or main element holds the whole article, so nothing around it is looked at.
    """
    left = [(p, t.strip()) for p, t, link in found if not link and t.strip()]
    texts = []
    while path:
        own = "\n".join(t for p, t in left if p == path or p.startswith(f"{path}>"))
        if own:
            texts.append((path, own))
            left = [(p, t) for p, t in left if p != path and not p.startswith(f"{path}>")]
        if _tag(path) in _FAVOUR:
            break
        path = path[: path.rfind(">")]
    return texts


def _widest(paths: list[str]) -> str:
    """Of containers that add text, from the inside out, the last; the whole page only if no smaller one adds any."""
    smaller = [p for p in paths if _tag(p) not in {"html", "body"}]
    return (smaller if len(smaller) > 1 else paths)[-1]


def main_text(page: str | None, path: str | None) -> str:
    """The text under the containers at ``path``, or under the page's own best where it has none there."""
    found = pieces(page or "")
    inside = lambda own: [t for p, t, _ in found if p == own or p.startswith(f"{own}>")]
    text = " ".join("".join(inside(path)).split()) if path else ""
    if not text:
        best = max(container_scores(found).items(), key=lambda x: (x[1], x[0]), default=("", 0))[0]
        around = [p for p, _ in texts_around(found, best)]
        best = _widest(around) if around else best
        text = " ".join("".join(inside(best) if best else [t for _, t, _ in found]).split())
    return text


def _whole_articles(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Move each host's path up to the outermost container that adds to the article.

    Text that stays the same while the article changes belongs to the host's template and doesn't
    count. A host with a single article can't show that; there the whole page is the last choice.
    """
    spark = rows.sparkSession
    open_ = winners.where(~F.regexp_extract("path", r">([^>.]*)[^>]*$", 1).isin(*_FAVOUR))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, str], tuple[int, int, int]] = {}
            for host, path, page in zip(batch.host, batch.path, batch.html):
                texts = texts_around(pieces(page or ""), path)
                for at, text in texts if texts and texts[0][0] == path else []:
                    key = zlib.crc32(text.encode("utf-8", "replace"))
                    n, low, high = seen.get((host, at), (0, key, key))
                    seen[host, at] = n + 1, min(low, key), max(high, key)
            yield pd.DataFrame([(*k, *v) for k, v in seen.items()], columns=["host", "path", "pages", "low", "high"])

    own = rows.select("host", "html").join(broadcast_if_bounded(open_), "host")
    texts = own.mapInPandas(look, "host string, path string, pages long, low long, high long").groupBy("host", "path").agg(
        F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"))
    levels = texts.groupBy("host").agg(F.collect_list(F.struct(F.length("path").alias("length"), "path", "pages", "low", "high")).alias("levels"))
    inner = F.array_max("levels")
    adds = F.filter("levels", lambda x: (x["pages"] * ADDS_ON_ONE_IN >= inner["pages"]) & ((x["low"] != x["high"]) | (x["path"] == inner["path"])))
    smaller = F.filter("levels", lambda x: ~x["path"].rlike(">(html|body)[^>]*$"))
    single = F.when(F.size(smaller) > 1, smaller).otherwise(F.col("levels"))
    outer = levels.select("host", F.array_min(F.when(inner["low"] != inner["high"], adds).otherwise(single))["path"].alias("outer"))
    return materialize(winners.join(outer, "host", "left").select("host", F.coalesce("outer", "path").alias("path")), spark, "host_paths")


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per input row: ``page_id, url, text, n_chars`` and the host's ``path``.

    White space inside a text is one blank. A NULL or empty page has an empty text. Pages
    without a host in their url form one group. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("html"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            for own, page in zip(batch.host, batch.html):
                for path, score in container_scores(pieces(page or "")).items():
                    votes[own, path] += score
            yield pd.DataFrame([(*key, score) for key, score in votes.items()], columns=["host", "path", "votes"])

    votes = rows.select("host", "html").mapInPandas(vote, "host string, path string, votes double").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = votes.groupBy("host").agg(F.max(F.struct(F.round("votes", 6).alias("votes"), "path")).alias("best")).select("host", F.col("best.path").alias("path"))
    winners = _whole_articles(rows, materialize(winners, pages.sparkSession, "host_paths"))

    @F.pandas_udf("string")
    def extract(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(texts, paths)], dtype=object)

    return (rows.join(broadcast_if_bounded(winners), "host", "left").select("page_id", "url", extract.asNondeterministic()("html", "path").alias("text"), "path")
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "path"))
