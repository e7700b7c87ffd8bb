"""The main text of web pages, told from the rest by the template that a host's pages share.

Tokens are containers (elements that hold others), told apart by their place among other
containers, and the texts between tags. Those with the same counts on the same pages form an
equivalence class. Classes on most pages of a host that hold a container are its template,
nested as the containers' places say. A text of such a class, a shop's name for example,
belongs to the template of a page where it stands in the order that the class has on the
host; a sentence that many articles merely share has no container of its own and stays text.
What the template leaves open are slots. Slots of menus, adverts and the like are dropped by
their names; where the template has an article, only its slots remain.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bondlens.llm.tables import broadcast_if_small, cut, without

# A tag's attributes: a quoted value may hold any sign, one that is never closed ends with the page.
ATTRIBUTES = r"""(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+"""
# What is never text, then one tag with its name and attributes. Unclosed ones end with the page.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)"
                    r"|<(script|style|noscript|template|iframe|svg|textarea|select|button|title)\b.*?(?:</\1\s*>|\Z)"
                    rf"|<(/?)([a-z][a-z0-9]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
CONTAINERS = set("html body main article section div nav header footer aside form ul ol dl table figure details "
                 "dialog menu".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
NEVER_MAIN = set("nav footer aside form dialog menu".split())
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
# Names in a container's class, id or role that tell it is not part of an article.
OTHER = re.compile(r"(?:^|[_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|"
                   r"contentinfo|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|"
                   r"promo|related|replies|share|sharing|sidebar|site-header|social|sponsored|subscribe|widget)"
                   r"(?:$|[_-])", re.I)
# An article by name may still be a reader's comment.
COMMENT = re.compile(r"^(?:comments?|reply|replies)(?:$|[_-])", re.I)
# Names that speak of what a container has or lacks, not of what it is.
STATE = re.compile(r"(?:has|have|no|non|not|with|without)[_-]", re.I)


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """Texts between block-level tags, each with the containers around it, outermost first.

    A container is its name, class and id. An end tag closes the innermost open container of
    its name and what is open inside it; one that closes nothing is ignored.
    """
    html, at, open_, text = html or "", 0, (), []
    for match in MARKUP.finditer(html):
        text.append(html[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name or name in INLINE:
            continue
        yield open_, "".join(text)
        text = []
        if name not in CONTAINERS:
            continue
        if not match[2]:
            if not match[4].endswith("/"):
                open_ += (" ".join([name, *sorted(map("".join, NAMED.findall(match[4])))]),)
        else:
            inner = next((n for n in range(len(open_) - 1, -1, -1) if open_[n].split(" ")[0] == name), None)
            open_ = open_ if inner is None else open_[:inner]
    text.append(html[at:])
    yield open_, "".join(text)


@lru_cache(maxsize=100_000)
def is_other(container: str) -> bool:
    """Whether a container holds menus, adverts, comments or the like. A page's own body never does."""
    name, _, named = container.partition(" ")
    if name in NEVER_MAIN or name in ("html", "body"):
        return name in NEVER_MAIN
    names = COMMENT if name in ("article", "main") else OTHER
    return any(names.search(word) for word in named.split() if not STATE.match(word))


def text_token(text: str) -> str:
    """What stands for a text among the places of a template, wherever on a page it is."""
    return f"={xxh64_intdigest(text):x}"


def in_order(texts: list[str], at: dict[str, int]) -> set[str]:
    """The most of ``texts``, a class in its host's order, that stand in this order on a page."""
    ends, chains = [], []
    for text in texts:
        if text in at:
            n = bisect_left(ends, at[text])
            chain = (text, chains[n - 1] if n else None)
            ends[n:n + 1], chains[n:n + 1] = [at[text]], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(html: str | None, places: set[str], classes: Iterable[list[str]]) -> str:
    """Texts of the remaining slots in page order, joined by one space; white space is one space.

    ``places`` are the template's containers, ``classes`` its texts, each class in order. A page
    that holds nothing but its template's texts keeps them.
    """
    article = {"article", "main"}
    found, inside, at = [], [], {}
    for n, (open_, text) in enumerate(blocks(html)):
        text = " ".join(unescape(text).split())
        if not text:
            continue
        at.setdefault(text_token(text), n)
        names = [container.split(" ")[0] for container in open_]
        first = next((n for n, name in enumerate(names) if name in article), None)
        # A page's own header is no text; an article's header holds its title.
        if any(map(is_other, open_)) or "header" in names[:first]:
            continue
        found.append(text)
        inside.append(first is not None and "/".join(open_[:first + 1]) in places)
    if any(inside):
        found = [text for text, own in zip(found, inside) if own]
    else:
        template = set().union(*(in_order(texts, at) for texts in classes))
        found = [text for text in found if text_token(text) not in template] or found
    return " ".join(found)


def host_templates(pages: DataFrame, share: float = 0.5, least_pages: int = 3) -> DataFrame:
    """Each ``host`` with its template: ``places`` of containers, and ``classes`` of texts in their usual order.

    Only tokens on over ``share`` of a host's pages count. Texts must be on ``least_pages`` too:
    one on two pages may be an article and its printed form.

    Vectors of counts are compared by their sums of page hashes times counts, which add
    up in any order: tasks send one row for each host and token, however many pages. So do
    the parts of a page before each text, by which the texts of a class are put in order.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pages_with, vectors, before_it = Counter(), Counter(), Counter()

        def rows():
            return pd.DataFrame([(host, place, n, (vectors[host, place] + (1 << 63)) % (1 << 64) - (1 << 63),
                                  before_it[host, place])
                                 for (host, place), n in pages_with.items()],
                                columns=["host", "place", "pages", "vector", "before"])

        for batch in batches:
            for host, url, html in zip(batch["host"], batch["url"], batch["html"]):
                page = xxh64_intdigest(f"{url}\n{html}")
                places, before, first = Counter({"": 1}), (), {}
                for at, (open_, text) in enumerate(blocks(html)):
                    if len(open_) > len(before):
                        places["/".join(open_)] += 1
                    before = open_
                    if text and not text.isspace():
                        token = text_token(" ".join(unescape(text).split()))
                        places[token] += 1
                        first.setdefault(token, at)
                for place, n in places.items():
                    pages_with[host, place] += 1
                    vectors[host, place] += page * n
                for place, n in first.items():
                    before_it[host, place] += 1_000_000 * n // (at + 1)
            if len(vectors) > 200_000:
                yield rows()
                pages_with, vectors, before_it = Counter(), Counter(), Counter()
        yield rows()

    places = (pages.select("host", "url", "html").mapInPandas(count, "host string, place string, pages long, vector long, before long")
              .groupBy("host", "place").agg(F.sum("pages").alias("pages"), F.sum("before").alias("before"),
                                            F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector")))
    places = cut(places.where(~F.col("place").startswith("=") | (F.col("pages") >= least_pages)))
    # The empty place stands on every page once, and so counts a host's pages.
    hosts = places.where("place = ''").select("host", F.col("pages").alias("all"))
    vector = F.expr("pmod(vector, 18446744073709551616BD)")
    classes = (places.join(broadcast_if_small(hosts, 100), "host").where(F.col("pages") > share * F.col("all"))
               .groupBy("host", "pages", vector.alias("vector"))
               .agg(F.array_sort(F.collect_list(F.struct("before", "place"))).alias("tokens")))
    tokens = F.col("tokens.place")
    classes = classes.select("host", F.filter(tokens, lambda t: ~t.startswith("=")).alias("places"),
                             F.filter(tokens, lambda t: t.startswith("=")).alias("texts"))
    # A class without a container has no place in the template.
    return (classes.where(F.size("places") > 0).groupBy("host")
            .agg(F.flatten(F.collect_list("places")).alias("places"),
                 F.collect_list(F.when(F.size("texts") > 0, F.col("texts"))).alias("classes")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html`` and any others) with ``text``, the page's article; ``html`` is left out.

    Character references are decoded and white space becomes one space. Null and empty
    pages have empty text; pages without a url share one template. An input column named
    ``text`` is replaced; ``_host`` and ``_template`` are names of its own and left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    templates = cut(host_templates(pages.select(host.alias("host"), "url", "html")))
    rows = without(pages, ["text", "_host", "_template"]).withColumn("_host", host)

    @F.pandas_udf("string")
    def extract(html: pd.Series, places: pd.Series, classes: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, set(() if own is None else own), () if texts is None else texts)
                          for page, own, texts in zip(html, places, classes)], dtype=object)

    template = templates.select(F.col("host").alias("_host"), F.struct("places", "classes").alias("_template"))
    joined = rows.join(broadcast_if_small(template, 1000), "_host", "left")
    return (joined.withColumn("text", extract("html", "_template.places", "_template.classes"))
            .drop("_host", "_template", "html"))
