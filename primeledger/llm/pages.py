"""Main text of web pages, without what their elements or their whole site mark as furniture.

The pages of a host are merged into one style tree: its nodes are the paths of
elements, each with the ways it is built and the texts it holds over the site's
pages. A branch that looks and reads the same on nearly every page has an entropy
near 0; such unimportant branches are cut from each page. Elements that say what they
are, such as menus, adverts or comments, are cut on any site. What a page marks as its
article is never cut for being alike on other pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.llm.texts import sliced
from primeledger.llm.urls import url_parts
from primeledger.sources.writers import keep

#: A branch is judged on sites with at least this many different pages that have it.
MIN_PAGES = 8
#: Branches below this importance are cut: 0 is the same on all pages, 1 differs on each.
MIN_IMPORTANCE = 0.1

# Elements without closing tags.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
# Elements that never hold main text.
FURNITURE = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object script select "
                      "style svg template textarea title".split())
# Whole names in class, id and role attributes that mean furniture; part of a name, as in "no-sidebar", doesn't.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle author-box back-to-top breadcrumb-nav comment-form "
    "comment-list comment-respond comments-area comments-section cookie-banner cookie-bar cookie-consent cookie-notice "
    "disqus-thread login-form main-menu main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup "
    "page-footer post-navigation primary-menu related-articles related-posts share-buttons share-links side-bar "
    "site-footer site-header site-nav site-navigation skip-link social-icons social-links social-media social-share "
    "sub-menu top-bar top-nav widget-area".split())
# Those of elements whose articles are readers' answers to the page's own text.
ANSWER_NAMES = frozenset("comment comments comment-list comments-area comments-section disqus disqus-thread replies".split())
# Elements that a new one of the same group ends, and the containers that shield outer ones.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SHIELDS = frozenset("article aside body div footer form header main nav ol section table td th ul".split())


@dataclass(slots=True)
class Element:
    """An open element, with what its descendants need to know about all elements around them."""

    tag: str
    branch: int  # hash of the path of elements that leads here
    furniture: bool = False  # it or an element around it is furniture by its tag
    named: int = 0  # the innermost element around that is named as furniture
    article: int = 0  # the innermost article around
    block: Element | None = None  # itself, or for an element in a line of text the block around
    outside: int | None = None  # inside an article: the branch that holds the outermost one


class PageBlocks(HTMLParser):
    """Blocks of a page in order: (branch, text, inside furniture, inside an article).

    A name never makes furniture of the page's article or of what holds it, so names are
    judged when the whole page is read. Elements know only their nearest relevant
    ancestors, so time and memory are linear in the page however deep it is.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("", 0)
        self.root.block = self.root
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()  # of the open elements
        self.parents: dict[int, int] = {}  # each branch's, in order of appearance
        self.known: dict[tuple[int, str], int] = {}  # the branch of each style below a branch
        self.found: list[tuple[Element, str, Element]] = []  # block, text, innermost element
        self.articles: dict[int, tuple[str, int, int]] = {}  # each one's tag, named element around and article around
        self.around: dict[int, tuple[int, bool]] = {0: (0, False)}  # each named element's next one, and if in comments
        self.elements = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        spared = self._around_article()
        self.blocks = [(block.branch, text, inner.furniture or inner.named not in spared, bool(block.article))
                       for block, text, inner in self.found]

    def _around_article(self) -> set[int]:
        """The named elements that hold the page's article: the longest, if longer than all that would stay without it.

        Readers' comments are it only on a page that has nothing else.
        """
        sizes = dict.fromkeys(self.articles, 0)
        stay = {True: 0, False: 0}
        for block, text, inner in self.found:
            if not inner.furniture:
                if block.article and self.articles[block.article][1] == inner.named:
                    sizes[block.article] += len(text)
                stay[bool(block.article)] += 0 if inner.named else len(text)
        for number, (_, named, outer) in reversed(self.articles.items()):
            if outer and self.articles[outer][1] == named:
                sizes[outer] += sizes[number]
        stays, spared = stay[True] or stay[False], {0}
        for tag in ("article", "main"):
            longest = max((a for a, (t, named, _) in self.articles.items()
                           if t == tag and not (stays and self.around[named][1])), key=sizes.get, default=None)
            if longest is not None and sizes[longest] > stays:
                named = self.articles[longest][1]
                while named:
                    spared.add(named)
                    named = self.around[named][0]
        return spared

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            inner = self.open[-1] if self.open else self.root
            self.found.append((inner.block, text, inner))

    def _close(self, k: int) -> None:
        """Close the open elements from the ``k``-th on."""
        self.tags.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE or tag == "br":
            if tag == "br":
                self.text.append(" ")
                return
        else:
            self._end_block()
        if tag in VOID:
            return
        ended = CLOSES.get(tag, ())
        for k in range(len(self.open) - 1, -1, -1) if any(self.tags[t] for t in ended) else ():
            if self.open[k].tag in ended:
                self._close(k)
                break
            if self.open[k].tag in SHIELDS:
                break
        outer = self.open[-1] if self.open else self.root
        names = {k: (v or "") for k, v in attrs if k in ("class", "id", "role", "hidden")}
        style = ".".join([tag, *sorted(names.get("class", "").split())])
        branch = self.known.get((outer.branch, style))
        if branch is None:
            branch = self.known[outer.branch, style] = _hash([str(outer.branch), style])
            self.parents.setdefault(branch, outer.branch)
        new = Element(tag, branch, outer.furniture, outer.named, outer.article,
                      outer.block, outer.outside)
        new.furniture |= tag in FURNITURE or "hidden" in names or (tag == "header" and not outer.article)
        self.elements += 1
        if tag in ("article", "main"):
            self.articles[self.elements] = (tag, outer.named, outer.article)
            new.article = self.elements
            if outer.outside is None:
                new.outside = outer.branch
        elif tag not in ("html", "body"):
            own = " ".join(names.values()).lower().replace("_", "-").split()
            if not FURNITURE_NAMES.isdisjoint(own):
                answers = self.around[outer.named][1] or not ANSWER_NAMES.isdisjoint(own)
                self.around[self.elements] = (outer.named, answers)
                new.named = self.elements
        if (new.furniture or new.named) and self.text and tag in INLINE:
            self._end_block()
        if tag not in INLINE:
            new.block = new
        self.open.append(new)
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE or (self.open and (self.open[-1].furniture or self.open[-1].named)):
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1) if self.tags[tag] else ():
            if self.open[k].tag == tag:
                self._close(k)
                break
            if tag in INLINE and self.open[k].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def _main_blocks(blocks: list[tuple[int, str, bool, bool]]) -> list[tuple[int, str, bool, bool]]:
    """The article's blocks, or all where there is none, without furniture."""
    blocks = [b for b in blocks if not b[2]]
    return [b for b in blocks if b[3]] or blocks


def main_text(html: str | None, cut: set[int] = frozenset()) -> str:
    """The page's main blocks: the article's, or where there is none, all that are not on a cut branch."""
    page = PageBlocks(html or "")
    blocks = _main_blocks(page.blocks)
    if cut:
        gone = {0: False}
        for branch, parent in page.parents.items():  # parents come first
            gone[branch] = gone[parent] or branch in cut
        blocks = [b for b in blocks if b[3] or not gone[b[0]]]
    return "\n\n".join(b[1] for b in blocks)


def _branches(html: str) -> tuple[int, dict[int, tuple[int, int]]]:
    """A hash of the page's main text, and those of the build and of the texts of every branch outside its article.

    A branch's hashes are sums over its blocks, so each branch adds its own to the one around it.
    """
    page = PageBlocks(html)
    sums: dict[int, list[int]] = {}
    for (branch, text, furniture, _), (block, _, _) in zip(page.blocks, page.found):
        if not furniture:
            own = sums.setdefault(branch if block.outside is None else block.outside, [0, 0])
            own[0] += branch
            own[1] += _hash([text])
    for branch, parent in reversed(page.parents.items()):
        if branch in sums:
            around = sums.setdefault(parent, [0, 0])
            around[0] += sums[branch][0]
            around[1] += sums[branch][1]
    sums.pop(0, None)
    return (_hash([b[1] for b in _main_blocks(page.blocks)]),
            {branch: (_hash([str(build)]), _hash([str(texts)])) for branch, (build, texts) in sums.items()})


def _hash(parts: list[str]) -> int:
    digest = blake2b("\n".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, branches): the branches that are built alike and read alike on nearly all pages of the host.

    Pages with the same main text count once, whatever stands around it. ``pages`` has host and html.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            rows = [(h, page, branch, *hashes) for h, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
                    for page, branches in [_branches(html)] for branch, hashes in branches.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(
                    (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
                names=["host", "page", "branch", "build", "texts"])

    nodes = pages.where("html is not null").select("host", "html").mapInArrow(
        run, "host string, page long, branch long, build long, texts long").groupBy("host", "page", "branch").agg(
        F.min(F.struct("build", "texts")).alias("one")).select("host", "page", "branch", "one.build", "one.texts")

    def entropy(column: str) -> DataFrame:
        """Of the branch's variants, in the base of its number of pages."""
        n = F.sum("n")
        return (nodes.groupBy("host", "branch", column).agg(F.count("*").alias("n")).groupBy("host", "branch")
                .agg(n.alias("pages"), (1 - F.sum(F.col("n") * F.log("n")) / (n * F.log(n))).alias(column))
                .where(F.col("pages") >= MIN_PAGES))

    importance = F.greatest("build", "texts")
    return (entropy("build").join(entropy("texts").drop("pages"), ["host", "branch"])
            .where(importance < MIN_IMPORTANCE).groupBy("host").agg(F.collect_set("branch").alias("branches")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's id and url with its main ``text``: blocks joined by an empty line.

    One row per input row. Null and empty pages have an empty text; pages without a
    host are judged by their elements alone, as are the pages of small sites.
    """
    own = pages.select("page_id", "url", url_parts(F.col("url"))[0].alias("host"), "html")
    cuts = keep(unimportant_branches(own.where("host != ''")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            texts = [main_text(h, set(c or ())) for h, c in zip(batch["html"].to_pylist(), batch["branches"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (own.join(cuts, "host", "left").select("page_id", "url", "html", "branches")
            .mapInArrow(run, "page_id long, url string, text string"))
