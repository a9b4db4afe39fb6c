"""The main text of web pages: boosted trees over DOM nodes, then one consistent choice per page.

Every element gets the odds of lying in the article, from its tag, attribute
words, depth, text density and siblings.  Decoding keeps whole subtrees: on the way
down from the root a page enters the article at most once and leaves it for good.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.boosting import STEPS, BoostedTrees, fit_trees

# As browsers read them: a quote opens a value only after "=", and elsewhere ">" ends the tag.  A quote that never closes opens none.
_ATTRIBUTES = r"(?:\s+|/(?!>)|[^\s/>][^\s/>=]*+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))?)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)"
    r"|<(?P<raw>script|style|noscript|template|(?P<svg>svg)|iframe|textarea|select|title)(?=[\s/>])" + _ATTRIBUTES +
    r"(?:(?(svg)/>|(?!))|/?>.*?(?:</(?P=raw)\s*>|$))"  # of these, only svg can end at its own tag
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>" + _ATTRIBUTES + r")/?(?:>|$)", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
PARAGRAPH_ENDERS = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
                             "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split())
# An open element of the first kind ends where one of the second begins inside the third.
SELF_ENDING = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
               "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}

TAG_KINDS = [
    "article main", "section", "div", "p pre blockquote", "h1 h2 h3 h4 h5 h6", "ul ol dl menu", "li dt dd", "nav", "header",
    "footer", "aside", "form fieldset button input label", "table tbody thead tr td th", "a", "body html", "figure figcaption",
]
_KIND = {t: i + 1 for i, tags in enumerate(TAG_KINDS) for t in tags.split()}

# Words in class, id and role values, by what they tell of an element.
ATTRIBUTE_WORDS = [
    "article post entry story content main body text",
    "nav menu breadcrumb breadcrumbs navigation navbar pagination pager toc tabs",
    "header masthead banner top logo",
    "footer copyright colophon bottom legal",
    "sidebar side aside widget related recommended popular trending more rail",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "comment comments reply replies disqus discussion respond",
    "cookie cookies consent notice gdpr popup modal overlay alert newsletter subscribe signup",
    "form search login share social",
]
_WORD = {w: i for i, words in enumerate(ATTRIBUTE_WORDS) for w in words.split()}


@dataclass
class Page:
    """Elements in page order (0 is the root), and texts with the element and block each lies in."""

    tag: list[str] = field(default_factory=lambda: [""])
    words: list[int] = field(default_factory=lambda: [0])  # a bit for each list of attribute words
    parent: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page as browsers do where tags are left out, without scripts, styles and comments."""
    page, open_at, block, at = Page(), [0], 0, 0
    for token in _TOKEN.finditer(source):
        if token.start() > at:
            page.texts.append((open_at[-1], block, source[at:token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            if token["raw"] or token[0].startswith("<![CDATA["):
                block += token["raw"] is not None
            continue
        if tag not in INLINE:
            block += 1
        elif tag == "br":
            page.texts.append((open_at[-1], block, " "))
        if token["end"]:
            for i in range(len(open_at) - 1, 0, -1):
                if page.tag[open_at[i]] == tag:
                    del open_at[i:]
                    break
            continue
        if tag in VOID:
            continue
        if tag in PARAGRAPH_ENDERS:
            _close(page, open_at, ("p",), ("table", "td", "th", "button"))
        if tag in SELF_ENDING:
            ends, inside = SELF_ENDING[tag]
            _close(page, open_at, ends.split(), inside.split())
        marks = 0
        if token["attrs"]:
            for found in _ATTRIBUTE.finditer(token["attrs"]):
                for word in _PART.findall(found[1] or found[2] or found[3] or ""):
                    if word.lower() in _WORD:
                        marks |= 1 << _WORD[word.lower()]
        page.tag.append(tag)
        page.words.append(marks)
        page.parent.append(open_at[-1])
        if not token[0].endswith("/>"):
            open_at.append(len(page.tag) - 1)
    if at < len(source):
        page.texts.append((open_at[-1], block, source[at:]))
    return page


def _close(page: Page, open_at: list[int], tags, inside) -> None:
    for i in range(len(open_at) - 1, 0, -1):
        if page.tag[open_at[i]] in tags:
            del open_at[i:]
            return
        if page.tag[open_at[i]] in inside:
            return


def _level(values: np.ndarray) -> np.ndarray:
    """Sizes in doubling steps."""
    return np.minimum(STEPS - 1, np.log2(values + 1)).astype(np.uint8)


def _tenths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.minimum(10, 10 * part // np.maximum(whole, 1)).astype(np.uint8)


def node_features(pages: list[Page]) -> tuple[np.ndarray, np.ndarray]:
    """(a feature row for every element of all pages in turn, its number of characters outside deeper elements)."""
    parent, own, roots = [], [], []
    for page in pages:
        at, mine = len(parent), [0] * len(page.tag)
        for node, _, text in page.texts:
            mine[node] += len(text.strip())
        roots += [at] * len(mine)
        parent += [-1, *(at + p for p in page.parent[1:])]
        own += mine
    kinds = [_KIND.get(t, 0) for page in pages for t in page.tag]
    n, text, tags = len(own), own[:], [1] * len(own)
    linked = [o if k == _KIND["a"] else 0 for o, k in zip(own, kinds, strict=True)]
    marks = [w for page in pages for w in page.words]
    depth, around = [0] * n, marks[:]
    for i in range(n - 1, 0, -1):  # parents come before their children
        up = parent[i]
        if up >= 0:
            text[up] += text[i]
            tags[up] += tags[i]
            linked[up] += text[i] if kinds[i] == _KIND["a"] else linked[i]
    for i, up in enumerate(parent):
        if up >= 0:
            depth[i] = depth[up] + 1
            around[i] |= around[up]
    kind, bits, around, own_size = np.array(kinds), np.array(marks), np.array(around), np.array(own)
    text, tags, linked, depth = np.array(text), np.array(tags), np.array(linked), np.array(depth)
    up = np.where(np.array(parent) < 0, np.arange(n), parent)
    siblings = np.bincount(up, minlength=n)[up]
    _, which, alike = np.unique(up * 64 + kind, return_inverse=True, return_counts=True)
    inline = np.array([t in INLINE for page in pages for t in page.tag])
    groups = range(1, len(TAG_KINDS) + 1)
    columns = [kind == k for k in groups] + [kind[up] == k for k in groups]
    columns += [b >> k & 1 for b in (bits, around) for k in range(len(ATTRIBUTE_WORDS))]
    columns += [np.minimum(depth, STEPS - 1), _level(text), _level(text / tags), _tenths(linked, text), _tenths(text, text[np.array(roots)]),
                _tenths(text, text[up]), _level(siblings), _tenths(alike[which], siblings), inline, _level(own_size)]
    return np.stack(columns, 1).astype(np.uint8), own_size


def decode(page: Page, odds: np.ndarray, weight: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in the article such that none lies below one that was left out of it."""
    n, parent = len(page.tag), page.parent
    gain = (odds * weight).tolist()
    inside, outside = gain[:], [0.0] * n  # best sums below: this element in the article, or above or beside it
    for i in range(n - 1, 0, -1):
        up = parent[i]
        inside[up] += max(inside[i], 0.0)
        outside[up] += max(inside[i], outside[i])
    state = [0] * n  # 0: no article yet, 1: in it, 2: out of it again
    state[0] = int(inside[0] > outside[0])
    for i in range(1, n):
        up = state[parent[i]]
        state[i] = (int(inside[i] > outside[i]) if up == 0 else 1 if up == 1 and inside[i] > 0 else 2)
    return [x == 1 for x in state]


def join_blocks(page: Page, kept: list[bool]) -> str:
    """Texts of kept elements, white space folded inside blocks and one line for each block."""
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


# Elements that leave the article in pages with telling markup.  A header inside the article is its own, of whatever class.
OUTSIDE = frozenset("nav footer aside form button".split())
OUTSIDE_WORDS = 0b111111110  # every list of attribute words but the first


def marked_article(page: Page) -> np.ndarray | None:
    """Which elements lie in the article, where tags and attributes say so plainly; else None."""
    state = [0] * len(page.tag)
    for i in range(1, len(page.tag)):
        up = state[page.parent[i]]
        leaves = page.tag[i] in OUTSIDE or (page.words[i] & OUTSIDE_WORDS and not (up == 1 and page.tag[i] == "header"))
        state[i] = 2 if up == 2 or (up == 1 and leaves) else int(up == 1 or (page.tag[i] in ("article", "main") and not leaves))
    return np.array(state) == 1 if 1 in state else None


def redress(source: str, boilerplate: list[str], pick: np.random.Generator) -> str:
    """The page in another layout: other tags for its parts, and more parts around and inside the article.

    Their wording comes from menus and notices of the sampled pages.
    """
    def some() -> str:
        return html.escape(" ".join(pick.choice(boilerplate, pick.integers(1, 4))))

    extra = [f'<header class="site-header"><a href="/">{some()}</a></header>', f"<header><p>{some()}</p></header>",
             f'<aside><h3>{some()}</h3><ul><li><a href="/1">{some()}</a></li><li><a href="/2">{some()}</a></li></ul></aside>',
             f'<div class="sidebar"><h4>{some()}</h4><p>{some()}</p></div>', f'<div id="cookie-notice"><p>{some()}</p><button>OK</button></div>',
             f'<form action="/s"><label>{some()}</label><input name="q"><button>{some()}</button></form>',
             f'<div class="newsletter"><p>{some()}</p></div>', f"<div>{some()}</div>", f'<div><a href="/4">{some()}</a> <a href="/5">{some()}</a></div>']
    comments = f'<section class="comments"><h3>{some()}</h3><div class="comment"><p>{some()}</p><p>{some()}</p></div></section>'
    inner = [f'<div class="related"><a href="/3">{some()}</a></div>', f'<div class="share"><a href="#">{some()}</a></div>',
             f'<aside><p>{some()}</p></aside>', f'<div class="ad">{some()}</div>', comments]
    before, after = [*pick.choice(extra, 4)], [*pick.choice([*extra, comments], 4)]
    if pick.random() < 0.7:  # a frame around the article and some of what stands beside it
        before.insert(pick.integers(len(before) + 1), f'<div{pick.choice(["", " class=wrap", " id=page"])}>')
        after.insert(pick.integers(len(after) + 1), "</div>")
    page = re.sub(r"(<article\b[^>]*>)", lambda m: "".join(before) + m[1], source, count=1)
    # Lists, tables, quotes and headings belong to an article too.
    own = [f"<ul><li>{some()}<li>{some()}</ul>", f"<ol><li><p>{some()}</p></li><li>{some()}</li></ol>", f"<blockquote><p>{some()}</p></blockquote>",
           f"<table><tr><td>{some()}</td><td>{some()}</td></tr></table>", f"<h2>{some()}</h2><div><p>{some()}</p></div>",
           f'<p>{some()} <a href="/x">{some()}</a> {some()}</p>', f"<figure><img><figcaption>{some()}</figcaption></figure>"]
    page = re.sub(r"(</article>)", lambda m: "".join(pick.choice(own, 2)) + m[1], page, count=1)
    if pick.random() < 0.5:
        page = re.sub(r"(<h1\b[^>]*>).*?</h1>", lambda m: f"{m[1]}{some()}</h1>", page, count=1, flags=re.DOTALL)
    if pick.random() < 0.5:
        page = re.sub(r"(<article\b[^>]*>\s*)(<h1\b.*?</h1>)", lambda m: m[1] + pick.choice(HEADERS) + m[2] + "</header>", page, count=1, flags=re.DOTALL)
    page = re.sub(r"(</article>)", lambda m: "".join(pick.choice(inner, pick.integers(3))) + m[1] + "".join(after), page, count=1)
    return page


HEADERS = ["<header>", '<header class="entry-header">', '<header class="title">']
DISGUISES = [("div", ' class="post-content"'), ("div", ' id="content"'), ("div", ""), ("section", ' class="entry"'), ("main", "")]


def disguise(source: str, pick: np.random.Generator) -> str:
    """The page with a less telling element in the article's place; the order of elements stays."""
    tag, attributes = DISGUISES[pick.integers(len(DISGUISES))]
    source = re.sub(r"<article\b[^>]*>", f"<{tag}{attributes}>", source)
    return source.replace("</article>", f"</{tag}>")


def layouts(source: str, wording: list[str], pick: np.random.Generator) -> Iterator[tuple[Page, np.ndarray]]:
    """The page in several layouts, and which elements of each lie in the article.

    The article is marked plainly, stands in a less telling element, or has no
    element of its own: in the page as it is, in a redressed one, and in both with nothing beside it.
    """
    other = redress(source, wording, pick)
    alone = [f"<body>{found[0]}</body>" for page in (source, other) if (found := re.search(r"<article\b.*</article>", page, re.DOTALL))]
    for version in (source, other, *alone):
        marked = parse(version)
        inside = marked_article(marked)
        if inside is None:
            continue
        yield marked, inside
        hidden = parse(disguise(version, pick))
        bare = parse(re.sub(r"</?article\b[^>]*>", "", version))
        rest = inside[np.array(marked.tag) != "article"]
        yield from ((page, own) for page, own in ((hidden, inside), (bare, rest)) if len(page.tag) == len(own))


def train_extractor(pages: DataFrame, sample: int = 300, seed: int = 5) -> BoostedTrees:
    """Learn from at most ``sample`` different pages that mark their article plainly, each also in other layouts.

    Without such pages the trees are fitted to one built-in page.
    """
    marked = pages.select("html", F.xxhash64("html").alias("h"))
    plainly = "html ilike '%<article%</article>%'"
    # Only hashes are ranked, so that no more pages than the sample reach the driver, however many tasks there are.
    least = [r["h"] for r in marked.where(plainly).select("h").distinct().orderBy("h").limit(sample).collect()]
    rows = (marked.where(F.col("h") <= least[-1]).where(plainly).groupBy("h").agg(F.min("html").alias("html")).orderBy("h").collect()
            if least else [])
    sources = [r["html"] for r in rows] or ["<body><nav><a>Home</a></nav><article><h1>Title</h1><p>Some text of a page.</p></article></body>"]
    parsed = [parse(s) for s in sources]
    wording = [t.strip() for page in parsed for kept in [marked_article(page)] if kept is not None
               for node, _, t in page.texts if not kept[node] and t.strip()] or ["Home"]
    pick = np.random.default_rng(seed)
    shown, labels = zip(*(found for source in sources for found in layouts(source, wording, pick)), strict=True)
    return fit_trees(node_features(shown)[0], np.concatenate(labels).astype(float))


def extract(source: str, model: BoostedTrees) -> str:
    """The main text of one page."""
    return extract_all([source], model)[0]


def extract_all(sources: list[str | None], model: BoostedTrees) -> list[str]:
    pages = [parse(s or "") for s in sources]
    rows, own = node_features(pages)
    odds, weight = np.clip(model.log_odds(rows), -6, 6), np.sqrt(own) + 0.1
    ends = np.cumsum([len(p.tag) for p in pages])
    return [join_blocks(p, decode(p, odds[e - len(p.tag):e], weight[e - len(p.tag):e])) for p, e in zip(pages, ends, strict=True)]


def _extract(model: BoostedTrees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                texts = extract_all(batch.column("html").to_pylist(), model)
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return run


def main_texts(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html); a null page has an empty text."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInArrow(_extract(model), "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages, with trees fitted to a sample of them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_texts(pages, train_extractor(pages))
