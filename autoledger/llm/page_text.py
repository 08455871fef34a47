"""Main text of web pages, by deducing each site's template from its pages.

A token is an element in its place (the chain of elements around it), or a
block of text outside any article. Tokens that occur equally often on every
page of a site share an occurrence vector and form a class. The class of
tokens found exactly once on each page is the site's template; elements of
other classes nest inside it. What varies between template elements are the
slots. The slot that holds all of the site's main text is extracted, without the
text that belongs to the template itself. Names are needed only for parts that
differ from page to page like the main text does: lists of related pages,
adverts, comments and the like.

Vectors are compared by sums of page hashes, so no task gathers a site's pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.session import shared_dir
from autoledger.sources.tables import read_table

#: Quotes enclose a value only after an equals sign; a tag that never ends takes the rest of the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that do not end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
#: Elements without content.
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements whose end tag may be left out: those that end where they start, and the elements around which this does not reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"})}
ENDS |= dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})) | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))
ENDS |= {"tr": ({"tr"}, {"table"})} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr"}, {"table"}))
#: Elements whose content is no markup, and is never shown as text.
RAW = frozenset("script style textarea title xmp".split())
#: Elements that are never part of a page's main text.
ASIDE = frozenset("""nav footer aside form head noscript template iframe object canvas svg select button dialog menu audio video""".split())
#: Words in a class, id or role that name such a part.
ASIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|sidebar|side-?bar"
    r"|widgets?|menu|nav\w*|breadcrumbs?|pagination|pager|share|sharing|social|related|recommend\w*|comments?\w*|respond|replies|disqus"
    r"|newsletter|subscri\w*|signup|login|search|footer|masthead|topbar|toolbar|complementary|contentinfo|skip-?link)(?:$|[^a-z])")
#: Class names such as ``has-sidebar``, which say what stands beside an element.
BESIDE = re.compile(r"(?<![\w-])(?:has|with|no|without)-[\w-]+")
#: Articles that are not the page's own.
OTHER_ARTICLES = re.compile(r"(?<![\w-])(?:comment|reply|related|promo|advert|sponsored|teaser)(?![a-z])")
#: Elements that mark the main text; a header inside one belongs to it.
MAIN = frozenset(["article", "main"])
#: A site's main text is what it marks so, with the headlines, if that is at least this part of its text; otherwise it is all text.
MARKED_FROM = 0.9
#: Templates are broadcast if they have up to this many sites and texts (some 40 bytes each); more are joined by shuffling.
BROADCAST_TOKENS = 200_000


class Place:
    """An open element: its name, its token, and whether it is an aside or in an article.

    The token stands for the chain of elements down to this one, at the same length for any depth.
    """

    __slots__ = ("around", "aside", "depth", "inside", "main", "tag", "token")

    def __init__(self, tag: str, attributes: str, around: Place | None):
        names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if attributes else ""
        self.tag = tag
        self.around = around
        self.depth = around.depth + 1 if around else 1
        self.token = xxhash.xxh3_128_hexdigest(f"{around.token if around else ''}/{tag} {re.sub(r'[0-9]+', '#', names)}")
        self.inside = False
        self.main = tag in MAIN or bool(around and around.main)
        named = tag not in ("html", "body") and bool((OTHER_ARTICLES if tag in MAIN else ASIDE_NAMES).search(BESIDE.sub("", names)))
        self.aside = bool(around and around.aside) or tag in ASIDE or named or tag == "header" and not self.main


def walk(page: str) -> Iterator[tuple[Place | None, str | None]]:
    """``(element, None)`` as each element opens and ``(element, text)`` for each block of text in it, in page order.

    End tags that are missing or match nothing are tolerated: an end tag closes
    everything opened since its start, and a paragraph ends where a block starts.
    """
    stack: list[Place] = []
    opened: Counter[str] = Counter()
    text: list[str] = []
    at, size = 0, len(page)

    def block() -> str:
        whole = " ".join(html.unescape("".join(text)).split())
        text.clear()
        return whole

    def close(start: int) -> None:
        opened.subtract(place.tag for place in stack[start:])
        del stack[start:]

    while at < size:
        tag = TAG.search(page, at)
        text.append(page[at : tag.start() if tag else size])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if name in RAW:
            if not tag[1]:
                end = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else size
            continue
        if whole := block():
            yield (stack[-1] if stack else None), whole
        if tag[1]:
            if opened[name]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == name))
        elif name not in VOID:
            if stack and stack[-1].tag == "p":
                close(len(stack) - 1)
            ended, around = ENDS.get(name, ((), ()))
            if any(opened[tag] for tag in ended):
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag in around:
                        break
                    if stack[i].tag in ended:
                        close(i)
                        break
            stack.append(Place(name, tag[3], stack[-1] if stack else None))
            opened[name] += 1
            yield stack[-1], None
    if whole := block():
        yield (stack[-1] if stack else None), whole


def text_token(block: str) -> str:
    return "=" + xxhash.xxh3_128_hexdigest(block)


def main_text(page: str | None, slot: str | None, template: set[str]) -> str:
    """Blocks inside the slot, joined by line ends; all of the page if it lacks the slot."""
    blocks, inside = [], []
    for place, text in walk(page or ""):
        if text is None:
            place.inside = place.token == slot or bool(place.around and place.around.inside)
            continue
        if place and place.aside:
            continue
        if template and not (place and place.main) and text_token(text) in template:
            continue
        blocks.append(text)
        if place and place.inside:
            inside.append(text)
    return "\n".join(inside or blocks)


def site(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)), F.lit(""))


COUNTS = ("pages", "times", "low", "high", "characters", "marked", "headlines")


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per site and token: pages, occurrences, the two page sums that stand for the vector, and characters inside.

    Of the characters, those in articles and those in headlines outside them are counted apart too.
    """
    for batch in batches:
        totals: dict[tuple[str, str, int], list[int]] = defaultdict(lambda: [0] * len(COUNTS))
        for host, page_hash, page in zip(*(batch[c].to_pylist() for c in ("site", "page", "html")), strict=True):
            # Occurrences, then characters: all, in articles, in headlines outside them.
            seen: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0] * 4)
            seen["", 0][0] = 1
            around: dict[tuple[str, int], tuple[str, int]] = {}
            for place, text in walk(page or ""):
                if place and place.aside:
                    continue
                element = (place.token, place.depth) if place else ("", 0)
                if text is None:
                    seen[element][0] += 1
                    around[element] = (place.around.token, place.around.depth) if place.around else ("", 0)
                    continue
                marked = bool(place and place.main)
                inside = seen[element]
                inside[1] += len(text)
                inside[2] += len(text) * marked
                inside[3] += len(text) * bool(place and place.tag == "h1" and not marked)
                if not marked:
                    same = seen[text_token(text), 0]
                    same[0] += 1
                    same[1] += len(text)
            # Elements come after those around them, so each is complete before it is added.
            for element, outer in reversed(around.items()):
                for i in (1, 2, 3):
                    seen[outer][i] += seen[element][i]
            for (token, depth), (times, *characters) in seen.items():
                total = totals[host, token, depth]
                for i, value in enumerate((1, times, times * (page_hash & 0x7FFFFFFF), times * (page_hash >> 32 & 0x7FFFFFFF), *characters)):
                    total[i] += value
        yield pa.RecordBatch.from_pydict(
            {name: pa.array([k[i] for k in totals], kind) for i, (name, kind) in enumerate((("site", pa.string()), ("token", pa.string()), ("depth", pa.int64())))}
            | {name: pa.array([v[i] for v in totals.values()], pa.int64()) for i, name in enumerate(COUNTS)})


def templates(pages: DataFrame) -> DataFrame:
    """Per site the element that holds its running text, and digests of text that is the same on every page.

    ``pages`` has ``site``, ``page`` (a hash) and ``html``. The slot is the
    innermost template element with all of the site's main text; a site without
    such an element has none. Pages that agree in nearly everything may be copies
    rather than share a frame. So equal text counts as template only if it is
    shorter than what differs, times the number of further pages that agree.
    """
    counted = pages.mapInArrow(count_tokens, "site string, token string, depth long, " + ", ".join(f"{c} long" for c in COUNTS))
    tokens = counted.groupBy("site", "token", "depth").agg(*[F.sum(c).alias(c) for c in COUNTS])
    tokens = tokens.where((F.col("pages") > 1) | ~F.col("token").startswith("=")).checkpoint()
    # The token '' occurs once on every page: its vector is that of the template.
    whole = tokens.where("token = ''").select("site", *[F.col(c).alias(f"_{c}") for c in COUNTS])
    constant = tokens.join(whole, "site").where("low = _low and high = _high and pages = _pages and times = pages and token <> ''")
    is_text = F.col("token").startswith("=")
    holds_all = F.when(F.col("_marked") >= MARKED_FROM * F.col("_characters"), F.expr("marked + headlines = _marked + _headlines")).otherwise(
        F.expr("characters = _characters"))
    slots = (constant.where(~is_text & holds_all)
             .groupBy("site").agg(F.max_by("token", F.struct("depth", "token")).alias("slot")))
    fixed = (constant.where(is_text)
             .groupBy("site", "_characters", "_pages").agg(F.collect_list("token").alias("fixed"), F.sum("characters").alias("equal"))
             .where("equal < (_characters - equal) * (_pages - 1)").select("site", "fixed"))
    return slots.join(fixed, "site", "full")


def with_main_text(pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each: blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes
    one space. A null or empty page gives an empty text. Pages without a
    readable URL are taken as one site. A column already called ``into`` is
    replaced; all others are kept.
    """
    shared_dir(pages.sparkSession)
    found = templates(pages.select(site(F.col(url)).alias("site"), F.xxhash64(url, page).alias("page"), F.col(page).alias("html"))).checkpoint()
    sites, texts = found.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(F.coalesce("fixed", F.array()))), F.lit(0))).first()
    found = found.select(F.col("site").alias("_site"), F.struct("slot", "fixed").alias("_template"))
    if sites + texts <= BROADCAST_TOKENS:
        found = F.broadcast(found)

    @F.arrow_udf("string")
    def extracted(page: pa.Array, slot: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), s.as_py(), set(f.as_py() or ())) for p, s, f in zip(page, slot, fixed, strict=True)], pa.string())

    # Rows travel as one struct, so their own columns may have any names.
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("_row"), site(F.col(url)).alias("_site"))
    joined = rows.join(found, "_site", "left")
    text = extracted(F.col("_row")[page], F.col("_template.slot"), F.col("_template.fixed"))
    return joined.select("_row", text.alias("_text")).select(
        *[F.col("_row")[c].alias(c) for c in pages.columns if c != into], F.col("_text").alias(into))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
