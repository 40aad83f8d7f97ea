"""The main text of web pages, by deducing the template that pages of one host share.

Every container element and every block of text is a token. Tokens that occur equally often on
the same pages of a host form a class; classes that are frequent and large enough, nested from
the page's root on, are the host's template. What a template prints is not text of the page:
only its slots are, without those that hold menus, notices, comments and the like. An article or main
element is evidence, not proof: text in it must be shared more widely to count as template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_run_dir

#: A class needs so many pages, so many tokens, and this share of its host's pages.
LEAST_PAGES, LEAST_TOKENS, LEAST_SHARE = 3, 3, 0.1
#: Inside article and main elements a box with its text is enough, on more than this share of the
#: pages that have such an element.
MAIN_TOKENS, MAIN_SHARE = 2, 0.5

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<marks>(?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z!?][^<>]*(?:>|\Z)",
    re.I | re.S,
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold others and have an end tag, which only head, body and html may lack; only these nest.
CONTAINERS = frozenset("article aside body button details dialog div fieldset figure footer form header html head main nav ol section select table ul".split())
#: What can stand in a head; all else ends it, with or without its end tag.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
MAIN = frozenset({"article", "main"})
#: Elements that frame a page's text whatever their names, which often differ from page to page.
FRAMES = MAIN | {"html", "body"}
#: Elements, and words in another element's class, id or role, that mark what isn't main text.
FURNITURE = frozenset("aside button dialog footer head nav select".split())
#: A form is furniture too, unless it wraps the page: then it holds more than this share of the
#: page's text, and this many characters for each thing to fill in or press.
FORM_SHARE, FORM_TEXT = 0.5, 100
CONTROLS = frozenset("button input select".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav navbar"
    " navigation newsletter notice popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name: "user-comments" are comments, but what is named
#: "has-sidebar", "comments-open" or "content-sidebar-wrap" holds the text itself.
COMPANIONS = frozenset("area bar block box button buttons container inner item items links list post posts section site user wrap wrapper".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

TOKENS = "host string, page long, token long, main boolean, count long"
#: Tokens that every page has, and every page with text in an article or main element.
PAGE, MAIN_PAGE = 0, 1


class Block:
    """A block of text: its innermost container as a token, all but frames from the root on,
    whether one is furniture or a main element, the outermost form around it, and its text."""

    __slots__ = ("path", "furniture", "main", "form", "text", "token")

    def __init__(self, parent: int, path: tuple, furniture: bool, main: bool, form: int, text: str):
        self.path, self.furniture, self.main, self.form, self.text = path, furniture, main, form, text
        self.token = _token(parent, text)

    def printed_by(self, template: frozenset[int]) -> bool:
        return self.token in template and template.issuperset(self.path)


def _token(parent: int, name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode("utf-8", "replace"), parent & 0xFFFFFFFFFFFFFFFF) - (1 << 63)


def _names_furniture(name: str) -> bool:
    words = {word for word in re.split("[^a-z]+", name) if len(word) > 1}
    return not FURNITURE_WORDS.isdisjoint(words) and words <= FURNITURE_WORDS | COMPANIONS


def _is_furniture(tag: str, names: str, in_main: bool) -> bool:
    if tag in FRAMES:
        return False
    return tag in FURNITURE or (tag == "header" and not in_main) or any(map(_names_furniture, names.split()))


def blocks(page: str, containers: dict[tuple[int, bool], int] | None = None) -> list[Block]:
    """The blocks of text of a page in order, references decoded and white space made single.
    ``containers`` gets how often each container element occurs, by token and whether it is in
    a main element."""
    controls: list[int] = [0]  # of no form, the first form, the second one and so on
    found = list(_blocks(page, {} if containers is None else containers, controls))
    length = [0] * len(controls)
    for block in found:
        length[block.form] += 0 if block.furniture else len(block.text)
    for block in found:
        own = length[block.form]
        block.furniture = block.furniture or block.form > 0 and (own <= FORM_SHARE * sum(length) or own <= FORM_TEXT * controls[block.form])
    return found


def _blocks(page: str, containers: dict[tuple[int, bool], int], controls: list[int]) -> Iterator[Block]:
    stack: list[tuple[str, int, tuple, bool, bool, int]] = [("", 0, (), False, False, 0)]
    parts: list[str] = []
    at = 0
    for found in [*MARKUP.finditer(page), None]:
        parts.append(page[at : found.start() if found else len(page)])
        at = found.end() if found else at
        tag = (found["tag"] or "").lower() if found else "end"
        if stack[-1][0] == "head" and (parts[-1].strip() or (tag and not (found and found["end"]) and tag not in IN_HEAD)):
            stack.pop()
        if tag in CONTROLS and not found["end"]:
            controls[stack[-1][5]] += 1
        if not tag or tag in INLINE:
            continue
        if text := " ".join(html.unescape("".join(parts)).split()):
            yield Block(*stack[-1][1:], text)
        parts = []
        if tag not in CONTAINERS:
            continue
        if found["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), len(stack))
            del stack[depth:]
        else:
            _, parent, path, furniture, main, form = stack[-1]
            if tag == "form" and not form:
                form = len(controls)
                controls.append(0)
            names = " ".join(n.strip("\"'").lower() for n in NAMES.findall(found["marks"]))
            token = _token(parent, f"<{tag}>" if tag in FRAMES else f"<{tag} {re.sub('[0-9]+', '0', names)}>")
            containers[token, main] = containers.get((token, main), 0) + 1
            stack.append((tag, token, path if tag in FRAMES else (*path, token), furniture or _is_furniture(tag, names, main), main or tag in MAIN, form))


def _is_smaller_part(some: list[Block], rest: list[Block]) -> bool:
    return len(some) <= len(rest) or sum(len(b.text) for b in some) <= sum(len(b.text) for b in rest)


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The slots of a page that hold main text, joined by one space.

    The template decides inside article and main elements too, unless it would take the larger
    part of their text, by blocks and by length: such pages are near copies of each other. If all
    text outside furniture is template, it is kept. Where a host has no template, article and
    main elements stand for the page if they hold the larger part of its text.
    """
    slots = [b for b in blocks(page) if not b.furniture]
    inside = [b for b in slots if b.main]
    if template:
        printed = {id(b) for b in slots if b.printed_by(template)}
        if not _is_smaller_part([b for b in inside if id(b) in printed], [b for b in inside if id(b) not in printed]):
            printed.difference_update(map(id, inside))
        slots = [b for b in slots if id(b) not in printed] or slots
    elif 2 * sum(len(b.text) for b in inside) > sum(len(b.text) for b in slots):
        slots = inside
    return " ".join(b.text for b in slots)


def _host(url: str):
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the tokens of every host's template.

    Two tokens are in one class if the hashes of their pages and counts combine to the same value,
    so occurrences are combined before the shuffle and never listed. Repeated rows count once.
    """

    def tokens(batches):
        for batch in batches:
            rows: dict[str, list] = {"host": [], "page": [], "token": [], "main": [], "count": []}
            for host, page, text in zip(batch["host"].to_pylist(), batch["page"].to_pylist(), batch["html"]):
                counts: dict[tuple[int, bool], int] = {(PAGE, False): 1}
                for block in blocks(text.as_py() or "", counts):
                    if not block.furniture:
                        counts[block.token, block.main] = counts.get((block.token, block.main), 0) + 1
                        if block.main:
                            counts[MAIN_PAGE, False] = 1
                rows["host"] += [host] * len(counts)
                rows["page"] += [page] * len(counts)
                rows["token"] += [token for token, _ in counts]
                rows["main"] += [main for _, main in counts]
                rows["count"] += counts.values()
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("host", pa.string()), ("page", pa.int64()), ("token", pa.int64()), ("main", pa.bool_()), ("count", pa.int64())]))

    read = pages.select(_host("url").alias("host"), F.xxhash64("url", "page_id", "html").alias("page"), "html").where("host != ''")
    # Stored, so that Spark knows how few there are and leaves the pages where they lie.
    path = new_run_dir(pages.sparkSession, "repeated-pages")
    read.groupBy("page").count().where("count > 1").select("page").write.parquet(path)
    repeated = pages.sparkSession.read.parquet(path)
    read = read.join(repeated, "page", "left_anti").unionByName(read.join(repeated, "page", "left_semi").dropDuplicates(["page"])).select("host", "page", "html")
    occurrences = F.bit_xor(F.xxhash64("page", "count"))
    vectors = read.mapInArrow(tokens, TOKENS).groupBy("host", "token", "main").agg(F.count("*").alias("pages"), occurrences.alias("vector"))
    path = new_run_dir(pages.sparkSession, "occurrences")
    vectors.write.parquet(path)
    vectors = pages.sparkSession.read.parquet(path)
    classes = vectors.groupBy("host", "pages", "vector").agg(F.count("*").alias("tokens")).where((F.col("pages") >= LEAST_PAGES) & (F.col("tokens") >= MAIN_TOKENS))
    pages_with = {token: F.max(F.when(F.col("token") == token, F.col("pages"))) for token in (PAGE, MAIN_PAGE)}
    sizes = vectors.where(F.col("token").isin(*pages_with)).groupBy("host").agg(pages_with[PAGE].alias("all_pages"), pages_with[MAIN_PAGE].alias("main_pages"))
    inside = F.col("main") & (F.col("pages") > MAIN_SHARE * F.col("main_pages"))
    outside = ~F.col("main") & (F.col("pages") >= LEAST_SHARE * F.col("all_pages")) & (F.col("tokens") >= LEAST_TOKENS)
    valid = vectors.join(classes, ["host", "pages", "vector"]).join(sizes, "host").where(inside | outside)
    return valid.groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page, whole.

    Null and empty pages have an empty text; pages without a host in their url have no template;
    repeated rows stay; other columns are ignored. Templates are stored before they are joined,
    so that Spark sends them to all tasks if they are small and splits frequent hosts if not.
    """
    path = new_run_dir(pages.sparkSession, "templates")
    deduce_templates(pages).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path)

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "", frozenset(known.as_py() or ())) for page, known in zip(batch["html"], batch["template"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    read = pages.select(F.col("page_id").cast("long"), "url", "html", _host("url").alias("host"))
    return read.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, "page_id long, url string, text string")
