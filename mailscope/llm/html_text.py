"""Main text of web pages, through templates learned from the pages of each host.

A template is a regular expression over tags without alternatives, as in Crescenzi
et al., "RoadRunner" (VLDB 2001). It starts as the tag stream of one page. Aligning
it with the next resolves each mismatch: an element that one side lacks becomes
optional, elements that recur or change places become a repeated group, and texts
that differ become a slot. The finished template shows which part of a host's pages
holds running text of their own, and the text of each page is read from there.

Templates of parts of a host align in any order, so tasks learn them side by side,
and they are put together a bounded number at a time.
"""

from __future__ import annotations

import functools
import html
import json
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.arrow import map_rows, record_batch
from mailscope.llm.url_rules import host_and_path
from mailscope.operators.graph import join_by_key
from mailscope.session import stored

# Elements whose content is no text of the page.
HIDDEN = "script|style|noscript|template|textarea|svg|math|iframe|object|canvas|audio|video|select|head"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<hidden>{HIDDEN})\b(?:[^>"']|"[^"]*"|'[^']*')*+>(?:.*?</(?P=hidden)\s*+>|.*\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-z!?][^>]*+>""",
    re.S | re.I | re.X,
)
# Elements inside a line of text. All others begin and end a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    meter output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that a new one of the same kind ends.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th")}
SIBLINGS |= {"td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# What an open paragraph may hold.
IN_PARAGRAPH = INLINE | VOID - {"hr"}

ASIDE_TAGS = frozenset("nav footer aside form button dialog menu fieldset input".split())
# Words in class, id and role of elements beside the text.
ASIDE_WORDS = re.compile(
    r"""(?:^|[^a-z])(?:nav|navigation|navbar|menu|breadcrumbs?|foot|footer|contentinfo|sidebar|aside|complementary
    |ads?|advert\w*|adsense|promo\w*|sponsor\w*|cookies?|consent|gdpr|notices?|alert|newsletter|subscribe|signup
    |login|share|sharing|social|related|recommended|comments?|respond|replies|disqus|popup|modal|overlay|search
    |pagination|pager|widget|toolbar|skip|hidden)(?![a-z])""",
    re.I | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
# Containers are told apart by words that a person wrote, not by numbered or generated ones.
CONTAINERS = frozenset("div section ul ol table td".split())
PLAIN_WORD = re.compile("[a-z]+(?:[-_][a-z]+)*")
MAX_DEPTH = 60

# Partial templates of a host that one task puts together.
FAN_IN = 64


@functools.lru_cache(maxsize=10_000)
def label(tag: str, attributes: str) -> str:
    """The element's name, for containers with the first plain word of their id or
    class, and with ``!`` if it stands beside the text by its name or attributes."""
    aside, word = tag in ASIDE_TAGS, ""
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if tag in CONTAINERS and name in ("class", "id") and not word:
            word = next((f".{w}" for w in value.split() if PLAIN_WORD.fullmatch(w)), "")
        aside |= name == "hidden" or (value == "true" if name == "aria-hidden" else bool(ASIDE_WORDS.search(value)))
    return f"{tag}{word}!" if aside and tag not in ("html", "body", "article", "main") else tag + word


def tokens(page: str | None) -> Iterator[tuple[str, str, int]]:
    """The page as a balanced stream: ("<", label, 0), (">", "", 0) and, for each block
    of text, ("#", text, characters in links). Character references are decoded,
    white space is one space."""
    open_: list[str] = []
    pieces: list[str] = []
    links = linked = at = 0
    page = page or ""

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield "#", text, min(linked, len(text))
        linked = 0

    def close(down_to: int) -> Iterator[tuple[str, str, int]]:
        yield from block()
        while len(open_) > down_to:
            open_.pop()
            yield ">", "", 0

    def last(*tags: str) -> int:
        """Place of the innermost open element with one of the names, or -1."""
        return next((i for i in range(len(open_) - 1, -1, -1) if open_[i] in tags), -1)

    for found in TOKEN.finditer(page):
        if found.start() > at:
            pieces.append(page[at : found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            if found["hidden"]:
                pieces.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links = int(not found["end"])
            elif tag == "br":
                pieces.append(" ")
            elif tag in ("span", "label") and not found["end"] and label(tag, found["attributes"]).endswith("!"):
                pieces.append(" ")
        elif found["end"]:
            place = last(tag)
            if place >= 0:
                yield from close(place)
        else:
            yield from block()
            links = 0
            if tag not in IN_PARAGRAPH and (place := last("p")) >= 0:
                yield from close(place)
            if tag in SIBLINGS and (place := last(*SIBLINGS[tag])) > last("ul", "ol", "dl", "table"):
                yield from close(place)
            if tag not in VOID and len(open_) < MAX_DEPTH:
                open_.append(tag)
                yield "<", label(tag, found["attributes"]), 0
    if at < len(page):
        pieces.append(page[at:])
    yield from close(0)


class Template:
    """An element of a template.

    ``groups`` are its children in order. A group has elements by label; with
    several, they occur in any order, repeatedly. ``pages`` counts the elements
    seen, ``text`` is the text that all of them share or None for a slot, and
    ``chars`` counts text outside links.
    """

    __slots__ = ("chars", "groups", "pages", "text")

    def __init__(self, pages: int = 1, text: str | None = "", chars: int = 0, groups: list | None = None):
        self.pages, self.text, self.chars = pages, text, chars
        self.groups: list[Group] = groups or []

    def dump(self) -> list:
        groups = [[g.optional, g.repeated, {k: t.dump() for k, t in g.members.items()}] for g in self.groups]
        return [self.pages, self.text, self.chars, groups]

    @classmethod
    def load(cls, values: list) -> Template:
        pages, text, chars, groups = values
        return cls(pages, text, chars, [Group({k: cls.load(t) for k, t in m.items()}, o, r) for o, r, m in groups])

    def __str__(self) -> str:
        """The template as a regular expression: ``?`` optional, ``+`` repeated, ``#`` a slot."""
        own = "#" if self.text is None else self.text
        return " ".join([own] * bool(own) + [str(g) for g in self.groups])


class Group:
    __slots__ = ("members", "optional", "repeated")

    def __init__(self, members: dict[str, Template], optional: bool = False, repeated: bool = False):
        self.members, self.optional, self.repeated = members, optional, repeated

    def __str__(self) -> str:
        inner = [f"{k}({t})" for k, t in sorted(self.members.items())]
        one = inner[0] if len(inner) == 1 else "(" + " ".join(f"{x}?" for x in inner) + ")"
        return one + "+" * self.repeated + "?" * self.optional


def align(a: Template, b: Template) -> Template:
    """One template for all pages that fit either."""
    groups: list[Group] = []
    rest = 0
    for group in a.groups:
        same = next((i for i in range(rest, len(b.groups)) if group.members.keys() & b.groups[i].members.keys()), -1)
        if same < 0:
            groups.append(Group(group.members, True, group.repeated))
            continue
        groups += [Group(g.members, True, g.repeated) for g in b.groups[rest:same]]
        other = b.groups[same]
        groups.append(
            _joined([group, other], group.optional or other.optional, group.repeated or other.repeated)
        )
        rest = same + 1
    groups += [Group(g.members, True, g.repeated) for g in b.groups[rest:]]
    return Template(a.pages + b.pages, a.text if a.text == b.text else None, a.chars + b.chars, folded(groups))


def _joined(groups: Iterable[Group], optional: bool, repeated: bool) -> Group:
    members: dict[str, Template] = {}
    for group in groups:
        for name, template in group.members.items():
            members[name] = align(members[name], template) if name in members else template
    return Group(members, optional, repeated or len(members) > 1)


def folded(groups: list[Group]) -> list[Group]:
    """The same children with each label in one group: what lies between two
    elements with the same label joins them in a repeated group."""
    out: list[Group] = []
    for group in groups:
        first = next((i for i, g in enumerate(out) if g.members.keys() & group.members.keys()), None)
        if first is None:
            out.append(group)
        else:
            between = [*out[first:], group]
            out[first:] = [_joined(between, all(g.optional for g in between), True)]
    return out


def page_template(page: str | None) -> Template:
    """The template of a single page."""
    root = Template()
    stack: list[tuple[str, Template]] = [("", root)]
    for kind, value, links in tokens(page):
        if kind == "<":
            stack.append((value, Template()))
        elif kind == ">":
            name, done = stack.pop()
            _append(stack[-1][1], name, done)
        else:
            text = value if len(value) <= 80 else f"{value[:60]}...{zlib.crc32(value.encode()):x}"
            _append(stack[-1][1], "#", Template(1, text, len(value) - links))
    return root


def _append(parent: Template, name: str, child: Template) -> None:
    parent.groups = folded([*parent.groups, Group({name: child})])


def _running(template: Template, name: str = "") -> int:
    """Characters outside links and outside what stands beside the text."""
    if name.endswith("!") or name == "header":
        return 0
    return template.chars + sum(_running(t, k) for g in template.groups for k, t in g.members.items())


def content_plan(template: Template) -> dict[str, list[str]]:
    """Where pages of the host have their text.

    ``marked``: paths of article elements, or else of main elements. ``dense``:
    for pages without those, the path of the innermost element that has nearly
    all running text. ``fixed``: paths below them of texts that all pages share.
    """
    marked: dict[str, list[str]] = {"article": [], "main": []}

    def visit(node: Template, path: str) -> None:
        for group in node.groups:
            for name, child in group.members.items():
                if name in marked:
                    marked[name].append(f"{path}/{name}")
                elif not name.endswith("!"):
                    visit(child, f"{path}/{name}")

    visit(template, "")
    node, dense = template, ""
    while True:
        inner = [(_running(t, k), k, t, g.repeated) for g in node.groups for k, t in g.members.items() if k != "#"]
        most, name, child, repeated = max(inner, key=lambda x: x[:2], default=(0, "", node, True))
        if repeated or 10 * most < 9 * _running(node) or not any(k != "#" for g in child.groups for k in g.members):
            break
        node, dense = child, f"{dense}/{name}"
    return {"marked": marked["article"] or marked["main"], "dense": [dense], "fixed": _fixed_texts(template)}


def _fixed_texts(template: Template, least_pages: int = 5) -> list[str]:
    """Paths of single plain containers whose text is the same on all of several pages,
    while another text beside them changes: buttons and captions of the template."""
    found = []

    def visit(node: Template, path: str) -> None:
        children = [(g, k, t) for g in node.groups for k, t in g.members.items()]
        changing = any(_has_slot(t) for _, _, t in children)
        for group, name, child in children:
            own = [t for g in child.groups for k, t in g.members.items()]
            if (
                changing
                and name.split(".")[0] in CONTAINERS
                and not group.repeated
                and child.pages >= least_pages
                and not _has_slot(child)
                and own
            ):
                found.append(f"{path}/{name}")
            elif name != "#":
                visit(child, f"{path}/{name}")

    visit(template, "")
    return found


def _has_slot(template: Template) -> bool:
    return template.text is None or any(_has_slot(t) for g in template.groups for t in g.members.values())


def main_text(page: str | None, plan: dict[str, list[str]]) -> str:
    """The blocks of the page's text, joined by line ends; empty if there is none."""
    stream = list(tokens(page))
    return _read(stream, set(plan["marked"]), set(plan["fixed"])) or _read(
        stream, set(plan["dense"]), set(plan["fixed"])
    )


def _read(stream: list, content: set[str], fixed: set[str]) -> str:
    path, blocks = [""], []
    inside = 1 if "" in content else 0
    left_out = 0
    for kind, value, _ in stream:
        if kind == "<":
            path.append(f"{path[-1]}/{value}")
            if left_out or value.endswith("!") or path[-1] in fixed or value == "header" and not inside:
                left_out += 1
            elif inside or path[-1] in content:
                inside += 1
        elif kind == ">":
            path.pop()
            if left_out:
                left_out -= 1
            elif inside:
                inside -= 1
        elif inside and not left_out:
            blocks.append(value)
    return "\n".join(blocks)


@functools.lru_cache(maxsize=1000)
def _plan(text: str) -> dict[str, list[str]]:
    return json.loads(text)


PARTS = "host string, template string"
PARTS_ARROW = pa.schema([("host", pa.string()), ("template", pa.string())])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One template for each host from a task's pages or partial templates."""
    known: dict[str, Template] = {}
    for batch in batches:
        whole = batch.schema.names[1] == "template"
        for host, value in zip(batch["host"], batch[1], strict=True):
            host, value = host.as_py(), value.as_py()
            new = Template.load(json.loads(value)) if whole else page_template(value)
            known[host] = align(known[host], new) if host in known else new
    for host, template in known.items():
        yield record_batch([(host, json.dumps(template.dump()))], PARTS_ARROW)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): one template for each host, learned from all of its pages.

    ``pages`` has columns host and html.
    """
    parts = stored(pages.select("host", "html").mapInArrow(_learn, PARTS), "templates")
    while True:
        most = parts.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            return parts
        # Each group gets about FAN_IN partial templates, or all that are left.
        groups = max(1, most // FAN_IN)
        dealt = parts.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        parts = stored(
            dealt.repartition("host", "part")
            .sortWithinPartitions("host", "part")
            .select("host", "template")
            .mapInArrow(_learn, PARTS),
            "templates",
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """Every page with its main text: columns page_id, url and text.

    The text is the article's, without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, comments and markup. White space inside a block is one
    space, and blocks stand in page order, joined by line ends. A null html or a
    page without text gives an empty text. Pages without a host share a template.
    Each row is read for itself, repeated ones too; other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    plans = stored(
        map_rows(
            host_templates(hosted),
            lambda host, template: [(host, json.dumps(content_plan(Template.load(json.loads(template)))))],
            "host string, plan string",
        ),
        "content-plans",
    )
    sizes = hosted.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    planned = join_by_key(hosted, plans.join(sizes, "host"), "host", "n_pages", hosted.count())
    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(
        planned.select("page_id", "url", "html", "plan"),
        lambda page_id, url, page, plan: [(page_id, url, main_text(page, _plan(plan)))],
        f"page_id {kind}, url string, text string",
    )
