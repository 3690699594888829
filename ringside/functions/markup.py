"""Lenient HTML reading and CSS selector matching for use inside Spark tasks.

This module is the only place where page bodies are touched by Python. It turns
one HTML string into plain values (element text and attribute values) that
Spark expressions then clean, validate and reshape. It depends only on the
standard library and pyarrow, so it can be shipped to executors by value.

Reading rules, chosen to mirror a forgiving DOM builder:

* no implied tags are inserted; void elements close at once;
* an end tag closes back to its nearest open element of that name, or is
  ignored when none is open; elements left open close at the end;
* entities are decoded; comments, doctype, scripts and styles never
  contribute text.

Selectors support tag names, ``*``, ``.class`` (whole class tokens), ``#id``,
``[attr]``, ``[attr=value]``, ``:nth-child(n)``, ``:nth-of-type(n)``, and the
descendant and ``>`` child combinators.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


# Start tags that a task remembers, and how long one may be.
KNOWN_TAGS = 4096
KNOWN_LENGTH = 400

_ATTRIBUTE = r"""([^\s"'<>/=\x00]+)(?:=(?:"([^"]*)"|'([^']*)'|([^\s"'<>=`]*[^\s"'<>=`/](?=[\s>]|\Z))))?"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_START_TAG = re.compile(rf"<([a-zA-Z][a-zA-Z0-9-]*)((?:[ \t\r\n\f]+{_ATTRIBUTE})*)[ \t\r\n\f]*(/?)>")
_END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9-]*)[ \t\r\n\f]*>")
_COMMENT = r"<!--(?!-?>)[^-]*+(?:-[^-]++)*+-->"
_SILENT = re.compile(rf"{_COMMENT}|<!(?i:doctype)[^<>]*>")
# One piece of markup: a comment, a script or style with its content, or a tag.
_MARKUP = re.compile(
    rf"({_COMMENT}"
    r"|<(?:script|style)(?=[\s>])[^<>/]*+(?:/[^<>/]++)*+>[^<]*+(?:<(?:[^</]|/(?!(?i:script|style))[a-zA-Z][a-zA-Z0-9]*+>)[^<]*+)*+</(?:script|style)>"
    r"""|<[^<>"']*+(?:"[^"]*+"[^<>"']*+|'[^']*+'[^<>"']*+)*+>)"""
)


class Element:
    """What a start tag says; elements that are written alike share one."""

    __slots__ = ("tag", "attrs", "classes", "empty", "keys")

    def __init__(self, tag: str, attrs: dict, empty: bool):
        self.tag, self.attrs, self.empty = tag, attrs, empty
        self.classes = frozenset(attrs.get("class", "").split())
        self.keys = (tag, *(f".{name}" for name in self.classes))


class KnownMarkup(dict):
    """What each piece of markup means: an ``Element``, the name that an end tag
    closes, '' for what says nothing, or None if it is not plainly written."""

    def __missing__(self, markup: str):
        meaning = self.read(markup)
        if len(markup) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_TAGS:
                self.clear()
            self[markup] = meaning
        return meaning

    @staticmethod
    def read(markup: str) -> Element | str | None:
        if markup.startswith("</"):
            end = _END_TAG.fullmatch(markup)
            return end and end[1].lower()
        if markup.startswith("<!"):
            return "" if _SILENT.fullmatch(markup) else None
        start = _START_TAG.match(markup)
        if not start:
            return None
        tag, whole = start[1].lower(), start.end() == len(markup)
        # A script or style comes with its content and its own end tag, any other tag alone.
        if whole == (tag in RAW_TEXT_TAGS) or not (whole or markup.endswith(f"</{tag}>")) or (start[7] and not whole):
            return None
        attrs = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTES.findall(start[2])}
        return Element(tag, attrs, not whole or bool(start[7]) or tag in VOID_TAGS)


_known = KnownMarkup()


class Document:
    """A parsed page: parallel lists indexed by node number in document order.

    Node 0 is the document root. ``first_chunk``/``end_chunk`` bound the text
    chunks under a node and ``last`` is the number of its last descendant.
    """

    __slots__ = ("nodes", "parent", "first_chunk", "end_chunk", "last", "chunks", "places", "escaped")

    def __init__(self):
        self.nodes = [Element("", {}, False)]
        self.parent = [-1]
        self.first_chunk = [0]
        self.end_chunk = [0]
        self.last = [0]
        self.chunks = []
        self.places = None
        self.escaped = False  # whether the chunks still hold their entities

    def text(self, node: int) -> str:
        chunks = self.chunks[self.first_chunk[node]:self.end_chunk[node]]
        text = "".join(chunks)
        return "".join(map(unescape, chunks)) if self.escaped and "&" in text else text

    def under(self, scope: int, key: str | None):
        """Nodes under ``scope`` with a tag or ``.class``, or all, in document order."""
        if key is None:
            return range(scope + 1, self.last[scope] + 1)
        if self.places is None:
            self.places = defaultdict(list)
            for node, element in enumerate(self.nodes):
                for name in element.keys:
                    self.places[name].append(node)
        nodes = self.places.get(key, ())
        first = bisect_right(nodes, scope)
        return nodes[first:bisect_right(nodes, self.last[scope], first)]

    def is_nth(self, node: int, n: int, tag: str | None = None) -> bool:
        """Whether ``node`` is the ``n``-th child of its parent, or the ``n``-th with this tag."""
        child = self.parent[node] + 1
        while child < node and n > 0:
            n -= tag is None or self.nodes[child].tag == tag
            child = self.last[child] + 1
        return child == node and n == 1

    def __len__(self):
        return len(self.nodes)


class _Builder(HTMLParser):
    """Reads any page, however it is written."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = Document()
        self.stack = [0]

    def handle_starttag(self, tag, attrs):
        doc = self.doc
        node = len(doc.nodes)
        doc.nodes.append(Element(tag, {name: "" if value is None else value for name, value in attrs}, tag in VOID_TAGS))
        doc.parent.append(self.stack[-1])
        doc.first_chunk.append(len(doc.chunks))
        doc.end_chunk.append(len(doc.chunks))
        doc.last.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close(len(self.stack) - 1)

    def handle_endtag(self, tag):
        nodes = self.doc.nodes
        for depth in range(len(self.stack) - 1, 0, -1):
            if nodes[self.stack[depth]].tag == tag:
                self._close(depth)
                return

    def _close(self, depth):
        doc = self.doc
        end = len(doc.chunks)
        last = len(doc.nodes) - 1
        while len(self.stack) > depth:
            node = self.stack.pop()
            doc.end_chunk[node] = end
            doc.last[node] = last

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` sections as browsers do, whatever their name."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        if self.doc.nodes[self.stack[-1]].tag not in RAW_TEXT_TAGS:
            self.doc.chunks.append(data)

    def finish(self) -> Document:
        self.close()
        self._close(0)
        return self.doc


def parse_any(html: str) -> Document:
    """The document of any page, by the standard library's tolerant reader."""
    builder = _Builder()
    builder.feed(html)
    return builder.finish()


def parse_plain(html: str) -> Document | None:
    """The same document, found much faster, or None for a page that is not plainly written.

    A page is cut at its markup. What a piece of markup means is remembered,
    as pages repeat most of their tags.
    """
    pieces = _MARKUP.split(html)
    chunks = pieces[::2]
    if "<" in "".join(chunks):
        return None
    doc = Document()
    doc.chunks, doc.escaped = chunks, True
    nodes, parent, first_chunk, end_chunk, last = doc.nodes, doc.parent, doc.first_chunk, doc.end_chunk, doc.last
    stack, names = [0], [""]
    for at, markup in enumerate(pieces[1::2], 1):
        meaning = _known[markup]
        if meaning.__class__ is Element:
            node = len(nodes)
            nodes.append(meaning)
            parent.append(stack[-1])
            first_chunk.append(at)
            end_chunk.append(at)
            last.append(node)
            if not meaning.empty:
                stack.append(node)
                names.append(meaning.tag)
        elif meaning is None:
            return None
        elif meaning and meaning in names:
            node = name = None
            while name != meaning:
                node, name = stack.pop(), names.pop()
                end_chunk[node] = at
                last[node] = len(nodes) - 1
    for node in stack:
        end_chunk[node] = len(chunks)
        last[node] = len(nodes) - 1
    return doc


def parse_html(html: str) -> Document:
    return parse_plain(html or "") or parse_any(html)


@dataclass(frozen=True)
class Compound:
    tag: str | None = None
    classes: frozenset = frozenset()
    ident: str | None = None
    attrs: tuple = ()
    nth_child: int | None = None
    nth_of_type: int | None = None
    key: str | None = None  # a class or else the tag, by which a document finds its nodes
    only_key: bool = False  # nothing else is asked for


_TOKEN = re.compile(
    r"\s*(>)\s*|(\s+)|([a-zA-Z][a-zA-Z0-9-]*|\*)|\.([-\w]+)|#([-\w]+)"
    r"|\[\s*([-\w]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([-\w]+))\s*)?\]"
    r"|:(nth-child|nth-of-type)\(\s*(\d+)\s*\)"
)


def parse_selector(selector: str) -> tuple:
    """Parse a selector into ``((combinator, Compound), ...)``, left to right.

    The combinator of the first compound is ``None``; later ones are ``" "``
    (descendant) or ``">"`` (child).
    """
    text = selector.strip()
    if not text:
        raise ValueError("empty selector")
    parts = []
    current = {}
    combinator = None
    pos = 0
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector at {pos}: {selector!r}")
        pos = m.end()
        child, space, tag, cls, ident, attr, v1, v2, v3, pseudo, number = m.groups()
        if child or space:
            if not current:
                if child and parts:
                    combinator = ">"
                    continue
                raise ValueError(f"dangling combinator in {selector!r}")
            parts.append((combinator, _compound(current)))
            current = {}
            combinator = ">" if child else " "
            continue
        if tag:
            current["tag"] = None if tag == "*" else tag.lower()
        elif cls:
            current.setdefault("classes", set()).add(cls)
        elif ident:
            current["ident"] = ident
        elif attr:
            value = next((v for v in (v1, v2, v3) if v is not None), None)
            current.setdefault("attrs", []).append((attr.lower(), value))
        elif pseudo:
            current[pseudo.replace("-", "_")] = int(number)
    if not current:
        raise ValueError(f"dangling combinator in {selector!r}")
    parts.append((combinator, _compound(current)))
    return tuple(parts)


def _compound(spec: dict) -> Compound:
    classes = sorted(spec.get("classes", ()))
    return Compound(
        key=f".{classes[-1]}" if classes else spec.get("tag"),
        only_key=len(spec) == 1 and (len(classes) == 1 or "tag" in spec),
        tag=spec.get("tag"),
        classes=frozenset(spec.get("classes", ())),
        ident=spec.get("ident"),
        attrs=tuple(spec.get("attrs", ())),
        nth_child=spec.get("nth_child"),
        nth_of_type=spec.get("nth_of_type"),
    )


def _matches_compound(doc: Document, node: int, c: Compound) -> bool:
    element = doc.nodes[node]
    if c.tag is not None and element.tag != c.tag:
        return False
    if c.classes and not c.classes <= element.classes:
        return False
    if c.ident is not None and element.attrs.get("id") != c.ident:
        return False
    for name, value in c.attrs:
        if name not in element.attrs or (value is not None and element.attrs[name] != value):
            return False
    if c.nth_child is not None and not doc.is_nth(node, c.nth_child):
        return False
    return c.nth_of_type is None or doc.is_nth(node, c.nth_of_type, element.tag)


def _matches_above(doc: Document, node: int, parts: tuple, k: int, known: dict) -> bool:
    """Whether the parents of ``node`` match the first ``k`` parts.

    ``known`` remembers the answers, as many elements share their parents.
    """
    up = doc.parent[node]
    if k == 0 or up <= 0:
        return k == 0
    found = known.get((up, k))
    if found is None:
        found = _matches_compound(doc, up, parts[k - 1][1]) and _matches_above(doc, up, parts, k - 1, known)
        if not found and parts[k][0] != ">":
            found = _matches_above(doc, up, parts, k, known)
        known[up, k] = found
    return found


def select(doc: Document, parts: tuple, scope: int = 0, first: bool = False, most: int | None = None, known: dict | None = None) -> list:
    """Nodes under ``scope`` (exclusive) matching ``parts``, in document order, ``most`` at most.

    ``known`` keeps what was found out about parents, for calls with the same ``parts``.
    """
    found, most = [], 1 if first else most
    k = len(parts) - 1
    own = parts[k][1]
    nodes = doc.under(scope, own.key)
    if k == 0 and own.only_key:
        return list(nodes[:most])
    known = {} if known is None else known
    for node in nodes:
        if (own.only_key or _matches_compound(doc, node, own)) and _matches_above(doc, node, parts, k, known):
            found.append(node)
            if len(found) == most:
                break
    return found


@dataclass(frozen=True)
class Pick:
    """What to pull from a page: the matches of ``selector`` under the parent.

    ``first`` keeps only the first match (a struct, NULL when there is none);
    otherwise every match is kept (an array), or the first ``most`` for those who
    need no more. Each match yields its text when
    ``text`` is set, each attribute in ``attrs`` (NULL when absent), and the
    nested picks in ``children``, evaluated under the match.
    """

    name: str
    selector: str
    first: bool = False
    text: bool = True
    attrs: tuple = ()
    children: tuple = ()
    most: int | None = None
    parts: tuple = field(default=(), compare=False, repr=False)
    fields: tuple = field(default=(), compare=False, repr=False)

    def compiled(self) -> "Pick":
        return Pick(
            self.name, self.selector, self.first, self.text, self.attrs,
            tuple(c.compiled() for c in self.children), self.most, parse_selector(self.selector),
            tuple(attr_field(name) for name in self.attrs),
        )


def attr_field(name: str) -> str:
    """Field name under which an attribute value is returned."""
    return "attr_" + re.sub(r"\W", "_", name)


def _pull(doc: Document, pick: Pick, scope: int, known: dict):
    nodes = select(doc, pick.parts, scope, pick.first, pick.most, known.setdefault(pick.selector, {}))
    out = []
    for node in nodes:
        item = {}
        if pick.text:
            item["text"] = doc.text(node)
        if pick.attrs:
            attrs = doc.nodes[node].attrs
            for name, column in zip(pick.attrs, pick.fields):
                item[column] = attrs.get(name)
        for child in pick.children:
            item[child.name] = _pull(doc, child, node, known)
        out.append(item)
    if pick.first:
        return out[0] if out else None
    return out


def extract(html: str, picks: tuple) -> dict:
    """Apply compiled picks to one page body."""
    doc, known = parse_html(html), {}
    return {pick.name: _pull(doc, pick, 0, known) for pick in picks}


class Outlines(dict):
    """How a tag is written apart from its quoted values: the places of its attributes among them.

    The key is the text between the values; None stands for a tag that needs closer reading.
    """

    def __missing__(self, between: tuple):
        # Each value needs its own name, and no other kind of value may occur.
        simple = all(text.count("=") == 1 and text[-1] == "=" for text in between[:-1]) and "=" not in between[-1]
        found = None
        if simple and "'" not in "".join(between):
            found = KnownMarkup.read("".join(f'{text}"{n}"' for n, text in enumerate(between[:-1])) + between[-1])
        if found.__class__ is Element and found.tag not in RAW_TEXT_TAGS:
            # Where each value stands when the tag is cut at its quotes; 0 for a name without a value.
            named = {name: 2 * int(n) + 1 if n else 0 for name, n in found.attrs.items()}
            self[between] = found.tag, found.empty, named, len(between) == 1 + bool(named.get("class"))
        else:
            self[between] = None
        return self[between]


class Place(dict):
    """A point between two tags, told apart only by what selectors can ask about it.

    These are the open elements and, where a selector counts siblings, how many
    have passed. It maps the next piece of markup to the place after it, the picks
    that open there, and those that close. Pages of one site share nearly all
    places, so each is worked out once and then looked up.
    """

    __slots__ = ("reader", "element", "up", "seen", "own", "reached", "picks", "open", "variants")

    def __init__(self, reader, element=None, up=None, seen=(), own=frozenset(), reached=frozenset(), picks=(), open=frozenset(), variants=None):
        self.reader, self.element, self.up, self.seen = reader, element, up, seen
        self.own, self.reached, self.picks, self.open = own, reached, picks, open
        self.variants = {seen: self} if variants is None else variants

    def __missing__(self, meaning):
        self.reader.size += 1
        if meaning.__class__ is Element:
            step = self.start(meaning)
        elif meaning is None:
            step = self, UNREAD, None
        else:
            step = self.end(meaning) if meaning else (self, None, None)
        self[meaning] = step
        return step

    def start(self, element: Element) -> tuple:
        reader = self.reader
        counts = [min(n + (tag is None or tag == element.tag), most) for n, (tag, most) in zip(self.seen, reader.counted)]
        after = self.variants.get(tuple(counts))
        if after is None:
            after = Place(reader, self.element, self.up, tuple(counts), self.own, self.reached, self.picks, self.open, self.variants)
            self.variants[after.seen] = after
        numbers = {tag: n + 1 for n, (tag, _) in zip(self.seen, reader.counted)}
        own = set()
        for selector, parts in reader.selectors.items():
            for k, (combinator, part) in enumerate(parts):
                above = k == 0 or (selector, k - 1) in (self.own if combinator == ">" else self.reached)
                if above and self.matches(element, part, numbers):
                    own.add((selector, k))
        picks = tuple(
            spec for spec in reader.specs
            if (spec.selector, len(reader.selectors[spec.selector]) - 1) in own and (spec.parent in self.open or spec.parent == reader.page)
        )
        here = frozenset(spec.number for spec in picks)
        # Picks within themselves, and elements without an end, are left to the document tree.
        if picks and (element.empty or here & self.open):
            return self, UNREAD, None
        if element.empty:
            return after, None, None
        own = frozenset(own)
        return Place(reader, element, after, (0,) * len(reader.counted), own, self.reached | own, picks, self.open | here), picks or None, None

    @staticmethod
    def matches(element: Element, part: Compound, numbers: dict) -> bool:
        return (
            (part.tag is None or part.tag == element.tag) and part.classes <= element.classes
            and (part.nth_child is None or numbers[None] == part.nth_child)
            and (part.nth_of_type is None or numbers[part.tag] == part.nth_of_type)
        )

    def end(self, tag: str) -> tuple:
        """An end tag closes back to the nearest open element of its name, if there is one."""
        place, closed = self, []
        while place.up is not None:
            closed += place.picks
            if place.element.tag == tag:
                # Picks of attributes alone have nothing to finish.
                return place.up, None, tuple(spec for spec in closed if spec.lasts) or None
            place = place.up
        return self, None, None


UNREAD = "unread"
# Steps between places that a reader remembers before it starts anew.
KNOWN_STEPS = 200_000


class Spec:
    """A pick as the reader uses it, with the numbers of itself and of the pick it belongs to."""

    __slots__ = ("number", "parent", "name", "selector", "most", "first", "text", "attrs", "lists", "singles", "lasts")

    def __init__(self, number: int, parent: int, pick: "Pick"):
        self.number, self.parent, self.name, self.selector = number, parent, pick.name, pick.selector
        self.most, self.first, self.text = pick.most, pick.first, pick.text
        self.attrs = tuple(zip(pick.attrs, pick.fields))
        self.lists = tuple(child.name for child in pick.children if not child.first)
        self.singles = tuple(child.name for child in pick.children if child.first)
        self.lasts = bool(pick.text or pick.children)


class PageReader:
    """Pulls picks from pages in one pass, without building a document.

    Pages that are not plainly written, and selectors that ask for ids or other
    attributes, go through ``extract``, which gives the same values.
    """

    def __init__(self, picks: tuple):
        self.picks, self.specs, self.selectors = picks, [], {}
        self.page = -1
        self._add(picks, self.page)
        # Deeper picks first: an element is never within itself.
        self.specs.reverse()
        parts = [part for selector in self.selectors.values() for _, part in selector]
        self.able = not any(part.ident or part.attrs or (part.nth_of_type is not None and part.tag is None) for part in parts)
        most = {}
        for part in parts:
            for tag, n in ((None, part.nth_child), (part.tag, part.nth_of_type)):
                if n is not None:
                    most[tag] = max(n, most.get(tag, 0))
        self.counted = tuple(most.items())
        self._forget()

    def _add(self, picks: tuple, parent: int) -> None:
        for pick in picks:
            number = len(self.specs)
            self.specs.append(Spec(number, parent, pick))
            self.selectors[pick.selector] = pick.parts
            self._add(pick.children, number)

    def _forget(self) -> None:
        self.size, self.outlines, self.elements, self.meanings = 0, Outlines(), {}, {}
        self.top = Place(self, seen=(0,) * len(self.counted))

    def meaning(self, markup: str) -> Element | str | None:
        """As ``KnownMarkup`` has it, but tags that differ only in other values than their class share an element."""
        values = markup.split('"')
        outline = None if markup[1] in "/!" else self.outlines[tuple(values[::2])]
        if outline:
            tag, empty, named, lasting = outline
            key = tag, empty, values[named["class"]] if named.get("class") else ""
        else:
            found, lasting = KnownMarkup.read(markup), len(markup) <= KNOWN_LENGTH
            if found.__class__ is not Element:
                key = None
            else:
                key = found.tag, found.empty, found.attrs.get("class", "").replace("&", "&amp;")
        if key:
            found = self.elements.get(key)
            if found is None:
                self.size += 1
                found = self.elements[key] = Element(key[0], {"class": unescape(key[2])}, key[1])
        if lasting:
            self.size += 1
            self.meanings[markup] = found
        return found

    def attributes(self, markup: str, wanted: tuple, item: dict) -> None:
        values = markup.split('"')
        outline = self.outlines[tuple(values[::2])]
        if outline:
            for name, column in wanted:
                at = outline[2].get(name)
                item[column] = at if at is None else unescape(values[at]) if at else ""
        else:
            attrs = KnownMarkup.read(markup).attrs
            for name, column in wanted:
                item[column] = attrs.get(name)

    def read(self, html: str) -> dict:
        """The picks of one page."""
        return (self.able and self._plain(html or "")) or extract(html, self.picks)

    def _plain(self, html: str) -> dict | None:
        pieces = _MARKUP.split(html)
        chunks = pieces[::2]
        if len(chunks) == 1 or "<" in "".join(chunks):
            return None
        if self.size > KNOWN_STEPS:
            self._forget()
        page = {pick.name: None if pick.first else [] for pick in self.picks}
        # The open item of each pick and where its text begins; the page itself comes last.
        items, begins = [None] * len(self.specs) + [page], [0] * len(self.specs)

        place, known, at = self.top, self.meanings, 0
        # The end of the page closes what is still open.
        for markup in (*pieces[1::2], None):
            at += 1
            if markup is None:
                opened, closed = None, [spec for spec in self.specs if spec.number in place.open]
            else:
                place, opened, closed = place[known[markup] if markup in known else self.meaning(markup)]
            if closed:
                for spec in closed:
                    number = spec.number
                    item = items[number]
                    if item is not None:
                        items[number] = None
                        if spec.text:
                            own = chunks[begins[number]:at]
                            text = "".join(own)
                            item["text"] = "".join(map(unescape, own)) if "&" in text else text
            elif opened:
                if opened is UNREAD:
                    return None
                for spec in opened:
                    owner = items[spec.parent]
                    if owner is None:
                        continue
                    item = {}
                    if spec.first:
                        if owner[spec.name] is not None:
                            continue
                        owner[spec.name] = item
                    else:
                        found = owner[spec.name]
                        if len(found) == spec.most:
                            continue
                        found.append(item)
                    for name in spec.lists:
                        item[name] = []
                    for name in spec.singles:
                        item[name] = None
                    if spec.attrs:
                        self.attributes(markup, spec.attrs, item)
                    items[spec.number], begins[spec.number] = item, at
        return page


# Pages whose parsed values a task holds at once.
BATCH_PAGES = 256


def extract_batches(batches, html_column, keep, picks, schema):
    """``mapInArrow`` body: parse each page of each Arrow batch once.

    ``keep`` columns pass through unchanged; one column per pick is added,
    plus ``parse_error`` for a page the reader could not handle.
    """
    import pyarrow as pa

    reader = PageReader(tuple(p.compiled() for p in picks))
    small = (batch.slice(start, BATCH_PAGES) for batch in batches for start in range(0, batch.num_rows, BATCH_PAGES))
    pick_types = [schema.field(p.name).type for p in picks]
    for batch in small:
        values = {p.name: [] for p in picks}
        errors = []
        for body in batch.column(html_column):
            try:
                got = reader.read(body.as_py())
                error = None
            except Exception as exc:
                got = {p.name: (None if p.first else []) for p in picks}
                error = f"{type(exc).__name__}: {exc}"
            for p in picks:
                values[p.name].append(got[p.name])
            errors.append(error)
        arrays = [batch.column(name) for name in keep]
        arrays += [pa.array(values[p.name], type=t) for p, t in zip(picks, pick_types)]
        arrays.append(pa.array(errors, type=pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
