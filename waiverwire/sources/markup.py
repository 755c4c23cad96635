"""Reading landed HTML pages: a small element tree on top of ``html.parser``.

Executors call :func:`parse_page` once per page, inside ``mapInArrow``. It
returns plain strings and lists; typing (integers, timestamps) happens in Spark
expressions afterwards so that every job applies the same rules.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def elements(self):
        """Element children, in document order."""
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self, tag: str | None = None):
        """This element's descendants in document order (depth first)."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            if tag is None or node.tag == tag:
                yield node
            stack.extend(reversed(node.elements()))

    def find(self, tag: str, cls: str | None = None, **attrs):
        for node in self.iter(tag):
            if cls is not None and node.attrs.get("class") != cls:
                continue
            if all(node.attrs.get(k) == v for k, v in attrs.items()):
                return node
        return None

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    @staticmethod
    def _attrs(pairs):
        out = {}
        for key, value in pairs:
            # The first occurrence of a repeated attribute wins, as in browsers.
            out.setdefault(key, "" if value is None else value)
        return out

    def handle_starttag(self, tag, attrs):
        node = Element(tag, self._attrs(attrs), self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, self._attrs(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def build_tree(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def clean_text(node: Element) -> str:
    return node.text().strip()


def _cells(node: Element, tag: str) -> list:
    """Cells of a row or header, not descending into nested tables."""
    out = []
    stack = list(reversed(node.elements()))
    while stack:
        child = stack.pop()
        if child.tag == tag:
            out.append(child)
        elif child.tag != "table":
            stack.extend(reversed(child.elements()))
    return out


def first_table(root: Element):
    """Header texts and body rows of the first table, or ``(None, None)``."""
    table = root.find("table")
    if table is None:
        return None, None
    header: list[str] = []
    rows: list[list[str]] = []
    stack = list(reversed(table.elements()))
    while stack:
        node = stack.pop()
        if node.tag == "table":
            continue
        if node.tag == "tr":
            header.extend(clean_text(th) for th in _cells(node, "th"))
            tds = _cells(node, "td")
            if tds:
                rows.append([clean_text(td) for td in tds])
            continue
        stack.extend(reversed(node.elements()))
    return header, rows


def section_anchors(root: Element) -> list:
    """(label, href) of anchors carrying ``data-in-app-uri`` and ``href``."""
    out = []
    for a in root.iter("a"):
        if "data-in-app-uri" in a.attrs and "href" in a.attrs:
            out.append((clean_text(a), a.attrs["href"]))
    return out


def _child_elements(node: Element, tag: str) -> list:
    return [c for c in node.elements() if c.tag == tag]


def ranking_cards(root: Element):
    """Raw fields of every card of ``div#rankings-page-rankings``, or None without one."""
    container = root.find("div", id="rankings-page-rankings")
    if container is None:
        return None
    cards = []
    for card in _child_elements(container, "div"):
        href = name = team = position = age = value = None
        name_div = card.find("div", cls="player-name")
        if name_div is not None:
            paragraphs = _child_elements(name_div, "p")
            if paragraphs:
                p = paragraphs[0]
                anchor = p.find("a")
                if anchor is not None:
                    href = anchor.attrs.get("href")
                    name = clean_text(anchor)
                span = p.find("span", cls="player-team")
                if span is not None:
                    team = clean_text(span)
        pos_p = card.find("p", cls="position")
        if pos_p is not None:
            position = clean_text(pos_p)
        pos_div = card.find("div", cls="position-team")
        if pos_div is not None:
            ps = _child_elements(pos_div, "p")
            if len(ps) >= 2:
                age = clean_text(ps[1])
        value_div = card.find("div", cls="value")
        if value_div is not None:
            value = clean_text(value_div)
        cards.append((href, name, team, position, age, value))
    return cards


def parse_page(html: str, want: frozenset) -> dict:
    """Extract the requested parts of one page.

    ``want`` may hold ``meta`` (title and first time datetime), ``table``,
    ``links`` and ``cards``.
    """
    root = build_tree(html)
    out: dict = {}
    if "meta" in want:
        h1 = root.find("h1")
        out["title"] = clean_text(h1) if h1 is not None else None
        published = None
        for t in root.iter("time"):
            if "datetime" in t.attrs:
                published = t.attrs["datetime"]
                break
        out["published_text"] = published
    if "table" in want:
        header, rows = first_table(root)
        out["header"] = header
        out["rows"] = rows
    if "links" in want:
        out["links"] = [{"label": label, "href": href} for label, href in section_anchors(root)]
    if "cards" in want:
        cards = ranking_cards(root)
        out["cards"] = None if cards is None else [
            {"href": c[0], "name": c[1], "team": c[2], "position": c[3], "age": c[4], "value": c[5]}
            for c in cards
        ]
    return out
