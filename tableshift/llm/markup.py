"""Parse HTML into a tree of block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

OUTLINE_SCHEMA = """
    nodes array<struct<node: bigint, parent: int, tag: string, name: string, role: string>>,
    styles array<bigint>,
    blocks array<struct<place: int, text: string, link_chars: int, repeats: int>>
"""

FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("body main article section div form center".split())
_LEAF_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd tr caption figcaption summary legend".split()
)
_BLOCK_TAGS = CONTAINER_TAGS.union(
    _LEAF_TAGS,
    "header footer nav aside menu dialog address blockquote figure details fieldset hgroup".split(),
    "ul ol dl table td th".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video".split()
    + "button select textarea".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead topbar".split()
    + "footer foot copyright sidebar side aside widget related share sharing social".split()
    + "notice cookie cookies consent popup modal newsletter subscribe signup login form".split()
    + "ad ads advert adverts advertisement banner promo sponsor sponsored".split()
    + "comment comments reply replies discussion".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    name: str = ""
    role: str | None = None
    suspect: bool = False
    in_article: bool = False
    chars: int = 0
    children: list["_Element"] = field(default_factory=list)

    @property
    def label(self) -> str:
        return f"{self.tag}.{self.name}.{self.role}"


def parse_outline(html: str) -> tuple[list, list, list]:
    """Parse a page into ``OUTLINE_SCHEMA``: nodes (parents first), their styles and text blocks.

    A node's id is a hash of its path, so the same position has the same id on every page.
    Containers are distinguished by their order among siblings with the same label, while paragraphs
    and items with the same label share one node. A style is a hash of a node's child labels.
    """
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    _resolve_boilerplate_candidates(parser.elements)
    nodes, styles, index_by_node_id = [], [], {}
    node_ids = {parser.elements[0]: 0}
    index_by_element = {None: -1}
    for element in parser.elements:
        node_id = node_ids[element]
        labels = [child.label for child in element.children]
        index_by_element[element] = index = index_by_node_id.setdefault(
            node_id, len(nodes)
        )
        if index == len(nodes):
            nodes.append(
                (
                    node_id,
                    index_by_element[element.parent],
                    element.tag,
                    element.name,
                    element.role,
                )
            )
            styles.append(0)
        if labels:
            styles[index] = _hash(f"{styles[index]} {' '.join(labels)}")
            label_counts, seen = Counter(labels), Counter()
            for child, label in zip(element.children, labels, strict=True):
                seen[label] += 1
                position = (
                    ""
                    if child.tag in _LEAF_TAGS
                    else f"{seen[label]}/{label_counts[label]}"
                )
                node_ids[child] = _hash(f"{node_id} {label} {position}")
    blocks = [
        (index_by_element[element], text, link_chars)
        for element, text, link_chars in parser.blocks
    ]
    block_counts = Counter(blocks)
    return nodes, styles, [(*block, block_counts[block]) for block in blocks]


class _OutlineParser(HTMLParser):
    """Collects block elements in document order, splitting text at block boundaries and line breaks."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("body")]
        self.blocks: list[tuple[_Element, str, int]] = []
        # Stack of open tags, each with the element that receives its text (None if it is hidden).
        self._open: list[tuple[str, _Element | None]] = [("", self.elements[0])]
        self._open_counts = Counter()
        self._text = []
        self._link_chars = 0
        self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        if tag == "body":
            self.handle_endtag("title")
            return
        attributes = dict(attrs)
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close_implied(tag)
        parent = self._open[-1][1]
        if parent is None or tag in _NON_CONTENT_TAGS or _is_hidden(attributes):
            self._push(tag, None)
        elif is_block:
            self._end_block()
            self.elements.append(_build_element(tag, attributes, parent))
            parent.children.append(self.elements[-1])
            self._push(tag, self.elements[-1])
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS:
            tag = self._open[-1][0]
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._text.append(data)
            self._link_chars += len(data) if self._link_depth else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Drop an unterminated trailing tag or comment, which the base class would treat as text."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _close_implied(self, tag: str) -> None:
        if (
            self._open[-1][0] == "p"
            or self._open[-1][0] in HEADING_TAGS
            and tag in _LEAF_TAGS
        ):
            self._pop()
        closable, boundaries = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._open_counts[name] for name in closable):
            nearest = next(
                name
                for name, _ in reversed(self._open)
                if name in closable | boundaries
            )
            if nearest in closable:
                self.handle_endtag(nearest)

    def _push(self, tag: str, element: _Element | None) -> None:
        self._open.append((tag, element))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        if self._open[-1][1] is not None:
            self._end_block()
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        element = self._open[-1][1]
        if element is None:
            return
        if text := " ".join("".join(self._text).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append((element, text, link_chars))
            element.chars += len(text) - link_chars
        self._text, self._link_chars = [], 0


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _build_element(tag: str, attributes: dict, parent: _Element) -> _Element:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    words = {
        tag,
        *(word.lower() for name in names for word in _NAME_WORD.findall(name)),
    }
    element = _Element(tag, parent, re.sub(r"\d+", "", names[0]) if names else "")
    declared_roles = {tag, attributes.get("role")}
    if tag in _BOILERPLATE_TAGS or declared_roles & _BOILERPLATE_ROLES:
        element.role = FURNITURE
    else:
        element.role = next(
            (role for role in (ARTICLE, MAIN) if role in declared_roles), None
        )
    element.in_article = parent.in_article or bool(
        declared_roles & {ARTICLE, MAIN} or words & _ARTICLE_WORDS
    )
    element.suspect = (
        bool(words & _BOILERPLATE_WORDS) or "header" in words and not element.in_article
    )
    return element


def _resolve_boilerplate_candidates(elements: list[_Element]) -> None:
    """Mark candidates as boilerplate unless they wrap the article (e.g. a ``has-sidebar`` div).

    A wrapper contains the page's main element or title, and has more text than the page has outside
    boilerplate and candidate elements.
    """
    landmarks = {
        element for element in elements if element.role == MAIN or element.tag == "h1"
    }
    landmarks = landmarks or {
        element for element in elements if element.role == ARTICLE
    }
    for element in reversed(elements[1:]):
        if element in landmarks:
            landmarks.add(element.parent)
    unflagged_chars = Counter()
    subtree_chars = Counter()
    for element in reversed(elements):
        unflagged_chars[element] += element.chars
        subtree_chars[element] += element.chars
        if element.role != FURNITURE and (element in landmarks or not element.suspect):
            subtree_chars[element.parent] += subtree_chars[element]
            unflagged_chars[element.parent] += (
                0 if element.suspect else unflagged_chars[element]
            )
    for element in elements:
        is_wrapper = (
            element in landmarks
            and subtree_chars[element] > unflagged_chars[elements[0]]
        )
        if element.suspect and not (is_wrapper and element.tag != "header"):
            element.role = FURNITURE


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1
