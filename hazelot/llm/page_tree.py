"""Parse a web page into a tree of block elements and text blocks, with content features for each node.

Like a browser, the parser tolerates unclosed and unmatched tags, markup inside scripts, and truncated pages.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np

# A node's kind selects the pairwise potential between the node and its parent.
KINDS = ("element", "content_hint", "chrome_hint", "link_list", "text", "notice")

# Features for classifying a node as content. Each sums to at most 1 over a page, regardless of page length.
EVIDENCE = (
    "landmark",
    "around_landmark",
    "core",
    "around_core",
    "headline",
    "prose",
    "stray_prose",
    "links",
)

# Tags grouped by layout role. All other tags are inline and contribute only their text.
_UNRENDERED_TAGS = frozenset(
    "iframe noembed noframes script style textarea title".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption li ol p pre ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article caption center details div fieldset figure hgroup main section summary table tbody td tfoot th "
    "thead tr".split()
)
_CHROME_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _CHROME_TAGS

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, ids and similar attributes that indicate an element's role.
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsored".split()
)
_CHROME_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup recommended related replies reply respond search share sharing side sidebar signup "
    "social sponsor subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Words after a qualifier describe an element's topic or neighbours, as in 'tag-social' or 'page-with-sidebar'.
_QUALIFIERS = frozenset("category has no tag topic with without".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])[^\s"'=/]*+/\Z""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NOTICE = re.compile(
    r"©|advertisement\b|sponsored\b|we use cookies|this (?:web)?site uses cookies", re.I
)
_CHROME_HEADING = re.compile(
    r"(?:(?:\d+|no|readers?'?|user) comments?|comments \(\d+\)|(?:add|leave|post) a (?:comment|reply)"
    r"|related (?:articles|posts|stories))\W*",
    re.I,
)
_LONG_NUMBER_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or ``text`` block. ``prose`` counts subtree characters outside links and chrome (boilerplate)."""

    parent: int
    depth: int
    tag: str
    kind: str
    is_landmark: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    blocks: int = 0
    prose: int = 0


class PageTree:
    """A parsed page, with ``nodes`` in document order (root first) and their `EVIDENCE` features.

    If ``blind`` is set, semantic tags and class names are ignored, as if the page used only plain ``div`` tags.
    """

    def __init__(self, source: str, blind: bool = False) -> None:
        self.nodes = nodes = _Parser(blind).parse(source)
        self._ends = list(range(1, len(nodes) + 1))
        has_title = self._measure()
        self._in_chrome = self._find_chrome()
        if wrappers := self._false_chrome(has_title):
            for node in wrappers:
                node.kind = "element"
            self._in_chrome = self._find_chrome()
        headings = (
            idx
            for idx, node in enumerate(nodes)
            if node.text and nodes[node.parent].tag == "h1"
        )
        self._headline = next(
            (idx for idx in headings if not self._in_chrome[idx]), None
        )
        landmarks = [
            idx for idx, node in enumerate(nodes) if node.is_landmark and node.prose
        ]
        self._landmark = max(landmarks, key=self._landmark_merit, default=None)

    def marked_up_text(self) -> str | None:
        """Return the text of the primary ``article`` or ``main`` landmark, excluding chrome, or None if absent."""
        if self._landmark is None:
            return None
        content_indices = (
            idx for idx in self._below(self._landmark) if not self._in_chrome[idx]
        )
        return "\n".join(
            filter(None, (self.nodes[idx].text for idx in content_indices))
        )

    def evidence(self) -> np.ndarray:
        """Return the feature matrix, with one row per node and one column per `EVIDENCE` feature."""
        nodes = self.nodes
        region = self._below(self._landmark or 0)
        columns = dict(
            zip(
                EVIDENCE, features := np.zeros((len(EVIDENCE), len(nodes))), strict=True
            )
        )
        for name, idx in (("landmark", self._landmark), ("core", self._core(region))):
            if idx is not None:
                columns[name][idx] = 1
                columns[f"around_{name}"][nodes[idx].parent] = idx > 0
        if self._headline is not None:
            columns["headline"][self._headline] = 1
        columns["stray_prose"][:] = [
            node.prose / nodes[0].prose if node.text and node.prose else 0
            for node in nodes
        ]
        in_region = slice(region.start, region.stop)
        columns["prose"][in_region], columns["stray_prose"][in_region] = (
            columns["stray_prose"][in_region],
            0,
        )
        columns["links"][:] = [
            node.link_chars / nodes[0].chars if node.text else 0 for node in nodes
        ]
        return features.T

    def _below(self, idx: int) -> range:
        return range(idx, self._ends[idx])

    def _has_headline(self, idx: int) -> bool:
        return self._headline is not None and self._headline in self._below(idx)

    def _measure(self) -> list[bool]:
        """Aggregate subtree counts and reclassify nodes accordingly. Return whether each subtree has a title."""
        nodes = self.nodes
        page_prose = sum(node.chars - node.link_chars for node in nodes)
        has_title = [node.tag in ("h1", "main") for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            node, parent = nodes[idx], nodes[nodes[idx].parent]
            # A wrapper, such as a page-wide form, is not itself chrome.
            if (
                node.kind == "chrome_hint"
                and node.tag != "aside"
                and has_title[idx]
                and node.blocks > 1
            ):
                node.kind = (
                    "element"
                    if 2 * (node.chars - node.link_chars) > page_prose
                    else node.kind
                )
            if (
                node.kind == "element"
                and node.tag != "p"
                and node.links >= 3
                and not has_title[idx]
            ):
                node.kind = (
                    "link_list" if node.link_chars > 0.7 * node.chars else node.kind
                )
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.links += node.links
            parent.blocks += node.blocks
            has_title[node.parent] |= has_title[idx]
            self._ends[node.parent] = max(self._ends[node.parent], self._ends[idx])
        return has_title

    def _false_chrome(self, has_title: list[bool]) -> list[Node]:
        """Return elements that were classified as chrome but contain the main content.

        The main content is the longest titled landmark if it exceeds the total prose length, or the only landmark
        on a page without prose. Semantic tags such as ``aside`` are stronger signals than class names, so they are
        overridden only by a titled landmark on a page without prose.
        """
        lengths = {
            idx: node.chars - node.link_chars
            for idx, node in enumerate(self.nodes)
            if node.is_landmark
        }
        page_prose = self.nodes[0].prose
        candidates = (
            lengths
            if len(lengths) == 1 and not page_prose
            else [idx for idx in lengths if has_title[idx]]
        )
        main_idx = max(candidates, key=lengths.get, default=None)
        if (
            main_idx is None
            or not self._in_chrome[main_idx]
            or lengths[main_idx] <= page_prose
        ):
            return []
        wrappers = [
            node
            for idx, node in enumerate(self.nodes)
            if node.kind == "chrome_hint" and main_idx in self._below(idx)
        ]
        all_generic = all(
            node.tag in _CONTAINER_TAGS or node.tag == "form" for node in wrappers
        )
        return wrappers if all_generic or has_title[main_idx] and not page_prose else []

    def _find_chrome(self) -> list[bool]:
        """Return a mask of the nodes within chrome, and recompute ``prose`` counts from the other nodes."""
        in_chrome, self.nodes[0].prose = [False], 0
        for node in self.nodes[1:]:
            in_chrome.append(
                in_chrome[node.parent]
                or node.kind in ("chrome_hint", "link_list", "notice")
            )
            node.prose = (
                node.chars - node.link_chars if node.text and not in_chrome[-1] else 0
            )
        for node in self.nodes[:0:-1]:
            self.nodes[node.parent].prose += node.prose
        return in_chrome

    def _landmark_merit(self, idx: int) -> tuple:
        node = self.nodes[idx]
        return (
            node.tag == "article" and self._has_headline(idx),
            node.prose * (2 if node.tag == "article" else 1),
            idx,
        )

    def _core(self, region: range) -> int | None:
        """Find the container with the most prose in its own paragraphs, expanded to include a nearby headline."""
        nodes = self.nodes
        containers = {region[0]: region[0]}
        scores = Counter()
        for idx in region[1:]:
            is_container = (
                nodes[idx].blocks > 1 and nodes[idx].tag not in _PARAGRAPH_TAGS
            )
            containers[idx] = idx if is_container else containers[nodes[idx].parent]
            if nodes[idx].text and nodes[idx].prose:
                scores[containers[idx]] += nodes[idx].prose * (
                    3 if self._has_headline(containers[idx]) else 1
                )
        if not scores:
            return None
        core = ancestor = max(scores, key=scores.get)
        for _ in range(3):
            if ancestor <= region[0] or self._has_headline(ancestor):
                break
            ancestor = nodes[ancestor].parent
        return ancestor if ancestor > 0 and self._has_headline(ancestor) else core


class _Parser:
    """Lenient HTML parser that builds the node list for a single page."""

    def __init__(self, blind: bool) -> None:
        self._blind = blind
        self._nodes = [Node(-1, 0, "body", "element")]
        self._open, self._open_tags = [0], Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._links = 0
        # Stack of text blocks interrupted by inline chrome, such as an icon. Each resumes when that element closes.
        self._interrupted: list[tuple[list[str], int, int]] = []

    def parse(self, source: str) -> list[Node]:
        pos = 0
        while match := _MARKUP.search(source, pos):
            self._add_text(source[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _UNRENDERED_TAGS and not _is_self_closing(attributes):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(source, pos)
                pos = end_tag.start() if end_tag else len(source)
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._nodes

    def _add_text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_LONG_NUMBER_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
        elif tag in _BREAK_TAGS or tag in _BLOCK_TAGS and _is_self_closing(attributes):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._nodes[self._open[-1]].tag
            ) == "p" or open_tag in _IMPLIED_ENDS.get(tag, ()):
                self._pop()
            self._push(tag, *self._describe(tag, _parse_attributes(attributes)))
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not _is_self_closing(attributes)
        ):
            if self._open_tags[tag] or self._is_inline_chrome(
                tag, _parse_attributes(attributes)
            ):
                self._interrupted.append((self._parts, self._link_chars, self._links))
                self._parts, self._link_chars, self._links = [], 0, 0
                self._push(tag, "chrome_hint", False)

    def _is_inline_chrome(self, tag: str, attributes: dict[str, str]) -> bool:
        """Whether an element is a control, hidden, an advert, or a custom element such as ``cookie-banner``.

        Other names do not count here: a span named 'comment' is more likely highlighted code than a reader's.
        """
        if tag in _CONTROL_TAGS or _is_hidden(attributes):
            return True
        is_custom_chrome = "-" in tag and not _CHROME_WORDS.isdisjoint(
            _extract_role_words(tag)
        )
        return not self._blind and (
            is_custom_chrome
            or not _ADVERT_WORDS.isdisjoint(_extract_attribute_keywords(attributes))
        )

    def _describe(self, tag: str, attributes: dict[str, str]) -> tuple[str, bool]:
        """Return a block element's kind and whether it is a main-content landmark."""
        if self._blind:
            return "element", False
        # Heading ids are usually generated from the heading text, so they do not indicate a layout role.
        keywords = (
            set() if tag in _HEADING_TAGS else _extract_attribute_keywords(attributes)
        )
        in_article = self._open_tags["article"] or self._open_tags["main"]
        if tag == "header" or "header" in keywords:
            is_chrome = not (in_article or keywords & {"article", "entry", "post"})
        else:
            is_chrome = tag in _CHROME_TAGS
        if is_chrome or keywords & _CHROME_WORDS or _is_hidden(attributes):
            return "chrome_hint", tag in ("article", "main")
        has_main_role = (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        return (
            "content_hint" if keywords & _CONTENT_WORDS else "element"
        ), has_main_role or tag in ("article", "main")

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass
            self._in_link &= tag not in _BLOCK_TAGS
        elif tag in ("p", "br"):
            self._end_block()

    def _push(self, tag: str, kind: str, is_landmark: bool) -> None:
        self._nodes.append(
            Node(self._open[-1], len(self._open), tag, kind, is_landmark)
        )
        self._open.append(len(self._nodes) - 1)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        tag = self._nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if tag not in _BLOCK_TAGS:
            self._parts, self._link_chars, self._links = self._interrupted.pop()
        return tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1]
            # Article text may start like a notice, so require a full match inside paragraph tags.
            is_notice = (
                _NOTICE.fullmatch
                if self._nodes[parent].tag in _PARAGRAPH_TAGS
                else _NOTICE.match
            )
            is_heading = self._nodes[parent].tag in _HEADING_TAGS
            kind = "notice" if is_notice(text) and not is_heading else "text"
            if is_heading and _CHROME_HEADING.fullmatch(text):
                self._hint_at_section(parent)
            counts = len(text), min(self._link_chars, len(text)), self._links, 1
            self._nodes.append(
                Node(parent, len(self._open), "", kind, False, text, *counts)
            )
        self._parts, self._link_chars, self._links = [], 0, 0

    def _hint_at_section(self, heading_idx: int) -> None:
        """Mark an unclassified section as chrome if it starts with the given heading, such as '12 comments'."""
        section = self._nodes[heading_idx - 1]
        if (
            self._nodes[heading_idx].parent == heading_idx - 1 > 0
            and section.kind == "element"
            and not section.is_landmark
        ):
            section.kind = "chrome_hint"


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and bool(_SELF_CLOSING.search(attributes))


def _parse_attributes(attributes: str) -> dict[str, str]:
    return (
        {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        if attributes
        else {}
    )


def _extract_attribute_keywords(attributes: dict[str, str]) -> set[str]:
    """Extract keywords from ``class``, ``id``, ``role``, ``itemprop`` and a single-word ``aria-label``."""
    if not attributes:
        return set()
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    if len(label := attributes.get("aria-label", "").split()) == 1:
        names += label
    return {word for name in names for word in _extract_role_words(name)}


def _extract_role_words(name: str) -> Iterator[str]:
    return takewhile(
        lambda word: word not in _QUALIFIERS, map(str.lower, _NAME_WORD.findall(name))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDING_STYLE.search(attributes["style"]))
    )
