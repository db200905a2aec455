"""Parse a web page into nested containers and text blocks, with browser-like error tolerance."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details div fieldset footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd dialog dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas dialog iframe label noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WRAPPER_TAGS = frozenset("article div form main section".split())
_LINK_GROUP_TAGS = frozenset("div ol section td ul".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that commonly indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>])(.*?)(?:</\1\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")

# A block has full weight in its own container and decays by this factor per ancestor container.
DECAY = 0.6
ARTICLE_BONUS = 2.0
NAME_BONUS = 1.25
HEADLINE_BONUS = 2.0
# The headline boosts its nearest ancestor container with at least this share of the page's prose.
MAIN_CONTENT_SHARE = 0.2
MENU_LINKS, MENU_OTHER_CHARS = 3, 30
MAX_PATH_CHARS = 400


@dataclass(eq=False)
class Element:
    """An HTML element spanning text blocks `[first, end)`. Only containers have their own `path`.

    `marks` holds the boilerplate keywords in its tag and attributes. A landmark is an `h1` or
    `main` element. `prose` is the character count excluding links and boilerplate, and
    `near_prose` is the same count weighted by `DECAY`.
    """

    tag: str
    parent: Element | None
    path: str
    first: int
    end: int = 0
    bonus: float = 1.0
    is_named: bool = False
    is_unseen: bool = False
    marks: frozenset[str] = frozenset()
    is_furniture: bool = False
    in_link: bool = False
    in_code: bool = False
    in_article: bool = False
    in_story: bool = False
    has_heading: bool = False
    has_landmark: bool = False
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    prose: int = 0
    near_prose: float = 0.0

    @property
    def is_menu(self) -> bool:
        """Whether this is a list or container with several links and little other text."""
        is_link_group = (
            self.tag in _LINK_GROUP_TAGS
            and self.links >= MENU_LINKS
            and not self.has_landmark
        )
        non_link_chars = self.chars - self.link_chars
        return is_link_group and non_link_chars <= min(
            self.link_chars / 2, MENU_OTHER_CHARS
        )


class PageLayout:
    """A parsed page's text blocks and scored containers, excluding menus and other boilerplate."""

    def __init__(self, markup: str) -> None:
        self._elements = [Element("body", None, "", 0)]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._blocks: list[list[tuple[Element, str]]] = [[]]
        self._title = ""
        self._read(markup)
        self._mark_furniture()
        self._containers = self._score_containers()

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if the page has no content."""
        return max(self._containers, key=_score).path if self._containers else None

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Return the text at the first of `paths` with content, falling back to `best_path`."""
        for path in (*paths, self.best_path()):
            matches = [
                container for container in self._containers if container.path == path
            ]
            if matches:
                # Containers sharing a class or id form one article; unnamed ones may be unrelated.
                parts = matches if matches[0].is_named else [max(matches, key=_score)]
                blocks = (
                    block
                    for part in parts
                    for block in self._blocks[part.first : part.end]
                )
                return "\n".join(filter(None, map(_block_text, blocks)))
        return ""

    def _read(self, markup: str) -> None:
        position = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            raw_tag, raw_text, is_end, tag, attributes = match.groups()
            if raw_tag and raw_tag.lower() == "title":
                self._title += " ".join(_unescape_html(raw_text).split())
            elif is_end:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(markup[position:])
        for element in self._open:
            element.end = len(self._blocks)

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._blocks[-1].append((element, _unescape_html(text)))
            element.chars += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._close("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
            self._blocks.append([])
        elif tag == "a":
            self._close("a")
        is_self_closing = tag in _VOID_TAGS or (
            tag in _IGNORED_TAGS and attributes.endswith("/")
        )
        if not is_self_closing and tag not in ("html", "head", "body"):
            element = _build_element(
                tag, attributes, self._open[-1], len(self._blocks) - 1
            )
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        self._close(tag)
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._blocks.append([])

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self._blocks)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _mark_furniture(self) -> None:
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.chars += element.chars
            element.parent.link_chars += (
                element.chars if element.in_link else element.link_chars
            )
            element.parent.links += element.links + (element.tag == "a")
            element.parent.has_landmark |= element.has_landmark
            element.parent.has_heading |= element.has_heading
        for element in descendants:
            # Ignore boilerplate keywords on a wrapper holding a landmark and most of the page.
            wraps_page = element.tag in _WRAPPER_TAGS and 2 * element.chars > root.chars
            has_main_content = element.has_landmark and (
                wraps_page or element.tag == "article"
            )
            is_content_header = (
                element.marks == {"header"} and element.has_heading and element.in_story
            )
            is_flagged = (
                bool(element.marks) and not has_main_content and not is_content_header
            )
            element.is_furniture = (
                is_flagged or element.is_menu or element.parent.is_furniture
            )

    def _score_containers(self) -> list[Element]:
        for block in self._blocks:
            for element, text in block:
                if not element.is_furniture and not element.in_link:
                    element.prose += len(text.strip())
                    element.near_prose = element.prose
        for element in self._elements[:0:-1]:
            parent = element.parent
            should_decay = element.tag in _CONTAINER_TAGS and not parent.in_article
            parent.prose += element.prose
            parent.near_prose += element.near_prose * (DECAY if should_decay else 1.0)

        candidate = self._headline()
        min_prose = MAIN_CONTENT_SHARE * self._elements[0].prose
        while candidate and (
            candidate.tag not in _CONTAINER_TAGS or candidate.prose < min_prose
        ):
            candidate = candidate.parent
        if candidate and candidate.parent:
            candidate.bonus *= HEADLINE_BONUS
        return [
            elem
            for elem in self._elements
            if elem.tag in _CONTAINER_TAGS and elem.prose > 0
        ]

    def _headline(self) -> Element | None:
        """Return the best `h1` or `h2`, preferring a page title match, then `h1`, then length."""

        def rank_heading(heading: Element) -> tuple[bool, bool, int]:
            in_title = _block_text(self._blocks[heading.first]) in self._title
            return in_title, in_title or heading.tag == "h1", heading.prose

        headings = (
            elem for elem in self._elements if elem.tag in ("h1", "h2") and elem.prose
        )
        return max(headings, key=rank_heading, default=None)


def _build_element(
    tag: str, attributes: str, parent: Element, first_block: int
) -> Element:
    element = Element(tag, parent, parent.path, first_block)
    element.is_unseen = parent.is_unseen or tag in _IGNORED_TAGS
    element.in_link = parent.in_link or tag == "a"
    element.in_code = parent.in_code or tag in ("code", "pre")
    element.in_article = parent.in_article or tag == "article"
    element.has_landmark, element.has_heading = (
        tag in ("h1", "main"),
        tag in _HEADING_TAGS,
    )
    element.marks, path_segment = _BOILERPLATE_TAGS & {tag}, tag
    if attributes:
        attrs = {
            name.lower(): a or b or c
            for name, a, b, c in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        element.is_unseen |= is_hidden or bool(
            _HIDING_STYLE.search(attrs.get("style", ""))
        )
        names = " ".join(
            attrs[key] for key in ("class", "id", "role", "itemprop") if key in attrs
        )
        # Skip headings and code: their ids and classes reflect text or syntax, not page layout.
        if names and not element.has_heading and not element.in_code:
            words = {word.lower() for word in _NAME_WORD.findall(names)}
            element.marks |= words & _BOILERPLATE_WORDS
            element.bonus = 1.0 if words.isdisjoint(_CONTENT_WORDS) else NAME_BONUS
            classes = _NUMBER.sub(
                "#", attrs.get("class") or attrs.get("id", "")
            ).split()
            path_segment, element.is_named = ".".join(
                [tag, *sorted(set(classes))]
            ), bool(classes)
    if tag == "article":
        element.bonus = ARTICLE_BONUS
    element.in_story = parent.in_story or tag == "main" or element.bonus > 1
    if tag in _CONTAINER_TAGS:
        parent_path = parent.path
        if len(parent_path) > MAX_PATH_CHARS:
            parent_path = f"{zlib.crc32(parent_path.encode()):x}"
        element.path = f"{parent_path}/{path_segment}"
    return element


def _score(element: Element) -> float:
    return element.near_prose * element.bonus


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for a numeric character reference with thousands of digits.
        return text


def _block_text(block: list[tuple[Element, str]]) -> str:
    return " ".join(
        "".join(text for element, text in block if not element.is_furniture).split()
    )
