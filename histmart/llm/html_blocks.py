"""Split an HTML page into blocks of visible text, in linear time even for malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, and eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# HTML element categories: block-level, void (no end tag), raw text (content is not markup),
# ignored (text is not prose), and implicitly closed by the next start tag of the same name.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist label object option select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "option", "p", "td", "th", "tr"}

# Tags, ARIA roles and class/id tokens that indicate boilerplate around an article.
_LANDMARKS = {"aside", "dialog", "footer", "header", "menu", "nav", "search"}
_BOILERPLATE_TAGS = _LANDMARKS | {"form"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Class/id tokens that indicate an article, the main content, or a modifier as in "has-sidebar".
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_MAIN_NAMES = {"content", "main"}
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

# An element must exceed this many non-link characters to count as a page wrapper.
_MIN_WRAPPER_PROSE_CHARS = 200


class Zone(Enum):
    """The page region of a block, inferred from its enclosing markup."""

    UNMARKED = auto()
    MAIN = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FRAME = auto()
    HIDDEN = auto()


@dataclass(frozen=True)
class Block:
    """A run of visible text. ``link_density`` is the fraction of that text inside links."""

    text: str
    link_density: float
    zone: Zone
    is_heading: bool
    is_headline: bool

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_density)


def split_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    A page-wide form, a layout named after its sidebar or an unclosed menu can be misclassified as
    boilerplate. If the page has such a wrapper and no article is found, it is parsed again ignoring
    the wrapper's boilerplate markers. Boilerplate nested inside the wrapper is still detected.
    """
    parser = _BlockParser()
    blocks = parser.read(page)
    if all(block.zone is not Zone.ARTICLE for block in blocks) and (
        wrapper_positions := parser.wrappers()
    ):
        return _BlockParser(wrapper_positions).read(page)
    return blocks


@dataclass
class _BoilerplateElement:
    """The start tag offset, depth and block range of a boilerplate element or one nested in it."""

    position: int
    depth: int
    first_block: int
    end_block: int | None = None


class _BlockParser:
    """HTML parser that tracks open elements and buffers the text of the current block.

    Elements whose tags start at ``wrapper_positions`` are not treated as boilerplate.
    """

    def __init__(self, wrapper_positions: Collection[int] = ()):
        self._wrappers = wrapper_positions
        self._blocks: list[Block] = []
        self._open_frames: list[_BoilerplateElement] = []
        self._doubtful_frames: list[_BoilerplateElement] = []
        self._stack = [("", Zone.UNMARKED)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._chars = self._link_chars = 0
        self._in_link = self._after_break = False
        self._context = Zone.UNMARKED, False, False

    def read(self, page: str) -> list[Block]:
        position = 0
        while markup := _MARKUP.search(page, position):
            self.text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self.close(tag)
            elif tag in _RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    page, position
                )
                position = end_tag.start() if end_tag else len(page)
            elif tag:
                self.open(tag, markup["attributes"], markup.start())
        self.text(page[position:])
        self.end_block()
        return self._blocks

    def wrappers(self) -> set[int]:
        """Return offsets of boilerplate elements containing the last h1 and most non-link text."""
        headline_indices = [
            i for i, block in enumerate(self._blocks) if block.is_headline
        ]
        if not headline_indices:
            return set()
        cumulative_chars = [0, *accumulate(block.prose for block in self._blocks)]
        threshold = max(cumulative_chars[-1] / 2, _MIN_WRAPPER_PROSE_CHARS)

        def is_wrapper(element: _BoilerplateElement) -> bool:
            block_range = range(len(self._blocks))[
                element.first_block : element.end_block
            ]
            return (
                headline_indices[-1] in block_range
                and cumulative_chars[block_range.stop]
                - cumulative_chars[block_range.start]
                > threshold
            )

        return {
            e.position
            for e in self._doubtful_frames + self._open_frames
            if is_wrapper(e)
        }

    def text(self, raw_text: str) -> None:
        zone = self._stack[-1][1]
        if not raw_text or zone is Zone.HIDDEN:
            return
        text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
        self._parts.append(text)
        if num_chars := sum(map(len, text.split())):
            self._chars += num_chars
            self._link_chars += num_chars * self._in_link
            self._after_break = False
            self._context = (
                zone,
                any(self._open[tag] for tag in _HEADINGS),
                self._open["h1"] > 0,
            )

    def open(self, tag: str, raw_attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        if tag == "br":
            self._line_break()
        elif tag not in _VOID_TAGS and not (
            raw_attributes.endswith("/") and tag != "a"
        ):
            attributes = {
                k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(raw_attributes)
            }
            # Ignore attributes inside code: syntax highlighters use class names such as "comment".
            in_code = self._open["pre"] or self._open["code"]
            parent_zone = self._stack[-1][1]
            is_wrapper = position in self._wrappers
            zone = _classify_zone(
                tag, {} if in_code else attributes, parent_zone, is_wrapper
            )
            if zone is Zone.FRAME and tag in _BLOCK_TAGS:
                self._open_frames.append(
                    _BoilerplateElement(position, len(self._stack), len(self._blocks))
                )
            self._stack.append((tag, zone))
            self._open[tag] += 1
            self._in_link |= tag == "a" and "href" in attributes

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = max(0, self._open[tag] - 1)
        while self._open[tag] > remaining:
            self._open[self._stack.pop()[0]] -= 1
        self._in_link &= self._open["a"] > 0
        while self._open_frames and self._open_frames[-1].depth >= len(self._stack):
            element = self._open_frames.pop()
            element.end_block = len(self._blocks)
            # A landmark closed by its own end tag is real boilerplate, not a wrapper candidate.
            if tag not in _LANDMARKS or element.depth > len(self._stack):
                self._doubtful_frames.append(element)

    def end_block(self) -> None:
        if self._chars:
            text = " ".join("".join(self._parts).split())
            self._blocks.append(
                Block(text, self._link_chars / self._chars, *self._context)
            )
        self._parts.clear()
        self._chars = self._link_chars = 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on a second consecutive one."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True


def _classify_zone(
    tag: str, attributes: dict[str, str], parent_zone: Zone, is_wrapper: bool
) -> Zone:
    """Return the zone of an element's content, given the zone of its parent."""
    if parent_zone is Zone.HIDDEN or tag in _IGNORED_TAGS or _is_hidden(attributes):
        return Zone.HIDDEN
    if tag in ("html", "body"):
        return parent_zone
    role = attributes.get("role")
    tokens = _tokenize_class_and_id(attributes)
    if tag == "main" or role == "main":
        return parent_zone if parent_zone is Zone.ARTICLE else Zone.MAIN
    boilerplate_markers = (
        tokens & _BOILERPLATE_NAMES
        | {tag} & _BOILERPLATE_TAGS
        | {role} & _BOILERPLATE_ROLES
    )
    if boilerplate_markers == {"header"} and parent_zone in (
        Zone.ARTICLE,
        Zone.ARTICLE_HEADER,
    ):
        return Zone.ARTICLE_HEADER
    if boilerplate_markers and not is_wrapper:
        return Zone.FRAME if tag in _BLOCK_TAGS else Zone.HIDDEN
    is_explicit_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    if parent_zone not in (Zone.UNMARKED, Zone.MAIN) or tag not in _BLOCK_TAGS:
        return parent_zone
    if is_explicit_article or tokens & _ARTICLE_NAMES:
        return Zone.ARTICLE
    return Zone.MAIN if tokens & _MAIN_NAMES else parent_zone


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _tokenize_class_and_id(attributes: dict[str, str]) -> set[str]:
    """Return the tokens in an element's class names and id, such as "cookie" in "cookieBar"."""
    tokens: set[str] = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if not parts & _MODIFIER_WORDS:
            tokens |= parts
    return tokens
