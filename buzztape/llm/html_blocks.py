"""Split an HTML page into text blocks annotated with their markup context."""

import re
import sys
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _HEADING_TAGS).union(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {"a": ["a"], "li": ["li"], "tr": ["td", "th", "tr"]}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], ["dd", "dt"]) | dict.fromkeys(
    ["td", "th"], ["td", "th"]
)

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
_STATE_WORDS = frozenset("category has no show tag with without".split())
_LONG_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning block indices ``[start, end)``. The page root has no parent."""

    parent: "Element | None" = None
    start: int = 0
    end: int = sys.maxsize
    tag: str = ""

    def __contains__(self, place: int) -> bool:
        return self.start <= place < self.end


@dataclass(frozen=True, slots=True)
class Scope:
    """Parser state inside an open tag.

    ``element`` is the nearest block-level element, and ``article`` is the outermost one marked as an article.
    ``furniture`` holds the boilerplate markers found on this tag or inherited from its ancestors.
    """

    element: Element
    tag: str = ""
    article: Element | None = None
    unseen: bool = False
    furniture: frozenset[str] = frozenset()
    link: bool = False
    title: bool = False
    heading: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """Text between block-level tags. ``link_density`` is the fraction of its characters inside links."""

    text: str
    link_density: float
    scope: Scope


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Unlike browsers, HTMLParser rejects unknown marked sections and overlong numeric character references.
    parser.feed(_LONG_CHARREF.sub(r"&#\1", html.replace("<![", "<!_[")))
    parser.close()
    parser.end_block()
    return parser.blocks


def _extract_element_names(
    attributes: dict[str, str | None], in_heading: bool
) -> set[str]:
    """Tokenize an element's class, id, role and itemprop, skipping state modifiers such as ``has-sidebar``.

    The id is ignored inside headings because it repeats the heading text.
    """
    attribute_names = (
        ("class", "role", "itemprop")
        if in_heading
        else ("class", "id", "role", "itemprop")
    )
    values = " ".join(attributes.get(name) or "" for name in attribute_names)
    tokenized_names = [
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", value).lower())
        for value in values.split()
    ]
    return {
        word
        for words in tokenized_names
        if _STATE_WORDS.isdisjoint(words)
        for word in words
    }


class _BlockParser(HTMLParser):
    """Lenient HTML parser: an end tag closes all open descendants, and an unmatched end tag closes nothing."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._scopes = [Scope(Element())]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Scope]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self._close("p")
        while self._scopes[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._scopes[-1].tag)
        if tag not in _VOID_TAGS:
            self._open_tags[tag] += 1
            self._scopes.append(self._enter(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._scopes[-1].unseen:
            self._pieces.append((data, self._scopes[-1]))
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        """Flush the current block, dropping inline boilerplate if the block also contains other text."""
        fragments, self._pieces, self._after_break = self._pieces, [], False
        if not fragments:
            return
        if any(not scope.furniture and text.strip() for text, scope in fragments):
            fragments = [
                (text, scope) for text, scope in fragments if not scope.furniture
            ]
        lengths = [
            (len(text.strip()), scope) for text, scope in fragments if text.strip()
        ]
        if lengths:
            link_density = sum(length for length, scope in lengths if scope.link) / sum(
                length for length, _ in lengths
            )
            words = "".join(text for text, _ in fragments).split()
            self.blocks.append(Block(" ".join(words), link_density, lengths[0][1]))

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            closed_scope = self._scopes.pop()
            self._open_tags[closed_scope.tag] -= 1
            if closed_scope.tag in _BLOCK_TAGS:
                self.end_block()
                closed_scope.element.end = len(self.blocks)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> Scope:
        parent = self._scopes[-1]
        if tag in ("html", "body"):
            return replace(parent, tag=tag)
        in_heading = tag in _HEADING_TAGS or (parent.heading and tag not in _BLOCK_TAGS)
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        is_highlight = tag not in _BLOCK_TAGS and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        names = (
            _extract_element_names(attributes, in_heading)
            if attributes and not is_highlight
            else set()
        )
        boilerplate_markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
        # Some sites wrap the whole page in a form, or name the main content wrapper after adjacent boilerplate.
        inherited_markers = {
            "main": frozenset(),
            "article": parent.furniture - {"form"},
        }.get(tag, parent.furniture)
        is_article = tag == "article" or (
            tag in _BLOCK_TAGS and not names.isdisjoint(_ARTICLE_NAMES)
        )
        if parent.article or is_article:
            boilerplate_markers.discard("header")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        element = (
            Element(parent.element, len(self.blocks), tag=tag)
            if tag in _BLOCK_TAGS
            else parent.element
        )
        # Article titles and headings often link to themselves, which should not count towards link density.
        is_self_link = (parent.title and parent.article) or (
            in_heading and (attributes.get("href") or "").startswith("#")
        )
        return Scope(
            element,
            tag,
            article=parent.article or (element if is_article else None),
            unseen=parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
            furniture=inherited_markers | boilerplate_markers,
            link=parent.link
            or (tag == "a" and "href" in attributes and not is_self_link),
            title=tag == "h1" or (parent.title and tag not in _BLOCK_TAGS),
            heading=in_heading,
        )
