"""Parse possibly malformed HTML into text blocks and the tags between them."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML element categories.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
CONTAINER_TAGS = set("article body center div main section td".split())
CLOSED_BY_SIBLING = set("dd dt li option td th tr".split())

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes with these prefixes describe the surrounding layout or the topic, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(has|with|without|no|category|tag)[-_]")

UNMARKED, MAIN, ARTICLE = range(3)


class Container(NamedTuple):
    """An element that contains blocks. Containers with the same tag path share a ``layout``."""

    number: int = 0
    depth: int = 0
    layout: int = 0
    zone: int = UNMARKED
    article: int = 0


class Block(NamedTuple):
    """A span of text uninterrupted by block-level tags.

    ``shared_depth`` is the number of containers enclosing both this block and the previous one.
    """

    text: str
    tags_before: str
    container: Container
    shared_depth: int
    is_furniture: bool
    is_headline: bool
    is_links: bool


class _Element(NamedTuple):
    name: str = ""
    container: Container = Container()
    is_furniture: bool = False
    in_article_header: bool = False


def page_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    reader = _BlockReader()
    for position, (text, is_end_tag, name, attributes) in enumerate(
        _tokenize_html(html), 1
    ):
        if text:
            reader.add_text(text)
        if is_end_tag:
            reader.end(name)
        elif name:
            reader.start(name, attributes, position)
    reader.finish_block()
    return reader.blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, name, attributes)`` for each text span and the tag after it."""
    position = 0
    while tag := TAG_PATTERN.search(html, position):
        slash, name, attributes = tag.groups("")
        text = html[position : tag.start()]
        name = name.lower()
        position = tag.end()
        if name in RAW_TEXT_END_PATTERNS and not slash:
            if not attributes.endswith("/"):
                position = RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            name = ""
        yield text, bool(slash), name, attributes
    yield html[position:], False, "", ""


@lru_cache(maxsize=4096)
def _classify_start_tag(name: str, attributes: str) -> tuple[str, int, bool]:
    """Return a start tag's token, its zone and whether its attributes indicate boilerplate."""
    attrs = {
        key.lower(): "".join(groups)
        for key, *groups in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    role = attrs.get("role", "")
    # Ignore heading and anchor ids, which are usually generated from the title.
    ignore_id = name in ("h1", "h2", "h3", "h4", "h5", "h6") or name in INLINE_TAGS
    labels = [*classes, role, "" if ignore_id else attrs.get("id", "")]
    label_text = " ".join(
        label for label in labels if not MODIFIER_CLASS_PATTERN.match(label)
    )
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label_text)}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    zone = (
        ARTICLE
        if "article" in (name, role)
        else MAIN if "main" in (name, role) else UNMARKED
    )
    is_page_level = name in ("html", "body") or zone == MAIN
    is_boilerplate = not is_page_level and (
        is_hidden or not words.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    return ".".join([f"<{name}", *classes]), zone, is_boilerplate


class _BlockReader:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element()], Counter()
        self._texts = []
        self._tags = []
        self._has_plain_text = False
        self._shared_depth = 0

    def add_text(self, text: str) -> None:
        self._texts.append(unescape(text))
        self._has_plain_text |= not self._open["a"] and any(map(str.isalnum, text))

    def start(self, name: str, attributes: str, position: int) -> None:
        token, zone, is_boilerplate = _classify_start_tag(name, attributes)
        if name not in INLINE_TAGS or (is_boilerplate and name not in VOID_TAGS):
            self.finish_block()
        if name not in INLINE_TAGS and name not in (
            "button",
            "select",
            "svg",
            "input",
            "label",
        ):
            self._close("p")
        if name == "a" or (name in CLOSED_BY_SIBLING and self._stack[-1].name == name):
            self._close(name)
        if name == "br":
            self._texts.append(" ")
        if not self._texts:
            self._tags.append(token)
        if name in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        parent = self._stack[-1]
        outer = container = parent.container
        if name in CONTAINER_TAGS or zone != UNMARKED:
            container = Container(
                number=position,
                depth=outer.depth + 1,
                layout=crc32(token.encode(), outer.layout),
                zone=max(zone, outer.zone),
                article=outer.article or position * (zone == ARTICLE),
            )
        is_article_header = (
            "header" in token and outer.zone != UNMARKED and not parent.is_furniture
        )
        # Don't inherit the boilerplate flag here: some sites wrap the whole page in a form, and
        # an article's header contains its headline.
        is_content = zone == MAIN or (name == "h1" and parent.in_article_header)
        is_boilerplate |= name in BOILERPLATE_TAGS or (
            parent.is_furniture and not is_content
        )
        in_header = is_article_header or parent.in_article_header
        self._stack.append(_Element(name, container, is_boilerplate, in_header))
        self._open[name] += 1

    def end(self, name: str) -> None:
        if name not in INLINE_TAGS:
            self.finish_block()
        self._close(name)
        if not self._texts:
            self._tags.append(f"</{name}")

    def finish_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, container, is_boilerplate, _ = self._stack[-1]
            flags = is_boilerplate, self._open["h1"] > 0, not self._has_plain_text
            tags = " ".join(self._tags)
            self.blocks.append(Block(text, tags, container, self._shared_depth, *flags))
            self._tags, self._shared_depth = [], container.depth
        self._texts, self._has_plain_text = [], False

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, along with its open descendants."""
        closed = None
        while self._open[name] and closed != name:
            if self._stack[-1].is_furniture != self._stack[-2].is_furniture:
                self.finish_block()
            closed = self._stack.pop().name
            self._open[closed] -= 1
            self._shared_depth = min(
                self._shared_depth, self._stack[-1].container.depth
            )
