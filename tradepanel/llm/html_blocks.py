"""Extract the visible text of an HTML page as blocks annotated with markup features."""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | [!?][^>]*>?
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I
)
_NAME_TOKEN_PATTERN = re.compile(r"\b(?:has|no|with)[-_][\w-]+|([A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|\shidden(?:=|\s*$)""", re.I
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by how they affect text layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags and class, id or role keywords that identify main content or boilerplate.
_LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_TAGS = _LANDMARK_TAGS | {"form"}
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share side
    sidebar signup social sponsor sponsored subscribe topbar widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())


class Block(NamedTuple):
    """A block of visible text and its markup features.

    `label` describes the enclosing element, `furniture` flags boilerplate, and `container` is the
    ID of the enclosing article or content element (0 if none). `shared_depth` is the number of
    ancestors shared with the previous block.
    """

    label: str
    words: list[str]
    n_linked: int
    furniture: bool
    container: int
    shared_depth: int

    @property
    def is_title(self) -> bool:
        return self.label.startswith("<h1")


class _Element(NamedTuple):
    tag: str = ""
    label: str = "<>"
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    in_article: bool = False
    container: int = 0


def extract_blocks(page: str) -> list[Block]:
    """Extract text blocks in document order, tolerating unclosed and unmatched tags.

    Some sites wrap the whole page in a form or a class like `content-sidebar`. If no title or
    content container is found outside boilerplate, fall back to treating the first titled article
    as the main content.
    """
    reader = _parse_html(page)
    has_content = any(
        block.container or block.is_title
        for block in reader.blocks
        if not block.furniture
    )
    if reader.titled_article and not has_content:
        reader = _parse_html(page, main=reader.titled_article)
    return reader.blocks


def _parse_html(page: str, main: int = 0) -> "_Reader":
    reader, offset = _Reader(main), 0
    for match in _MARKUP_PATTERN.finditer(page):
        reader.text(page[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes, offset)
    reader.text(page[offset:])
    reader.end_block()
    return reader


class _Reader:
    """HTML parser state. An element's ID is the end offset of its opening tag; 0 means none."""

    def __init__(self, main: int):
        self.main = main
        self.article = 0
        self.titled_article = 0
        self.blocks, self.parts, self.n_linked = [], [], 0
        self.stack = [_Element()]
        self.open_tags = Counter()
        self.holder, self.shared_depth = self.stack[0], 0

    def text(self, raw: str) -> None:
        if raw and not self.stack[-1].unseen:
            self.holder = self.stack[-1]
            text = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.parts.append(text)
            self.n_linked += len(text.split()) if self.holder.linked else 0

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            _, label, _, _, is_boilerplate, _, container_id = self.holder
            block = Block(
                label,
                words,
                self.n_linked,
                is_boilerplate,
                container_id,
                self.shared_depth,
            )
            self.blocks.append(block)
            self.shared_depth = len(self.stack)
        self.parts, self.n_linked = [], 0

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.stack[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self.text(" ")
        elif tag == "article":
            self.article = 0 if any(map(self.open_tags.get, _LANDMARK_TAGS)) else offset
        elif tag == "h1" and self.open_tags["article"]:
            self.titled_article = self.titled_article or self.article
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            is_main = tag == "main" or offset == self.main
            self.stack.append(
                _create_child_element(self.stack[-1], tag, attributes, offset, is_main)
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self.parts and tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self.open_tags.get(tag):
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            self.shared_depth = min(self.shared_depth, len(self.stack))


def _create_child_element(
    parent: _Element, tag: str, attributes: str, offset: int, is_main: bool
) -> _Element:
    _, label, is_hidden, in_link, is_boilerplate, in_article, container_id = parent
    keywords = set()
    if attributes and tag not in ("html", "body"):
        tokens = _NAME_TOKEN_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        keywords = {token.lower() for token in tokens if token}
        is_hidden = is_hidden or bool(_HIDDEN_ATTRIBUTE_PATTERN.search(attributes))
    # Treat a nested article as a user comment on the outer article.
    has_boilerplate_hint = (
        tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        or (tag == "article" and in_article)
    )
    if tag not in _BLOCK_TAGS:
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or bool(has_boilerplate_hint and not is_boilerplate)
        )
        return _Element(
            tag,
            label,
            is_hidden,
            in_link or tag == "a",
            is_boilerplate,
            in_article,
            container_id,
        )
    # The main element and article titles are never boilerplate, regardless of their ancestors.
    is_boilerplate = bool(is_boilerplate or has_boilerplate_hint) and not (
        is_main or tag == "h1" and in_article
    )
    if not is_boilerplate and tag == "article":
        in_article, container_id = True, offset
    elif not (is_boilerplate or container_id) and (
        tag == "main" or keywords & _CONTENT_KEYWORDS
    ):
        container_id = offset
    label = f"<{'.'.join([tag, *sorted(keywords)])}>"
    return _Element(
        tag, label, is_hidden, in_link, is_boilerplate, in_article, container_id
    )
