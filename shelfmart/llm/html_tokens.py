"""Tokenize HTML into tags and runs of words, with the features used to score them."""

import re
from dataclasses import dataclass
from html import unescape

# HTML tag names, grouped by their role in a page.
_SKIPPED_TAGS = "script style title textarea noscript template svg iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_TAGS = set("p br hr pre blockquote figure figcaption address".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = set("ul ol li dl dt dd caption thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select label".split()
)
_CONTAINER_TAGS = set(
    "html head body div section article main table center details summary".split()
)
_BLOCK_KINDS = {
    **dict.fromkeys(_CONTAINER_TAGS | _BOILERPLATE_TAGS, "box"),
    **dict.fromkeys(_PARAGRAPH_TAGS, "paragraph"),
    **dict.fromkeys(_HEADING_TAGS, "heading"),
    **dict.fromkeys(_ITEM_TAGS, "item"),
}
_AUTO_CLOSED_TAGS = {"li", "dt", "dd", "tr", "td", "th", "a"}
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead footer contentinfo copyright legal sidebar aside complementary widget related
    recommended notice alert cookie cookies consent gdpr popup modal newsletter subscribe signup
    login share sharing social comment comments reply replies discussion disqus""".split()
)

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<unread>{'|'.join(_SKIPPED_TAGS)})(?![\w-])(?:[^<>]*/>|.*?(?:</(?P=unread)\s*>|\Z))"
    rf"|<(?P<end>/?)(?P<name>[a-z][\w:-]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMING_ATTRIBUTES = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifiers such as "has-sidebar" describe what accompanies an element, not the element itself.
_QUALIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_][\w-]+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""display\s*:\s*none|(?:^|["'])\s*hidden(?:[\s=]|$)""", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning tokens `start` to `end - 1`; `furniture` flags boilerplate."""

    name: str
    start: int
    end: int
    furniture: bool
    article: bool


@dataclass(slots=True, eq=False)
class Block:
    """The text between two block-level tags."""

    words: int = 0
    linked: int = 0

    @property
    def shape(self) -> str:
        if 3 * self.linked > 2 * self.words:
            return "links"
        return "long" if self.words >= 12 else "short" if self.words else "empty"


@dataclass(slots=True, eq=False)
class Token:
    """A text run (kind "words", with its word count in `words`) or a tag (its element's kind).

    An opening tag belongs to the block after it and a closing tag to the block before it.
    """

    kind: str
    block: Block
    text: str = ""
    words: int = 0
    furniture: bool = False


def read_page(html: str) -> tuple[list[Token], range | None]:
    """Parse a page into tokens and the token range of its declared article, if any.

    Accepts any input: unmatched end tags are ignored and unclosed elements end with their parent.
    """
    tokens, elements = _tokenize_html(html)
    _mark_boilerplate(tokens, elements)
    word_offsets = _cumulative_word_counts(tokens, furniture=False)
    # Prefer a declared article to the enclosing <main>, unless it is only a short teaser.
    candidates = [
        e for e in elements if e.article and word_offsets[e.end] > word_offsets[e.start]
    ]
    best = max(
        candidates,
        key=lambda e: (word_offsets[e.end] - word_offsets[e.start])
        * (1 if e.name == "main" else 4),
        default=None,
    )
    return tokens, range(best.start + 1, best.end) if best else None


def _tokenize_html(html: str) -> tuple[list[Token], list[Element]]:
    tokens, elements, stack, depths, block, offset = [], [], [], {}, Block(), 0

    def close_element(name: str) -> None:
        while depths.get(name):
            element = stack.pop()
            element.end = len(tokens)
            depths[element.name] -= 1
            if element.name == name:
                return

    def add_text(markup: str) -> None:
        text = _unescape(markup)
        word_count = len(text.split())
        block.words += word_count
        block.linked += word_count if depths.get("a") else 0
        tokens.append(Token("words", block, text, word_count))

    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            add_text(html[offset : match.start()])
        offset = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        kind = _BLOCK_KINDS.get(name, "inline")
        prev_block, block = block, block if kind == "inline" else Block()
        if (
            match["end"]
            or name in _AUTO_CLOSED_TAGS
            and stack
            and stack[-1].name == name
        ):
            close_element(name)
        elif kind != "inline" and name != "br":
            close_element("p")
        if match["end"] or name in _VOID_TAGS:
            tokens.append(Token(kind, prev_block))
            continue
        stack.append(_build_element(name, match["attributes"], len(tokens)))
        elements.append(stack[-1])
        depths[name] = depths.get(name, 0) + 1
        tokens.append(Token(kind, block))
    add_text(html[offset:])
    for element in stack:
        element.end = len(tokens)
    return tokens, elements


def _unescape(markup: str) -> str:
    """Decode character references, treating overlong numeric references as out of range."""
    return (
        unescape(re.sub(r"&#\d{100,}", "&#9999999", markup))
        if "&" in markup
        else markup
    )


def _build_element(name: str, attributes: str, start: int) -> Element:
    is_boilerplate = name in _BOILERPLATE_TAGS
    is_article = name in ("article", "main")
    if attributes and name not in ("html", "body", "main"):
        attribute_values = " ".join(_NAMING_ATTRIBUTES.findall(attributes))
        keywords = {
            part.lower()
            for part in _NAME_PARTS.findall(_QUALIFIER.sub("", attribute_values))
        }
        is_boilerplate = is_boilerplate or bool(
            keywords & _BOILERPLATE_NAMES or _HIDDEN.search(attributes)
        )
        is_article = is_article or "articleBody" in attribute_values
    return Element(name, start, start, is_boilerplate, is_article)


def _cumulative_word_counts(tokens: list[Token], furniture: bool) -> list[int]:
    totals = [0]
    for token in tokens:
        totals.append(
            totals[-1] + (token.words if furniture or not token.furniture else 0)
        )
    return totals


def _mark_boilerplate(tokens: list[Token], elements: list[Element]) -> None:
    """Flag boilerplate tokens, such as menus, adverts and comments.

    Article headlines are exempt, as are wrappers containing the headline and most of the words.
    """
    word_offsets = _cumulative_word_counts(tokens, furniture=True)
    marked_end = 0
    article_end = 0
    content_starts = [e.start for e in elements if e.name in ("h1", "main")]
    for element in elements:
        if element.furniture and element.start >= marked_end:
            has_most_words = (
                2 * (word_offsets[element.end] - word_offsets[element.start])
                > word_offsets[-1]
            )
            wraps_content = has_most_words and any(
                element.start < start < element.end for start in content_starts
            )
            if not wraps_content or element.name == "header":
                marked_end = element.end
                for token in tokens[element.start : element.end]:
                    token.furniture = True
        if element.article and element.start >= marked_end:
            article_end = max(article_end, element.end)
        elif element.name == "h1" and element.start < article_end:
            for token in tokens[element.start : element.end]:
                token.furniture = False
