"""Split an HTML page into lines of text, each annotated with its markup context.

Tags are tokenized with a single regex, several times faster than `html.parser`. Unclosed and stray tags are tolerated.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         |(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
         |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
         |[!?][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN_RE = re.compile(
    r"""(?:^|["'])\s+hidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)

# HTML tags grouped by their role in a page.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th caption blockquote pre figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hr html main menu "
    "nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_AUTO_CLOSED_TAGS = frozenset("li dt dd td th".split())
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Keywords that commonly identify boilerplate in a class, id or role attribute.
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!category-)(?<!tag-)"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu"
    r"|breadcrumbs?|pagination|footer|contentinfo|sidebar|complementary|widget|related|share|social|newsletter"
    r"|subscribe|cookies?|consent|notice|popup|modal|dialog|comments?|replies|reply|disqus)(?![a-z]|-open|-closed)"
)
_HEADER_NAME_RE = re.compile(
    r"(?<![a-z])(?<!post-)(?<!entry-)(?<!article-)(?:header|masthead|topbar)(?![a-z])"
)
_ARTICLE_ROLE_RE = re.compile(
    r"""(?:role|itemprop)\s*=\s*["']?(?:main|article)""", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An open element and its inherited state. `furniture` is the nearest boilerplate-like ancestor or itself."""

    tag: str = ""
    names: str = ""
    parent: "Element | None" = None
    in_article: bool = False
    in_article_tag: bool = False
    furniture: "Element | None" = None
    in_link: bool = False
    is_invisible: bool = False

    def child(self, tag: str, attributes: str) -> "Element":
        """Create the child element for the given start tag."""
        names = (
            " ".join(_NAME_ATTRIBUTE_RE.findall(attributes)).lower()
            if attributes and tag in _BLOCK_TAGS
            else ""
        )
        is_header = tag == "header" or bool(names and _HEADER_NAME_RE.search(names))
        # Inside an <article>, "discussion" is a section of the content rather than a comment thread.
        is_comment_thread = "discussion" in names and not self.in_article_tag
        has_boilerplate_name = is_comment_thread or bool(
            names and _BOILERPLATE_NAME_RE.search(names)
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or has_boilerplate_name
            or (is_header and not self.in_article)
        )
        is_article = tag in ("article", "main") or bool(
            names and _ARTICLE_ROLE_RE.search(attributes)
        )
        element = Element(
            tag,
            names,
            parent=self,
            in_article=self.in_article or is_article,
            in_article_tag=self.in_article_tag or tag == "article",
            in_link=self.in_link or tag == "a",
            is_invisible=self.is_invisible
            or tag in _CONTROL_TAGS
            or bool(attributes and _HIDDEN_RE.search(attributes)),
        )
        # <main> counts as content even inside a form or a wrapper with a boilerplate-like name.
        if tag not in ("html", "body", "main"):
            element.furniture = element if is_boilerplate else self.furniture
        return element


class Line(NamedTuple):
    """The text between two block boundaries, with its enclosing block element."""

    text: str
    block: Element
    is_mostly_links: bool

    @property
    def is_plain_prose(self) -> bool:
        """Whether the block is a paragraph, heading, list item or cell with no class, id, role or itemprop."""
        return self.block.tag in _PROSE_TAGS and not self.block.names


def page_lines(html: str) -> list[Line]:
    """Return the visible lines in document order, with character references decoded and whitespace collapsed."""
    lines, fragments, link_fragments = [], [], []
    element = Element()
    block_stack, open_tag_counts = [element], Counter()

    def flush_line() -> None:
        if text := " ".join("".join(fragments).split()):
            lines.append(
                Line(
                    text,
                    block_stack[-1],
                    3 * sum(map(len, link_fragments)) > 2 * len(text),
                )
            )
        fragments.clear()
        link_fragments.clear()

    def close_tag(tag: str) -> None:
        nonlocal element
        remaining = open_tag_counts[tag] - 1
        while open_tag_counts[tag] > remaining >= 0:
            open_tag_counts[element.tag] -= 1
            if element is block_stack[-1]:
                block_stack.pop()
            element = element.parent

    parts = [None, None, None, None, *_MARKUP_RE.split(html)]
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if tag:
            tag = tag.lower()
            if fragments and tag in _BLOCK_TAGS:
                flush_line()
            if closing_slash:
                close_tag(tag)
            elif tag not in _VOID_TAGS and not (
                tag in _CONTROL_TAGS and attributes.endswith("/")
            ):
                enclosing_tag = block_stack[-1].tag
                if (
                    enclosing_tag == "p"
                    and tag in _BLOCK_TAGS
                    or enclosing_tag == tag
                    and tag in _AUTO_CLOSED_TAGS
                ):
                    close_tag(enclosing_tag)
                element = element.child(tag, attributes)
                open_tag_counts[tag] += 1
                if tag in _BLOCK_TAGS:
                    block_stack.append(element)
        if text and not element.is_invisible:
            fragments.append(unescape(text))
            if element.in_link:
                link_fragments.append(fragments[-1].strip())
    flush_line()
    return lines
