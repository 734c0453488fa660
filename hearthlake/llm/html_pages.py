"""Parse possibly malformed HTML as a stream of block tags and text, nested as a browser would nest them."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from hearthlake.llm.wrappers import GROUP, SLOT, Part, alike, merge_repeated_parts

# Label suffix for elements whose markup identifies them as boilerplate rather than article content.
BOILERPLATE_MARKER = "!"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADINGS | {SLOT, GROUP, *"p pre blockquote ul ol li dl dt dd".split()}
TEXT_TAGS = PARAGRAPH_TAGS | frozenset(
    "address figure figcaption table caption thead tbody tfoot tr td th".split()
)
_BOILERPLATE_BLOCKS = frozenset(
    "nav menu header footer aside form dialog template".split()
)
_BLOCKS = (
    TEXT_TAGS
    | _BOILERPLATE_BLOCKS
    | frozenset(
        "main article section div center hgroup details summary fieldset legend".split()
    )
)
_REPEATABLE_TAGS = frozenset("p li dt dd".split())
_IGNORED_INLINE_TAGS = frozenset(
    "button select label svg canvas object video audio".split()
)
_VOID = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and roles that identify adverts and other boilerplate (menus, notices, comments, etc.).
_ADVERT_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs crumbs pagination pager search
    header masthead banner footer foot contentinfo copyright sidebar side aside rail complementary widget related
    recommended trending share sharing social tags byline meta newsletter subscribe signup login
    cookie cookies consent gdpr notice alert disclaimer popup modal dialog overlay hidden
    comment comments commentlist reply replies respond discussion""".split()
)
# A class that starts with one of these words describes a state or a topic, such as has-sidebar or tag-social.
_DESCRIPTIVE_WORDS = frozenset("has no with without tag category".split())

_TOKEN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>?
        )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{2,}$|\d{4,}")
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |leave a )?(comments?|repl(y|ies)|responses)\W*(\d+\W*)?",
    re.IGNORECASE,
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")

# Alignment is recursive, so nesting depth is limited by flattening the middle levels of deep trees into their parent.
# The outermost and innermost levels are kept, with extra levels at both ends for boilerplate and article elements.
_OUTER_LEVELS = 64
_INNER_LEVELS = 32
_SEMANTIC_LEVELS = 32
_MAX_CACHED_TAGS = 20_000
_LONG_SERIES = 6


class Page(NamedTuple):
    """A parsed page: its expression tree and the text blocks that its slots refer to."""

    expression: Part
    blocks: list[str]


def text_key(text: str) -> int:
    """Return the CRC-32 hash that identifies a text in a slot."""
    return zlib.crc32(text.encode())


def tag_of(part: Part) -> str:
    """Extract the tag name from an element's label."""
    return part.label.rstrip(BOILERPLATE_MARKER).partition(".")[0]


class PageParser:
    """An HTML parser that caches start tag labels across pages."""

    def __init__(self):
        self._labels: dict[tuple[str, str], str] = {}

    def read(self, markup: str) -> Page:
        """Parse a page, dropping scripts, styles, comments, form controls and elements without text."""
        builder = _PageBuilder()
        leading_text, *tokens = _TOKEN.split(markup.lstrip("\N{BYTE ORDER MARK}"))
        builder.add_text(leading_text)
        for closing_slash, tag, attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if closing_slash:
                builder.end(tag.lower())
            elif tag:
                tag = tag.lower()
                builder.start(
                    tag, self._label(tag, attributes), attributes.endswith("/")
                )
            if text:
                builder.add_text(text)
        return builder.finish()

    def _label(self, tag: str, attributes: str) -> str:
        label = self._labels.get((tag, attributes))
        if label is None:
            if len(self._labels) >= _MAX_CACHED_TAGS:
                self._labels.clear()
            label = _label(tag, attributes)
            if len(attributes) < 200:
                self._labels[tag, attributes] = label
        return label


def _label(tag: str, attributes: str) -> str:
    """Build a label from the tag, its first class or `div` id (minus serial numbers) and any boilerplate marker."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    # Heading ids are usually generated from the heading text, so they do not indicate a role.
    ids = [] if tag in HEADINGS else values.get("id", "").split()
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    )
    # On inline elements, a class such as "comment" is more likely syntax highlighting than boilerplate.
    keywords = _BOILERPLATE_WORDS if tag in _BLOCKS or "-" in tag else _ADVERT_WORDS
    matches = [
        name
        for name in (*classes, *ids, values.get("role", ""), tag)
        if _has_word(name, keywords)
    ]
    names = matches or (
        [] if tag in ("main", "article") else classes or (ids if tag == "div" else [])
    )
    name = (
        "." + _SERIAL_NUMBER.sub("", names[0][:40].lower()).rstrip(BOILERPLATE_MARKER)
        if names
        else ""
    )
    return (
        tag
        + name
        + (
            BOILERPLATE_MARKER
            if is_hidden or matches or tag in _BOILERPLATE_BLOCKS | _IGNORED_INLINE_TAGS
            else ""
        )
    )


def _has_word(name: str, keywords: frozenset[str]) -> bool:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return _DESCRIPTIVE_WORDS.isdisjoint(words[:-1]) and not keywords.isdisjoint(words)


def _extra_levels(tag: str, label: str) -> int:
    return (
        _SEMANTIC_LEVELS
        if label.endswith(BOILERPLATE_MARKER) or tag in ("main", "article")
        else 0
    )


@dataclass(slots=True)
class _OpenElement:
    """An open element. `start` indexes its first child, `depth` counts outer levels down to it, `height` those below."""

    tag: str
    label: str
    start: int
    depth: int
    height: int = 0


class _PageBuilder:
    def __init__(self):
        self._open = [_OpenElement("", "page", 0, 1)]
        # The children of all open elements, in document order.
        self._parts: list[Part] = []
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[str] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        self._headline = ""
        # The inline tag whose content is being skipped, and its nesting depth.
        self._skipped, self._skipped_count = "", 0

    def add_text(self, text: str) -> None:
        if self._skipped:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_NUMBER.sub(_truncate_numeric_entity, text)
                if "&#" in text
                else text
            )
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, tag: str, label: str, self_closing: bool) -> None:
        if self._skipped:
            self._skipped_count += tag == self._skipped
        elif tag in _BLOCKS or ("-" in tag and label.endswith(BOILERPLATE_MARKER)):
            self._end_block()
            while (
                (open_tag := self._open[-1].tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_ENDS.get(tag, ())
            ):
                self._close_innermost()
            depth = self._open[-1].depth
            is_outer = depth < _OUTER_LEVELS + _extra_levels(tag, label)
            self._open.append(
                _OpenElement(tag, label, len(self._parts), depth + is_outer)
            )
            self._open_tags[tag] += 1
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif label.endswith(BOILERPLATE_MARKER) and not (
            self_closing or tag in _VOID or tag in ("html", "body")
        ):
            self._skipped, self._skipped_count = tag, 1
        elif tag == "a":
            self._in_link = True

    def end(self, tag: str) -> None:
        if tag == self._skipped:
            self._skipped_count -= 1
            self._skipped = tag if self._skipped_count else ""
        elif self._open_tags[tag]:
            self._skipped = ""
            self._end_block()
            while self._close_innermost() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()
        expression = Part.around("page", _fold_lists(self._parts))
        # Identify pages by their article content so that duplicates of one article are not mistaken for a template.
        article_keys = (
            text_key(self._headline + max(self._blocks, key=len, default="")),
        )
        block_entries = [
            (text_key(text), (len(text), article_keys)) for text in self._blocks
        ]
        for element in expression.walk():
            if element.children:
                block_indices = [
                    i
                    for child in element.children
                    if tag_of(child) in PARAGRAPH_TAGS
                    for i in child.blocks
                ]
                element.constants = dict(block_entries[i] for i in block_indices)
        return Page(expression, self._blocks)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            link_chars = min(self._link_chars, len(text))
            self._parts.append(
                Part(
                    SLOT,
                    (),
                    False,
                    False,
                    1,
                    len(text),
                    link_chars,
                    {},
                    [len(self._blocks)],
                )
            )
            self._blocks.append(text)
            self._headline = text if self._open[-1].tag == "h1" else self._headline
            self._in_link = False
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close_innermost(self) -> str:
        element = self._open.pop()
        tag = element.tag
        label = element.label
        parent = self._open[-1]
        self._open_tags[tag] -= 1
        if element.start < len(self._parts):
            first_child = self._parts[element.start]
            heading_text = (
                self._blocks[first_child.blocks[0]]
                if tag_of(first_child) in HEADINGS
                else ""
            )
            if tag in ("div", "section") and _COMMENTS_HEADING.fullmatch(heading_text):
                label = f"{tag}.comments{BOILERPLATE_MARKER}"
            keep_element = (
                element.depth > parent.depth
                or element.height < _INNER_LEVELS + _extra_levels(tag, label)
            )
            if keep_element:
                self._parts[element.start :] = [
                    Part.around(label, _fold_lists(self._parts[element.start :]))
                ]
            parent.height = max(parent.height, element.height + keep_element)
        return tag


def _fold_lists(parts: list[Part]) -> list[Part]:
    """Merge repeats detectable from a single page: paragraphs, list items, same-class elements and long runs."""
    if len(parts) < 2:
        return parts
    runs: list[list[Part]] = []
    for part in parts:
        first = runs[-1][0] if runs else None
        if (
            first
            and first.label == part.label
            and (part.label in _REPEATABLE_TAGS or alike(first, part))
        ):
            runs[-1].append(part)
        else:
            runs.append([part])
    merged_parts = []
    for run in runs:
        should_merge = (
            len(run) >= _LONG_SERIES
            or "." in run[0].label
            or run[0].label in _REPEATABLE_TAGS
        )
        merged_parts += [merge_repeated_parts(run)] if should_merge else run
    return merged_parts


def _truncate_numeric_entity(entity: re.Match) -> str:
    """Truncate to eight digits to avoid Python's integer conversion limit. Out-of-range values stay out of range."""
    return "&#" + (entity[1] or "0")
