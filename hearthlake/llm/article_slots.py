"""Select the wrapper slots that contain the article text.

The body is the element whose paragraphs contain the most prose across the host's pages, where prose excludes link
text and text repeated on every page. The article consists of the body and related surrounding elements, excluding
any nested boilerplate, link lists, static notices and record lists such as reader comments.
"""

import re
from collections.abc import Iterator

from hearthlake.llm.html_pages import (
    BOILERPLATE_MARKER,
    HEADINGS,
    PARAGRAPH_TAGS,
    TEXT_TAGS,
    tag_of,
    text_key,
)
from hearthlake.llm.wrappers import GROUP, MIN_ARTICLES, SLOT, Part, alike

# Keywords in element labels that indicate an article's lead and its main content, respectively.
_LEAD_LABEL = re.compile("lead|intro|summary|standfirst")
_CONTENT_LABEL = re.compile(
    "article|main|content|post|entry|story|body|text|para|quote|code"
)

# Score multipliers: a boost for each content signal, and a penalty for items in a record list.
_CONTENT_FACTOR = 3.0
_RECORD_FACTOR = 0.3
# Number of blocks, starting at a main heading, that form the opening. Containing any of them is a content signal.
_OPENING_BLOCKS = 3
# Minimum fraction of the body's text score for a similar sibling to count as a continuation of the article.
_CONTINUATION_SHARE = 0.3

Path = tuple[Part, ...]


def extract_article_blocks(wrapper: Part, blocks: list[str]) -> list[str]:
    """Return the article's text blocks in page order. `wrapper` must already be generalised with this page."""
    template_hashes = _template_text_hashes(wrapper)
    template_ids = {
        i
        for i, text in enumerate(blocks)
        if template_hashes and text_key(text) in template_hashes
    }
    headline_ids = set(_headlines(wrapper, False)) - template_ids
    path = _path_to_body(wrapper, headline_ids)
    tags = {
        i: tag
        for root in _article_roots(path)
        for slot, tag in _content_slots(root, path, "")
        for i in slot.blocks
    }
    # If most of the text is constant, the pages share a duplicate article rather than a template, so keep it.
    if 2 * sum(len(blocks[i]) for i in template_ids & tags.keys()) < sum(
        len(blocks[i]) for i in tags
    ):
        content_ids = tags.keys() - template_ids
        tags = {
            i: tag
            for i, tag in tags.items()
            if i in content_ids or (tag in HEADINGS and i + 1 in content_ids)
        }
    selected_ids = sorted(tags)
    if selected_ids and "h1" not in tags.values():
        selected_ids[:0] = sorted(i for i in headline_ids if i < selected_ids[0])[-1:]
    return [blocks[i] for i in selected_ids]


def _path_to_body(wrapper: Part, headline_ids: set[int]) -> Path:
    opening_ids = {
        i + offset for i in headline_ids for offset in range(_OPENING_BLOCKS)
    }

    def score_candidate(candidate: tuple[float, Path]) -> float:
        weight, (*_, element) = candidate
        has_opening = any(
            not opening_ids.isdisjoint(slot.blocks)
            for slot in _paragraph_slots(element)
        )
        return (
            weight
            * (_CONTENT_FACTOR if has_opening else 1)
            * _direct_text_score(element)
        )

    return max(_body_candidates((wrapper,), 1.0, False), key=score_candidate)[1]


def _body_candidates(
    path: Path, weight: float, in_content: bool
) -> Iterator[tuple[float, Path]]:
    """Yield the markup-based weight and the path of each candidate body element."""
    element = path[-1]
    if tag_of(element) not in PARAGRAPH_TAGS:
        yield weight * (_CONTENT_FACTOR if in_content else 1), path
    for child in element.children:
        if (
            child.blocks
            and child.label != SLOT
            and (not _is_boilerplate(child) or _encloses_article(child, path[0]))
        ):
            factor = (
                _RECORD_FACTOR
                if _is_record(child)
                else _CONTENT_FACTOR if child.label == "article" else 1
            )
            child_in_content = in_content or bool(_CONTENT_LABEL.search(child.label))
            yield from _body_candidates(
                (*path, child), weight * factor, child_in_content
            )


def _direct_text_score(element: Part) -> float:
    """Return the mean prose length of the element's paragraphs, floored so any non-link text scores above zero."""
    slots = list(_paragraph_slots(element))
    if not any(slot.blocks for slot in slots):
        return 0.0
    mean_non_link_chars = (
        sum(slot.chars - slot.link_chars for slot in slots) / element.count
    )
    return max(
        mean_non_link_chars - sum(_constant_text_lengths(element).values()),
        mean_non_link_chars / 100,
    )


def _paragraph_slots(element: Part) -> Iterator[Part]:
    for child in element.children:
        if child.label == SLOT:
            yield child
        elif _holds_paragraphs(child) and not _is_boilerplate(child):
            yield from _paragraph_slots(child)


def _article_roots(path: Path) -> list[Part]:
    """Return the nearest `article` element, falling back to the body with its lead and continuation siblings."""
    for element in reversed(path):
        if tag_of(element) == "article":
            return [element]
    body = path[-1]
    siblings = path[-2].children if len(path) > 1 else path

    def is_article_part(part: Part) -> bool:
        if part is body or (part.label == body.label and tag_of(body) == "section"):
            return True
        is_lead = _LEAD_LABEL.search(part.label) and not _is_boilerplate(part)
        return bool(is_lead) or (
            alike(part, body)
            and _direct_text_score(part)
            >= _CONTINUATION_SHARE * _direct_text_score(body)
        )

    return list(filter(is_article_part, siblings))


def _content_slots(
    part: Part, path: Path, parent_tag: str
) -> Iterator[tuple[Part, str]]:
    """Yield each article slot within `part`, along with its enclosing tag."""
    if part.label == SLOT:
        yield part, parent_tag
        return
    for child in part.children:
        if not child.blocks:
            continue
        if child in path or not _is_noise(child, path[-1]):
            yield from _content_slots(child, path, tag_of(part))
        elif "head" in child.label or not _is_boilerplate(child):
            yield from (
                (slot, "h1")
                for node in child.walk()
                if tag_of(node) == "h1"
                for slot in node.children
            )


def _is_noise(part: Part, body: Part) -> bool:
    tag = tag_of(part)
    if _is_boilerplate(part):
        return True
    if tag in HEADINGS or part.label in (SLOT, GROUP):
        return False
    if 2 * part.link_chars > part.chars and (tag != "p" or part.count >= MIN_ARTICLES):
        return True
    if tag in TEXT_TAGS:
        return False
    if 2 * sum(node.chars for node in part.walk() if _is_record(node)) > part.chars:
        return True
    if _CONTENT_LABEL.search(part.label) or _LEAD_LABEL.search(part.label):
        return False
    # Treat a named, text-only container that recurs among <p> elements as an ad or a notice.
    is_text_only = all(child.label == SLOT for child in part.children)
    paragraph_chars = sum(node.chars for node in body.walk() if tag_of(node) == "p")
    return (
        is_text_only
        and "." in part.label
        and part.count >= MIN_ARTICLES
        and 2 * paragraph_chars > body.chars
    )


def _headlines(part: Part, in_boilerplate: bool) -> Iterator[int]:
    """Yield `h1` block indices, skipping likely site names: constant headings that are links or in boilerplate."""
    if tag_of(part) == "h1":
        yield from (
            ()
            if (in_boilerplate or part.link_chars) and part.constants
            else part.blocks
        )
    else:
        for child in part.children:
            yield from (
                _headlines(child, in_boilerplate or _is_boilerplate(child))
                if child.blocks
                else ()
            )


def _is_boilerplate(part: Part) -> bool:
    return part.label.endswith(BOILERPLATE_MARKER)


def _constant_text_lengths(element: Part) -> dict[int, int]:
    """Return the lengths of the element's constant texts, keyed by text hash."""
    return {
        key: length
        for key, (length, articles) in element.constants.items()
        if len(articles) >= MIN_ARTICLES
    }


def _template_text_hashes(part: Part) -> set[int]:
    return set(_constant_text_lengths(part)).union(
        *(_template_text_hashes(child) for child in part.children if child.blocks)
    )


def _is_record(part: Part) -> bool:
    """Return whether `part` is a repeated multi-field container, excluding sections with headings and nested lists."""
    child_tags = {tag_of(child) for child in part.children}
    is_repeated_container = (
        part.repeated
        and tag_of(part) in ("div", "li", "article")
        and len(part.children) > 1
    )
    return is_repeated_container and child_tags.isdisjoint({"h1", "h2", "ul", "ol"})


def _holds_paragraphs(part: Part) -> bool:
    """Return whether `part` is a paragraph-level element or a repeated container wrapping each paragraph."""
    if tag_of(part) in PARAGRAPH_TAGS:
        return not _is_record(part)
    return (
        part.repeated
        and tag_of(part) == "div"
        and len(part.children) == 1
        and not part.children[0].repeated
    )


def _encloses_article(part: Part, page: Part) -> bool:
    """Return whether an element marked as boilerplate, such as a form or unclosed header, wraps the main content."""
    if 2 * part.chars < page.chars or "comment" in part.label:
        return False
    tags = {
        tag_of(node) for node in part.walk() if not node.repeated or node.label == "p"
    }
    return (
        "main" in tags
        or "article" in tags
        or ({"h1", "p"} <= tags and tag_of(part) in ("div", "form"))
    )
