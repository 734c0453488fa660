"""Wrapper induction: infer page templates, as union-free regular expressions over tags and text, by pairwise alignment.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A text mismatch becomes a slot. On a tag mismatch,
the unmatched elements become a repetition if they resemble their siblings, and optional otherwise.
A page is represented as an expression that has not been generalised yet.
"""

from collections.abc import Iterator, Sequence

SLOT = "#text"
GROUP = "#group"

# Text belongs to the template if an element contains it on every page, across at least this many distinct articles.
MIN_ARTICLES = 3
# Above this size, a wrapper's rarest parts are pruned. Aligning a page that contains them adds them back.
MAX_PARTS = 2000

_MAX_PERIOD = 3

# Maps the hash of each text that is constant within a part to its length and a sample of the articles it appeared in.
Constants = dict[int, tuple[int, tuple[int, ...]]]


class Part:
    """A wrapper tree node: an element, a text slot, or a repeating group of elements. Alignment never mutates it.

    `count` is the number of occurrences, and `chars` and `link_chars` are the total text and link text lengths over
    them. `blocks` holds the indices of the current page's text blocks within the part; it is empty in stored wrappers.
    """

    __slots__ = (
        "label",
        "children",
        "optional",
        "repeated",
        "count",
        "chars",
        "link_chars",
        "constants",
        "blocks",
    )

    def __init__(
        self,
        label,
        children,
        optional,
        repeated,
        count,
        chars,
        link_chars,
        constants,
        blocks=(),
    ):
        self.label: str = label
        self.children: Sequence[Part] = children
        self.optional: bool = optional
        self.repeated: bool = repeated
        self.count: int = count
        self.chars: int = chars
        self.link_chars: int = link_chars
        self.constants: Constants = constants
        self.blocks: Sequence[int] = blocks

    @classmethod
    def around(cls, label: str, children: Sequence["Part"]) -> "Part":
        """Create a parent element or group for `children`, with an occurrence count of 1."""
        chars, link_chars, blocks = 0, 0, []
        for child in children:
            chars += child.chars
            link_chars += child.link_chars
            blocks += child.blocks
        return cls(label, children, False, False, 1, chars, link_chars, {}, blocks)

    @classmethod
    def from_lists(cls, serialized: list) -> "Part":
        """Deserialize a wrapper from the output of `as_lists`."""
        label, children, *fields, constants = serialized
        constants = {
            key: (length, tuple(articles)) for key, length, articles in constants
        }
        return cls(
            label, [cls.from_lists(child) for child in children], *fields, constants
        )

    def as_lists(self) -> list:
        """Serialize the wrapper to JSON-compatible nested lists."""
        fields = self.optional, self.repeated, self.count, self.chars, self.link_chars
        constants = [(key, *value) for key, value in self.constants.items()]
        return [
            self.label,
            [child.as_lists() for child in self.children],
            *fields,
            constants,
        ]

    def changed(self, **changes) -> "Part":
        """Return a copy with the given fields replaced."""
        return Part(
            *(changes.get(name, getattr(self, name)) for name in self.__slots__)
        )

    def walk(self) -> Iterator["Part"]:
        """Yield this part and its descendants in document order."""
        stack = [self]
        while stack:
            part = stack.pop()
            yield part
            stack += reversed(part.children)

    def __str__(self) -> str:
        """Format the wrapper as a regular expression, such as `<ul>(<li>#text</>)+</>`."""
        inner = "".join([str(child) for child in self.children])
        text = (
            SLOT
            if self.label == SLOT
            else inner if self.label == GROUP else f"<{self.label}>{inner}</>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text


def generalise(left: Part, right: Part) -> Part:
    """Merge two wrappers into one that matches the pages of both, keeping the blocks of `right`."""
    return _merge_parts(left, right, across_pages=True)


def prune_wrapper(wrapper: Part) -> Part:
    """Drop the least frequent parts so that the wrapper has at most `MAX_PARTS`."""
    counts = sorted((part.count for part in wrapper.walk()), reverse=True)

    def drop_rare_parts(part: Part) -> Part:
        frequent_children = [
            drop_rare_parts(child)
            for child in part.children
            if child.count > counts[MAX_PARTS]
        ]
        return part.changed(children=frequent_children)

    return drop_rare_parts(wrapper) if len(counts) > MAX_PARTS else wrapper


def merge_repeated_parts(parts: Sequence[Part]) -> Part:
    """Merge adjacent siblings into one repeated part, using divide and conquer because there may be many."""
    if len(parts) == 1:
        return parts[0]
    left = merge_repeated_parts(parts[: len(parts) // 2])
    right = merge_repeated_parts(parts[len(parts) // 2 :])
    merged = _merge_parts(left, right, across_pages=False)
    merged.optional, merged.repeated = left.optional and right.optional, True
    return merged


def alike(left: Part, right: Part) -> bool:
    """Return whether two parts have the same label and share most of their child labels."""
    return left.label == right.label and _overlap(left, right) > 0.5


def _intersect_constants(left: Constants, right: Constants) -> Constants:
    return {
        key: (left[key][0], _limit_articles(left[key][1] + right[key][1]))
        for key in left.keys() & right.keys()
    }


def _limit_articles(articles: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(sorted(set(articles))[:MIN_ARTICLES])


def _merge_parts(left: Part, right: Part, across_pages: bool) -> Part:
    """Merge two parts that are at the same position on different pages, or are siblings on the same pages."""
    return Part(
        left.label,
        (
            ()
            if left.label == SLOT
            else _align(left.children, right.children, across_pages)
        ),
        left.optional or right.optional,
        left.repeated or right.repeated,
        left.count + right.count,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        (
            _intersect_constants(left.constants, right.constants)
            if across_pages
            else left.constants | right.constants
        ),
        right.blocks if across_pages else [*left.blocks, *right.blocks],
    )


def _align(
    left: Sequence[Part], right: Sequence[Part], across_pages: bool
) -> list[Part]:
    labels = [part.label for part in left]
    # Align identical label sequences by position, unless there are duplicate labels and the paired parts differ.
    if labels == [part.label for part in right] and (
        len(set(labels)) == len(labels) or all(map(alike, left, right))
    ):
        return [
            _merge_parts(left_part, right_part, across_pages)
            for left_part, right_part in zip(left, right)
        ]
    aligned = [
        (
            _merge_parts(left_part, right_part, across_pages)
            if left_part and right_part
            else (left_part or right_part).changed(optional=True)
        )
        for left_part, right_part in _weighted_lcs_pairs(
            _apply_matching_groups(left, right), _apply_matching_groups(right, left)
        )
    ]
    for period in range(1, _MAX_PERIOD + 1):
        aligned = _collapse_repeats(aligned, period)
    return aligned


def _overlap(left: Part, right: Part) -> float:
    left_labels = {part.label for part in left.children}
    right_labels = {part.label for part in right.children}
    required = {
        part.label for part in (*left.children, *right.children) if not part.optional
    }
    return (
        len(left_labels & right_labels) / len(required | (left_labels & right_labels))
        if required
        else 1.0
    )


def _weighted_lcs_pairs(
    left: Sequence[Part], right: Sequence[Part]
) -> list[tuple[Part | None, Part | None]]:
    """Pair parts by weighted longest common subsequence. Unmatched parts stay in order and are paired with None."""
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            pair_score = (
                scores[i + 1][j + 1] + _match_score(left[i], right[j])
                if left[i].label == right[j].label
                else 0
            )
            scores[i][j] = max(pair_score, scores[i + 1][j], scores[i][j + 1])

    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        take_left = scores[i][j] > scores[i][j + 1] or scores[i][j] == scores[i + 1][j]
        take_right = scores[i][j] > scores[i + 1][j]
        pairs.append((left[i] if take_left else None, right[j] if take_right else None))
        i, j = i + take_left, j + take_right
    return [
        *pairs,
        *((part, None) for part in left[i:]),
        *((None, part) for part in right[j:]),
    ]


def _match_score(left: Part, right: Part) -> float:
    """Score the similarity of two parts with the same label by structure, mean text length and link density."""
    min_length, max_length = sorted(
        (left.chars / left.count, right.chars / right.count)
    )
    link_density_diff = abs(
        left.link_chars / left.chars - right.link_chars / right.chars
    )
    return 1.5 + 2 * _overlap(left, right) + min_length / max_length - link_density_diff


def _as_group(parts: Sequence[Part]) -> Part:
    if len(parts) == 1:
        return parts[0]
    group = Part.around(GROUP, [part.changed(optional=False) for part in parts])
    return group.changed(
        optional=all(part.optional for part in parts),
        count=min(part.count for part in parts),
    )


def _apply_matching_groups(
    parts: Sequence[Part], reference_parts: Sequence[Part]
) -> list[Part]:
    """Group each run of parts whose labels match a group in `reference_parts`."""
    parts = list(parts)
    for labels in dict.fromkeys(
        tuple(c.label for c in ref.children)
        for ref in reference_parts
        if ref.label == GROUP
    ):
        grouped, pos = [], 0
        while pos < len(parts):
            instances = []
            while (
                len(labels) > 1
                and tuple(part.label for part in parts[pos : pos + len(labels)])
                == labels
            ):
                instances.append(_as_group(parts[pos : pos + len(labels)]))
                pos += len(labels)
            grouped.append(merge_repeated_parts(instances) if instances else parts[pos])
            pos += not instances
        parts = grouped
    return parts


def _collapse_repeats(parts: list[Part], period: int) -> list[Part]:
    """Collapse consecutive similar chunks of `period` parts into a repetition if any chunk is entirely optional."""
    collapsed, pos = [], 0
    while pos < len(parts):
        stop = pos + period
        while stop + period <= len(parts) and all(
            map(alike, parts[pos : pos + period], parts[stop : stop + period])
        ):
            stop += period
        chunks = [parts[start : start + period] for start in range(pos, stop, period)]
        if len(chunks) > 1 and any(
            all(part.optional for part in chunk) for chunk in chunks
        ):
            collapsed.append(
                merge_repeated_parts([_as_group(chunk) for chunk in chunks])
            )
            pos = stop
        else:
            step = max(1, stop - pos - period)
            collapsed += parts[pos : pos + step]
            pos += step
    return collapsed
