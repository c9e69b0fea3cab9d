"""Wrapper induction: infer union-free regular expressions over tags and text slots by aligning pages.

See Crescenzi, Mecca and Merialdo, "RoadRunner", 2001. Each page starts as an expression that matches only itself.
Aligning two expressions generalizes them at each mismatch: differing text becomes a slot, an unmatched node that
repeats a nearby one becomes a repeated group, and any other unmatched node becomes optional.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from changelake.llm.html_blocks import TEXT, Element, Text

GROUP = ""
# Maximum distance between similar nodes that form a repeated group, and maximum child count before collapsing.
_MAX_REPEAT_PERIOD = 4
_MAX_SEQUENCE_LENGTH = 48


class Slot(NamedTuple):
    """Text statistics for one position across pages. ``constant`` is the hash of the text if it never varied."""

    pages: int
    chars: int
    link_chars: int
    constant: int | None

    @classmethod
    def of(cls, blocks: Sequence[Text]) -> Slot:
        texts, link_chars = zip(*blocks)
        return cls(
            1,
            sum(map(len, texts)),
            sum(link_chars),
            xxh3_64_intdigest("\n".join(texts).encode()),
        )

    def plus(self, other: Slot) -> Slot:
        constant = self.constant if self.constant == other.constant else None
        return Slot(
            self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            constant,
        )


class Node(NamedTuple):
    """An element, a :data:`GROUP` or a text ``slot``. ``places`` lists a page's outline positions that map to it."""

    label: str
    children: tuple[Node, ...] = ()
    optional: bool = False
    repeated: bool = False
    slot: Slot | None = None
    places: tuple[int, ...] = ()

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def expression(self) -> str:
        """In the usual notation, such as ``<ul>(<li>#text</li>)+</ul>``."""
        body = "".join(child.expression() for child in self.children)
        if self.label == TEXT:
            body = "#constant" if self.slot and self.slot.constant is not None else TEXT
        elif self.label != GROUP:
            body = f"<{self.label}>{body}</{self.label}>"
        quantifier = ("", "+", "?", "*")[2 * self.optional + self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def to_json(self) -> str:
        return json.dumps(self, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Node:
        def build_node(label, children, optional, repeated, slot, _) -> Node:
            return cls(
                label,
                tuple(build_node(*child) for child in children),
                optional,
                repeated,
                slot and Slot(*slot),
            )

        return build_node(*json.loads(text))


class Outline(NamedTuple):
    """A page's ``shape``, with consecutive identical nodes collapsed, plus its text ``blocks`` and their ``places``.

    ``places`` index the shape's text nodes in document order. Many pages from the same host share a shape.
    """

    shape: Node
    blocks: list[Text]
    places: list[int]

    @classmethod
    def of(cls, part: Element | Text) -> Outline:
        if isinstance(part, Text):
            return cls(Node(TEXT), [part], [0])
        children, blocks, positions, prev_shape, offset, slot_count = (
            [],
            [],
            [],
            None,
            0,
            0,
        )
        for child in map(cls.of, part.children):
            if child.shape == prev_shape:
                children[-1] = Node(
                    prev_shape.label, prev_shape.children, repeated=True
                )
            else:
                children.append(child.shape)
                prev_shape, offset, slot_count = (
                    child.shape,
                    slot_count,
                    slot_count + max(child.places) + 1,
                )
            blocks += child.blocks
            positions += [offset + position for position in child.places]
        return cls(Node(part.label, tuple(children)), blocks, positions)

    def slots(self) -> list[Slot]:
        """Return this page's text statistics for each position."""
        blocks_by_position: dict[int, list[Text]] = {}
        for position, block in zip(self.places, self.blocks):
            blocks_by_position.setdefault(position, []).append(block)
        return [
            Slot.of(blocks_by_position[position])
            for position in range(len(blocks_by_position))
        ]


def fill_text_nodes(shape: Node, field: str, values: Iterator) -> Node:
    """Return ``shape`` with ``field`` set on each text node, consuming ``values`` in document order."""
    if shape.label == TEXT:
        return shape._replace(**{field: next(values)})
    return shape._replace(
        children=tuple(
            fill_text_nodes(child, field, values) for child in shape.children
        )
    )


def collapse_long_sequences(node: Node, page_count: int) -> Node:
    """Collapse long child sequences in a shape shared by ``page_count`` pages, counting each page once per slot."""
    children = node.children
    if node.label != GROUP and len(children) > _MAX_SEQUENCE_LENGTH:
        children = _generalize_parts(children, ())
    slot = node.slot and node.slot._replace(pages=page_count)
    return node._replace(
        children=tuple(
            collapse_long_sequences(child, page_count) for child in children
        ),
        slot=slot,
    )


def prune_wrapper(wrapper: Node, labels: set[str]) -> Node:
    """Drop the members of large groups that cannot align with any node of a page with these ``labels``."""
    if wrapper.label != GROUP and wrapper.label not in labels:
        return wrapper
    children, unmatched = wrapper.children, count()
    if wrapper.label == GROUP and len(children) > _MAX_SEQUENCE_LENGTH:
        # Keep a few unmatched members so that the group stays longer than any tandem repeat pattern in the page.
        children = [
            child
            for child in children
            if child.label in labels or next(unmatched) <= _MAX_REPEAT_PERIOD
        ]
    return wrapper._replace(
        children=tuple(prune_wrapper(child, labels) for child in children)
    )


def generalize(ours: Node, theirs: Node) -> Node:
    """Return an expression matching anything either node matches. They must share a label, or one must be a group."""
    optional = ours.optional or theirs.optional
    if GROUP in (ours.label, theirs.label):
        return _build_repeated_group([_members(ours), _members(theirs)])._replace(
            optional=optional
        )
    slot = (
        ours.slot.plus(theirs.slot)
        if ours.slot and theirs.slot
        else ours.slot or theirs.slot
    )
    children = (
        _generalize_parts(ours.children, theirs.children) if ours.label != TEXT else ()
    )
    return Node(
        ours.label,
        children,
        optional,
        ours.repeated or theirs.repeated,
        slot,
        ours.places + theirs.places,
    )


def _generalize_parts(ours: Sequence[Node], theirs: Sequence[Node]) -> tuple[Node, ...]:
    if max(len(ours), len(theirs)) > _MAX_SEQUENCE_LENGTH:
        return (
            _collapse_parts(
                [part._replace(optional=True) for part in (*ours, *theirs)]
            ),
        )
    if list(map(_repeat_key, ours)) != list(map(_repeat_key, theirs)):
        for pattern in dict.fromkeys(
            [*_find_tandem_repeats(ours), *_find_tandem_repeats(theirs)]
        ):
            ours, theirs = _collapse_tandem_repeat(
                ours, pattern
            ), _collapse_tandem_repeat(theirs, pattern)
    pairs = _align(ours, theirs)
    parts = [
        generalize(*pair) if all(pair) else (pair[0] or pair[1])._replace(optional=True)
        for pair in pairs
    ]
    is_unmatched = [not all(pair) for pair in pairs]
    while any(is_unmatched):
        position = is_unmatched.index(True)
        is_unmatched[position] = False
        if span := _find_repetition(parts, position):
            parts[span], is_unmatched[span] = [_collapse_parts(parts[span])], [True]
    return tuple(parts)


def _find_tandem_repeats(parts: Sequence[Node]) -> Iterator[tuple]:
    """Yield the multi-node key patterns known to repeat: those of existing groups and those repeated consecutively."""
    yield from (
        tuple(map(_repeat_key, part.children)) for part in parts if part.label == GROUP
    )
    keys = tuple(map(_repeat_key, parts))
    for period in range(2, _MAX_REPEAT_PERIOD + 1):
        for start in range(period, len(keys)):
            pattern = keys[start - period : start]
            is_flat_and_distinct = (
                len({key for key in pattern if key[0] != GROUP}) == period
            )
            if is_flat_and_distinct and pattern == keys[start : start + period]:
                yield pattern


def _collapse_tandem_repeat(parts: Sequence[Node], pattern: tuple) -> list[Node]:
    """Replace each run of ``pattern`` in ``parts`` with a single repeated group."""
    collapsed = []
    keys = tuple(map(_repeat_key, parts))
    position = 0
    while position < len(parts):
        repetitions = []
        while keys[position : position + len(pattern)] == pattern:
            repetitions.append(parts[position : position + len(pattern)])
            position += len(pattern)
        collapsed.append(
            _build_repeated_group(repetitions) if repetitions else parts[position]
        )
        position += not repetitions
    return collapsed


def _align(
    ours: Sequence[Node], theirs: Sequence[Node]
) -> list[tuple[Node | None, Node | None]]:
    """Return the sequence alignment with the highest total similarity. Unmatched nodes are paired with None."""
    our_paths = list(map(_label_paths, ours))
    their_paths = list(map(_label_paths, theirs))
    scores = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i in reversed(range(len(ours))):
        for j in reversed(range(len(theirs))):
            scores[i][j] = max(
                scores[i + 1][j],
                scores[i][j + 1],
                scores[i + 1][j + 1] + len(our_paths[i] & their_paths[j]),
            )
    pairs, i, j = [], 0, 0
    while i < len(ours) and j < len(theirs):
        similarity = len(our_paths[i] & their_paths[j])
        is_match = similarity > 0 and scores[i][j] == scores[i + 1][j + 1] + similarity
        advance_ours = is_match or scores[i][j] == scores[i + 1][j]
        advance_theirs = is_match or not advance_ours
        pairs.append(
            (ours[i] if advance_ours else None, theirs[j] if advance_theirs else None)
        )
        i, j = i + advance_ours, j + advance_theirs
    return [
        *pairs,
        *((part, None) for part in ours[i:]),
        *((None, part) for part in theirs[j:]),
    ]


def _label_paths(part: Node, depth: int = 3) -> set[tuple[str, ...]]:
    """Return the label paths rooted at ``part``, up to ``depth``. Nodes with different labels share no paths."""
    paths = set()
    for member in _members(part):
        subpaths = (
            (
                path
                for child in member.children
                for path in _label_paths(child, depth - 1)
            )
            if depth > 1
            else ()
        )
        paths |= {(member.label,), *((member.label, *path) for path in subpaths)}
    return paths


def _members(part: Node) -> tuple[Node, ...]:
    return part.children if part.label == GROUP else (part._replace(optional=False),)


def _repeat_key(member: Node) -> tuple[str, bool]:
    """Return the key used to detect repeats: the node's label and whether it contains only text."""
    return member.label, all(child.label == TEXT for child in member.children)


def _find_repetition(parts: Sequence[Node], position: int) -> slice | None:
    """Return the slice from the unmatched node at ``position`` to the nearest node it repeats, or None."""
    keys = set(map(_repeat_key, _members(parts[position])))
    for distance in range(1, _MAX_REPEAT_PERIOD + 1):
        for neighbor in (position - distance, position + distance):
            if 0 <= neighbor < len(parts) and not keys.isdisjoint(
                map(_repeat_key, _members(parts[neighbor]))
            ):
                return slice(min(position, neighbor), max(position, neighbor) + 1)
    return None


def _collapse_parts(parts: Sequence[Node]) -> Node:
    """Collapse consecutive ``parts`` into a single repeated group that matches them."""
    return _build_repeated_group(list(map(_members, parts)))._replace(
        optional=all(part.optional for part in parts)
    )


def _build_repeated_group(repetitions: Sequence[Sequence[Node]]) -> Node:
    """Build a group with one member per repeat key, optional unless all ``repetitions`` have it and agree on order."""
    members: dict[tuple, Node] = {}
    for member in (
        member
        for nodes in sorted(repetitions, key=len, reverse=True)
        for member in nodes
    ):
        key = _repeat_key(member)
        members[key] = generalize(members[key], member) if key in members else member
    if len(members) == 1:
        return members.popitem()[1]._replace(repeated=True)
    key_sequences = [list(map(_repeat_key, nodes)) for nodes in repetitions]
    in_order = all(
        keys == [key for key in members if key in keys] for keys in key_sequences
    )
    required = set(members).intersection(*key_sequences) if in_order else set()
    children = (
        part if key in required else part._replace(optional=True)
        for key, part in members.items()
    )
    return Node(GROUP, tuple(children), repeated=True)
