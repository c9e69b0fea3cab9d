"""Parse HTML, including malformed markup, into a properly nested tree of block elements and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Deeper elements are flattened into their parent, except for the innermost few levels and those that add a role.
MAX_DEPTH = 48
_SPARE_DEPTH = 8

TEXT = "#text"
# Label suffixes for the article, a possible article container, likely boilerplate and definite boilerplate.
ARTICLE, MAIN, SUSPECT, FURNITURE = "@article", "@main", "@suspect", "@furniture"

# Raw text elements, whose content is neither parsed as markup nor emitted as text.
_RAW_TAGS = "script style title textarea noscript noembed noframes iframe".split()
# Elements that start and end a block of text. All others are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Void elements and document-level wrappers.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset("comment comments discussion replies reply".split())
_BOILERPLATE_HINT_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_REMAINDER_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>{"|".join(_RAW_TAGS)})(?=[\s/>]) .*? (?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
            | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REMAINDER_PATTERN})>?
            | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Names such as with-sidebar or category-social describe a layout or topic and do not indicate boilerplate.
_LAYOUT_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S*+"
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An element node. ``label`` combines the tag, first class and role; ``children`` holds element and text nodes."""

    label: str
    children: list


class Text(NamedTuple):
    """A text block and the number of its characters that are inside links."""

    text: str
    link_chars: int


def parse_page(html: str) -> Element:
    """Parse a page into a tree of elements that contain text, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        if tag := markup["tag"]:
            if markup["slash"]:
                builder.end(tag.lower())
            else:
                builder.start(tag.lower(), markup["attributes"])
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        # Parallel stacks of open tags and the elements receiving their content (an ancestor once a tag is flattened).
        self._tags = [""]
        self._open = [Element("body", [])]
        self._times_open: dict[str, int] = defaultdict(int)
        # Maps each depth to the roles of the elements retained between MAX_DEPTH and that depth.
        self._deep_roles: dict[int, tuple[str, ...]] = {}
        self._pieces: list[Text] = []
        # Pending text blocks interrupted by inline boilerplate such as a button, keyed by depth.
        self._interrupted: dict[int, list[Text]] = {}
        self._in_link = False

    def add_text(self, raw: str) -> None:
        text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw)) if "&" in raw else raw
        self._pieces.append(Text(text, len(text.strip()) if self._in_link else 0))

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            self._push(tag, _build_label(tag, attributes))
        elif tag not in _IGNORED_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            label = _build_label(tag, attributes)
            is_boilerplate = label.endswith(
                (SUSPECT, FURNITURE)
            ) and not attributes.endswith("/")
            if is_boilerplate and self._tags[-1] != "pre":
                self._push(tag, label)
                self._interrupted[len(self._tags)], self._pieces = self._pieces, []

    def end(self, tag: str) -> None:
        self._in_link &= tag not in ("a", "li", "p", "td")
        if self._times_open.get(tag):
            while self._pop() != tag:
                continue
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Element:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._open[0]

    def _push(self, tag: str, label: str) -> None:
        self._tags.append(tag)
        self._open.append(Element(label, []))
        self._times_open[tag] += 1
        if (depth := len(self._open) - 1 - _SPARE_DEPTH) >= MAX_DEPTH:
            self._flatten(depth)

    def _flatten(self, depth: int) -> None:
        parent, element = self._open[depth - 1 : depth + 1]
        if element is parent:
            return
        roles = self._deep_roles.get(depth - 1, ())
        role = next(
            filter(element.label.endswith, (ARTICLE, MAIN, SUSPECT, FURNITURE)), None
        )
        # A SUSPECT element may just wrap the article, so one inside the article is kept too. Other roles are inherited.
        if role and role not in (roles[-1:] if role == SUSPECT else roles):
            roles += (role,)
        else:
            parent.children.extend(element.children)
            self._open[depth] = parent
        self._deep_roles[depth] = roles

    def _pop(self) -> str:
        self._end_block()
        self._pieces = self._interrupted.pop(len(self._tags), [])
        if (element := self._open.pop()).children and element is not self._open[-1]:
            self._open[-1].children.append(element)
        self._times_open[self._tags[-1]] -= 1
        return self._tags.pop()

    def _end_block(self) -> None:
        if self._pieces:
            texts, link_chars = zip(*self._pieces)
            if text := " ".join("".join(texts).split()):
                self._open[-1].children.append(
                    Text(text, min(sum(link_chars), len(text)))
                )
            self._pieces = []


def _build_label(tag: str, attributes: str) -> str:
    attr_values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    first_class = (
        re.match(r"\s*([a-z_-]+)", attr_values["class"])
        if "class" in attr_values
        else None
    )
    return (f"{tag}.{first_class[1]}" if first_class else tag) + _infer_role(
        tag, attr_values
    )


def _infer_role(tag: str, attr_values: dict[str, str]) -> str:
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or attr_values.get("role") in _BOILERPLATE_ROLES
    ):
        return FURNITURE
    # Ignore heading ids: they usually repeat the heading text and say nothing about its role.
    names = (
        attr_values.get("class", "")
        + " "
        + ("" if tag[1:].isdigit() else attr_values.get("id", ""))
    )
    words = (
        re.findall("[a-z]+", _LAYOUT_NAME_PATTERN.sub("", names)) if attr_values else []
    )
    if words and words[0] in _COMMENT_WORDS:
        return FURNITURE
    if tag == "article" or attr_values.get("itemprop") == "articlebody":
        return ARTICLE
    if tag == "main" or attr_values.get("role") == "main":
        return MAIN
    has_boilerplate_hint = not (
        _BOILERPLATE_HINT_WORDS.isdisjoint(words) and _COMMENT_WORDS.isdisjoint(words)
    )
    return SUSPECT if has_boilerplate_hint or tag in ("form", "header") else ""
