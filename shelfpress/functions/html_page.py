"""Minimal HTML parser that implements enough of the standard to locate elements as a browser does.

Spark's XML functions reject ordinary HTML, so this parser runs inside the extraction tasks. It follows the
standard for comments, scripts, quoting, entities, truncated tags, omitted end tags, misnested and unclosed
formatting elements, and misplaced table content. Nesting depth is unlimited, and tree size is linear in page size.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5
from itertools import count
from operator import attrgetter

from shelfpress.settings import Selector

# Element categories from the HTML standard.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_TABLE_STRUCTURE_TAGS = frozenset("table tbody tfoot thead tr".split())
_TABLE_CHILD_TAGS = frozenset("caption col colgroup tbody td tfoot th thead tr".split())
_MARKER_TAGS = frozenset("applet caption marquee object td th".split())
_SCOPE_TAGS = _MARKER_TAGS | {"table"}
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_SPECIAL_TAGS = (
    _BLOCK_TAGS | _SCOPE_TAGS | _TABLE_CHILD_TAGS | {"button", "noscript", "select"}
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAG_PATTERN = (
    "iframe|noembed|noframes|script|style|template|textarea|title|xmp"
)
_RCDATA_TAGS = frozenset("textarea title".split())

# Each close rule is a pair: (open elements that the tag closes, scope boundaries that stop the search for them).
_PARAGRAPH_CLOSE_RULE = ({"p"}, _SCOPE_TAGS | {"button"})
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - {"address", "div", "p"}
_START_TAG_CLOSE_RULES = {
    "button": ({"button"}, _SCOPE_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SPECIAL_TAGS),
    "table": ({"table"}, _MARKER_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
}
_END_TAG_CLOSE_RULES = {
    **{tag: ({tag}, _SCOPE_TAGS) for tag in _SPECIAL_TAGS},
    **{tag: ({tag}, {"table"}) for tag in _TABLE_CHILD_TAGS | {"table"}},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
    "p": _PARAGRAPH_CLOSE_RULE,
}

# Tokenizer regex fragments, in syntax that is valid in both Python and Java. None of them backtracks.
_REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
# Everything up to the tag's closing ">". A ">" inside a quoted value does not close the tag.
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)[^>=]*+)*+"""
# Text, including any "<" that does not start markup.
_LITERAL_LESS_THAN = r"<(?![a-z!?]|/.)"
_TEXT = rf"(?:[^<]+|{_LITERAL_LESS_THAN})++"
_OPTIONAL_TEXT = rf"[^<]*+(?:{_LITERAL_LESS_THAN}[^<]*+)*+"
# A comment, or markup that browsers treat like one: a doctype, "<?...>" or an end tag without a name.
_COMMENT = r"<!--(?:-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?)|<(?:[!?]|/(?![a-z]))[^>]*+>?"
_TAG_NAME = r"[a-z][^\s/>]*+"
# A raw text element. Captures its name, which must be group 2 of the enclosing pattern, and its content.
_RAW_TEXT_ELEMENT = rf"<({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES}>((?:[^<]+|<(?!/\2[\s/>]))*+)[^>]*+>?"
# A token is one of these patterns plus any trailing text.
_MARKUP_PATTERNS = (
    rf"</({_TAG_NAME}){_ATTRIBUTES}>",
    _RAW_TEXT_ELEMENT,
    # A start tag, plus the content and end tag if the element contains only text.
    rf"<(?P<tag>{_TAG_NAME})({_ATTRIBUTES})>(?:([^<]*+)(</(?P=tag)>)|)",
    rf"({_COMMENT})",
    # Tags truncated by the end of the input.
    rf"</({_TAG_NAME}){_ATTRIBUTES}|<{_TAG_NAME}{_ATTRIBUTES}",
)
_TOKEN = re.compile(
    rf"(?:{'|'.join(_MARKUP_PATTERNS)}|^)({_OPTIONAL_TEXT})", _REGEX_FLAGS
)
_START_TAG = re.compile(rf"<({_TAG_NAME})({_ATTRIBUTES})>", _REGEX_FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#0*([0-9]+);?|#[xX][0-9a-fA-F]+;?|([0-9A-Za-z]+[;=]?))")
_WORD = re.compile(r"\S+", re.ASCII)
_LEVEL, _RANK, _REACH = map(attrgetter, ("level", "rank", "reach"))


def start_tag_pattern(tags: Collection[str | None]) -> str:
    """Build a ``regexp_extract_all`` pattern whose first group captures actual start tags with the given names.

    None matches any name. Comments, scripts and truncated tags are skipped and produce empty matches.
    """
    names = _TAG_NAME if None in tags else "|".join(sorted(map(re.escape, tags)))
    not_raw = rf"(?!<(?:{_RAW_TEXT_TAG_PATTERN})[\s/>])"
    other_tag = rf"</{_TAG_NAME}{_ATTRIBUTES}>?|(?!<(?:{names}|{_RAW_TEXT_TAG_PATTERN})[\s/>])<{_TAG_NAME}{_ATTRIBUTES}>?"
    return rf"(?is)\G(?:{_TEXT}|{other_tag}|{_COMMENT})*+(?:({not_raw}<{_TAG_NAME}{_ATTRIBUTES}>)|{_RAW_TEXT_ELEMENT})"


def _decode_entities(text: str, in_attribute: bool = False) -> str:
    def decode_entity(entity: re.Match) -> str:
        # In an attribute, "&copy=1" is part of a query string and not a copyright sign.
        if in_attribute and entity[2] and entity[2] not in html5:
            return entity[0]
        # Eight digits already exceed the Unicode range, so truncating longer numbers does not change the result.
        return unescape(f"&#{entity[1][:8]};" if entity[1] else entity[0])

    return _ENTITY.sub(decode_entity, text) if "&" in text else text


class Element:
    """An HTML element. Its ``nodes`` are child elements, text strings and None for each comment.

    Browsers clone all unclosed formatting elements into every later block, each clone the only child of the previous
    one. They all have the same text and content, so the innermost represents the whole *chain* of ``n_copies`` clones.
    """

    __slots__ = ("tag", "attributes", "n_copies", "nodes", "level", "rank", "reach")

    def __init__(
        self, tag: str, attributes: str = "", n_copies: int = 0, rank: int = 0
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.n_copies = n_copies
        self.rank = rank
        self.nodes = []

    def copy(self, n_copies: int = 1) -> Element:
        return Element(self.tag, self.attributes, n_copies, self.rank)

    def get(self, name: str) -> str | None:
        for (
            attribute_name,
            double_quoted,
            single_quoted,
            unquoted,
        ) in _ATTRIBUTE.findall(self.attributes):
            if attribute_name.lower() == name:
                return _decode_entities(
                    double_quoted or single_quoted or unquoted, in_attribute=True
                )
        return None

    def matches(self, selector: Selector) -> bool:
        if selector.attribute is None:
            return True
        if selector.value not in self.attributes and "&" not in self.attributes:
            return False
        value = self.get(selector.attribute)
        if value is None or selector.match == "equals":
            return value == selector.value
        return selector.value in (
            value if selector.match == "contains" else _WORD.findall(value)
        )

    def children(self) -> list[Element]:
        return [node for node in self.nodes if isinstance(node, Element)]

    def descendants(self) -> Iterator[Element | str | None]:
        pending = self.nodes[::-1]
        while pending:
            yield (node := pending.pop())
            if isinstance(node, Element):
                pending += node.nodes[::-1]

    def text(self) -> str:
        if len(self.nodes) == 1 and isinstance(self.nodes[0], str):
            return self.nodes[0]
        return "".join([node for node in self.descendants() if isinstance(node, str)])


class _OpenElements:
    """The ``stack`` of open elements and the list of active formatting elements (``unended``).

    Only active formatting elements have a ``rank``, which increases along that list. Two values are monotonic along
    the stack, which avoids linear scans: ``level`` is the running count of special elements, and ``reach`` is the rank
    up to which formatting needs no reopening. ``levels`` maps each tag to the levels of its open elements.

    ``elements`` is in insertion order, which equals document order unless error recovery has set ``moved``.
    """

    def __init__(self, root: Element) -> None:
        root.level, root.reach = 1, 0
        self.stack = [root]
        self.levels = defaultdict(lambda: [0])
        self.unended = []
        self.elements, self.moved = [], False
        # One index of formatting elements for the page and for each open cell, keyed by tag and by (tag, attributes).
        self._named = [defaultdict(list)]
        self._ranks = count(1)

    def _n_up_to(self, rank: int) -> int:
        return bisect_right(self.unended, rank, key=_RANK)

    def push(self, element: Element, at: int = 0) -> None:
        parent, tag = self.stack[at - 1], element.tag
        element.level, element.reach = (
            parent.level + (tag in _SPECIAL_TAGS),
            element.rank or parent.reach,
        )
        if at:
            self.stack.insert(at, element)
            insort(self.levels[tag], element.level)
        else:
            self.stack.append(element)
            self.levels[tag].append(element.level)
        if tag in _MARKER_TAGS:
            self._named.append(defaultdict(list))
            element.reach = next(self._ranks)

    def pop(self, at: int = -1) -> Element:
        levels = self.levels[(element := self.stack.pop(at)).tag]
        del levels[bisect_right(levels, element.level) - 1]
        if element.tag in _MARKER_TAGS:
            del self._named[-1], self.unended[self._n_up_to(element.reach) :]
        return element

    def return_to(self, tags: Collection[str]) -> None:
        while self.stack[-1].tag not in tags:
            self.pop()

    def close(
        self, target_tags: Collection[str], boundary_tags: Collection[str]
    ) -> bool:
        if (
            current_tag := self.stack[-1].tag
        ) in boundary_tags and current_tag not in target_tags:
            return False
        level = max([self.levels[tag][-1] for tag in target_tags])
        if in_scope := level > 0 and all(
            self.levels[tag][-1] <= level for tag in boundary_tags
        ):
            self.return_to(target_tags)
            self.pop()
        return in_scope

    def add(
        self, node: Element | str | None, fits_table: bool = False, at: int = -1
    ) -> Element | str | None:
        """Append a node to an open element. Misplaced table content goes before the table (foster parenting)."""
        if (
            foster_parented := self.stack[at].tag in _TABLE_STRUCTURE_TAGS
            and not fits_table
        ):
            at = bisect_left(self.stack, self.levels["table"][-1], key=_LEVEL) - 1
        index = len(nodes := self.stack[at].nodes) - foster_parented
        if isinstance(node, Element):
            self.elements.append(node)
            self.moved |= foster_parented
        elif index and isinstance(node, str) and isinstance(nodes[index - 1], str):
            # Pop the string from the list first so it can be extended in place, without a copy.
            node, suffix = nodes.pop(index := index - 1), node
            node += suffix
        nodes.insert(index, node)
        return node

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        decoded = _decode_entities(text) if "&" in text else text
        if (
            parent.tag in _TABLE_STRUCTURE_TAGS
            or self.unended
            or (parent.nodes and isinstance(parent.nodes[-1], str))
        ):
            is_table_whitespace = (
                parent.tag in _TABLE_STRUCTURE_TAGS and not _WORD.search(text)
            )
            if self.unended and not is_table_whitespace:
                self.reopen_formatting()
            self.add(decoded, is_table_whitespace)
        else:
            parent.nodes.append(decoded)

    def start(self, tag: str, attributes: str) -> Element | None:
        """Apply a start tag's implied end tags and add its element. Return it, unopened, if it can have children."""
        stack, levels = self.stack, self.levels
        if tag in _DOCUMENT_TAGS:
            return None
        if tag in _TABLE_CHILD_TAGS:
            if not levels["table"][-1]:
                return None
            self.return_to(
                _TABLE_STRUCTURE_TAGS
                if tag in ("td", "th")
                else _TABLE_STRUCTURE_TAGS - {tag} if tag == "tr" else {"table"}
            )
        elif tag in _START_TAG_CLOSE_RULES:
            self.close(*_START_TAG_CLOSE_RULES[tag])
        elif tag == "a" and self.unended:
            self.end_formatting(tag)
        if tag in _BLOCK_TAGS and levels["p"][-1]:
            self.close(*_PARAGRAPH_CLOSE_RULE)
        if tag in _HEADING_TAGS and stack[-1].tag in _HEADING_TAGS:
            self.pop()
        if self.unended and tag not in _BLOCK_TAGS and tag not in _TABLE_CHILD_TAGS:
            self.reopen_formatting()
        element = Element(tag, attributes)
        if stack[-1].tag in _TABLE_STRUCTURE_TAGS:
            self.add(element, tag in _TABLE_CHILD_TAGS)
        else:
            stack[-1].nodes.append(element)
            self.elements.append(element)
        if tag in _VOID_TAGS or (
            (tag == "svg" or levels["svg"][-1]) and attributes[-1:] == "/"
        ):
            return None
        return element

    def open(self, element: Element) -> None:
        if element.tag in _FORMATTING_TAGS:
            self.start_formatting(element)
        self.push(element)

    def end(self, tag: str) -> None:
        if tag in _FORMATTING_TAGS:
            self.end_formatting(tag)
        elif tag == self.stack[-1].tag:
            self.pop()
        elif tag in _DOCUMENT_TAGS or (
            tag in _TABLE_CHILD_TAGS and not self.levels["table"][-1]
        ):
            pass
        elif not self.close(
            *_END_TAG_CLOSE_RULES.get(tag, ({tag}, _SPECIAL_TAGS))
        ) and tag in ("br", "p"):
            self.add(Element(tag))

    def reopen_formatting(self) -> None:
        if self.unended[-1].rank > (reach := self.stack[-1].reach):
            self.push(
                self.add(
                    self.unended[-1].copy(len(self.unended) - self._n_up_to(reach))
                )
            )

    def _locate(self, entry: Element, alone: bool = True) -> int:
        """Return the stack index of an active formatting element, splitting it out of its chain of clones.

        Inner clones are always split off. Outer clones are split off too if ``alone`` is set.
        """
        if (index := bisect_left(self.stack, entry.rank, key=_REACH)) == len(
            self.stack
        ):
            return index
        if (chain := self.stack[index]).reach > entry.rank:
            self.moved = True
            inner = self.pop(index).copy(
                self._n_up_to(chain.reach) - self._n_up_to(entry.rank)
            )
            inner.nodes, chain.nodes, chain.n_copies = (
                chain.nodes,
                [inner],
                chain.n_copies - inner.n_copies,
            )
            chain.tag, chain.attributes, chain.rank = (
                entry.tag,
                entry.attributes,
                entry.rank,
            )
            self.push(inner, index)
            self.push(chain, index)
        if alone and chain.n_copies > 1:
            return (
                self._locate(self.unended[self._n_up_to(entry.rank) - 2], alone=False)
                + 1
            )
        return index

    def _forget(self, entry: Element) -> None:
        del self.unended[self._n_up_to(entry.rank) - 1]
        entry.rank = 0

    def start_formatting(self, element: Element) -> None:
        duplicates, element.rank = self._named[-1][
            element.tag, element.attributes
        ], next(self._ranks)
        duplicates[:] = filter(_RANK, duplicates)
        if len(duplicates) > 2:
            self._locate(duplicates[0])
            self._forget(duplicates[0])
        for entries in (duplicates, self._named[-1][element.tag], self.unended):
            entries.append(element)

    def end_formatting(self, tag: str) -> None:
        stack, entries = self.stack, self._named[-1][tag]
        while entries and not entries[-1].rank:
            entries.pop()
        if not entries:
            self.close({tag}, _SPECIAL_TAGS)
        for _ in range(8 if entries else 0):
            if (index := self._locate(entries[-1])) == len(stack) or stack[
                index
            ].level == stack[-1].level:
                while len(stack) > index:
                    self.pop()
                return self._forget(entries.pop())
            if stack[index].level >= self.levels["table"][-1]:
                self._adopt(
                    entries[-1],
                    index,
                    stack[bisect_right(stack, stack[index].level, key=_LEVEL)],
                )

    def _adopt(self, entry: Element, at: int, block: Element) -> None:
        """Run an adoption agency step: move the open ``block`` out of ``entry`` and clone ``entry`` inside it."""
        self.moved = True
        affected = slice(self._n_up_to(entry.rank) - 1, self._n_up_to(block.reach))
        stack_indexes = {
            node: self._locate(node) for node in self.unended[affected][1:][-3:]
        }
        block_index = self.stack.index(block, at)
        ranks = [node.rank for node in self.unended[affected]]
        retained = [
            *(node for node in stack_indexes if stack_indexes[node] >= block_index - 3),
            entry,
        ]
        for node in self.unended[affected]:
            node.rank = ranks[retained.index(node)] if node in retained else 0
        self.unended[affected], (*outer_clones, inner_clone) = retained, map(
            Element.copy, retained
        )
        inner_clone.nodes, block.nodes = (
            self.stack[block_index - 1].nodes.pop().nodes,
            [],
        )
        for index in sorted(
            {*range(at + 1, block_index)} - {*map(stack_indexes.get, retained)},
            reverse=True,
        ):
            self.pop(index)
        # Reorder the rest in place, since removing and reinserting them would shift every stack entry above them.
        self.levels[entry.tag][
            bisect_left(self.levels[entry.tag], block.level) - 1
        ] = block.level
        for index, node in enumerate([*outer_clones, block, inner_clone], at):
            parent, self.stack[index] = self.stack[index - 1], self.add(
                node, at=index - 1
            )
            node.level, node.reach = (
                parent.level + (node is block),
                node.rank or parent.reach,
            )


def _scan_list_item_prefixes(tokens: list[tuple[str, ...]]) -> str:
    """Concatenate the first text node of each ``li`` without building a tree. May add extra text but never truncates.

    The parser may ignore an end tag and merge the text around it, so only a tag that is guaranteed to start an
    element terminates a text node.
    """
    texts, collecting, has_text = [], False, False
    for _, raw_tag, raw_text, tag, _, content, _, _, _, text in tokens:
        if tag := (tag or raw_tag).lower():
            if tag == "li":
                collecting, has_text = True, False
            elif (
                has_text and tag not in _DOCUMENT_TAGS and tag not in _TABLE_CHILD_TAGS
            ):
                collecting = has_text = False
        if collecting and (raw_text or content or text):
            texts += [
                _decode_entities(raw_text) if tag in _RCDATA_TAGS else raw_text,
                _decode_entities(content),
                _decode_entities(text),
            ]
            has_text = True
    return "".join(texts)


def _list_items_may_match(
    tokens: list[tuple[str, ...]], patterns: Collection[str]
) -> bool:
    """Return False only if no pattern matches the first text node of any ``li``. Text-only items are a fast path."""
    pattern = "|".join(patterns)
    plain_items = "".join(
        [content for _, _, _, tag, _, content, _, _, _, _ in tokens if tag == "li"]
    )
    return bool(
        re.search(pattern, plain_items)
        or re.search(pattern, _scan_list_item_prefixes(tokens))
    )


def _build_tree(tokens: list[tuple[str, ...]]) -> list[Element]:
    """Build the tree and return all elements in document order, each with its child nodes."""
    tree = _OpenElements(root := Element(""))
    for (
        end_tag,
        raw_tag,
        raw_text,
        tag,
        attributes,
        content,
        paired_end_tag,
        comment,
        truncated_end_tag,
        text,
    ) in tokens:
        if end_tag:
            tree.end(end_tag.lower())
        elif tag:
            element = tree.start(tag := tag.lower(), attributes)
            if (
                element
                and paired_end_tag
                and not tree.unended
                and tag not in _TABLE_STRUCTURE_TAGS
            ):
                # Fast path: this element needs no error recovery, so skip pushing and popping it.
                if content:
                    element.nodes.append(
                        _decode_entities(content) if "&" in content else content
                    )
            else:
                if element:
                    tree.open(element)
                if content:
                    tree.add_text(content)
                if paired_end_tag:
                    tree.end(tag)
        elif raw_tag:
            element = tree.add(
                Element(tag := raw_tag.lower()), tag in ("script", "style", "template")
            )
            if raw_text and tag != "template":
                element.nodes.append(
                    _decode_entities(raw_text) if tag in _RCDATA_TAGS else raw_text
                )
        elif comment:
            tree.add(None, fits_table=True)
        elif truncated_end_tag.lower() in _FORMATTING_TAGS:
            tree.end_formatting(truncated_end_tag.lower())
        if text:
            tree.add_text(text)
    return (
        [node for node in root.descendants() if isinstance(node, Element)]
        if tree.moved
        else tree.elements
    )


class Page:
    """A parsed HTML page. Set ``start_tags`` if the input was reduced to start tags; no tree is built in that case.

    ``item_signs`` are prefilter regexes without anchors or lookarounds. If any are given and none matches the first
    text node of any ``li``, tree construction may be skipped, leaving the page with no elements.
    """

    def __init__(
        self, html: str, start_tags: bool = False, item_signs: Collection[str] = ()
    ) -> None:
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        if start_tags:
            self._elements = [
                Element(tag.lower(), attributes)
                for tag, attributes in _START_TAG.findall(html)
            ]
        else:
            tokens = _TOKEN.findall(html)
            self._elements = (
                _build_tree(tokens)
                if not item_signs or _list_items_may_match(tokens, item_signs)
                else []
            )

    def select(self, selector: Selector) -> Iterator[Element]:
        """Yield matching elements in document order. Results are cached by attribute string, which clones share."""
        tag, match_cache = selector.tag, {}
        for element in (
            self._elements
            if tag is None
            else [node for node in self._elements if node.tag == tag]
        ):
            if (is_match := match_cache.get(element.attributes)) is None:
                is_match = match_cache[element.attributes] = element.matches(selector)
            if is_match:
                yield element
