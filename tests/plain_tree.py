"""Reference implementation of the HTML standard's adoption agency algorithm for misnested formatting elements.

Supports a small set of tags and follows the standard step by step, creating every element clone.
"""

from __future__ import annotations

import re

from tests.brute_force import Node

FORMATTING_TAGS = {"a", "b", "i", "font"}
BLOCK_TAGS = {"div", "p", "ul", "li", "table"}
MARKER_TAGS = {"td", "object"}
SPECIAL_TAGS = BLOCK_TAGS | MARKER_TAGS | {"tr"}
SCOPE_TAGS = MARKER_TAGS | {"table"}


class ReferenceTreeBuilder:
    """HTML tree builder. ``active`` is the standard's list of active formatting elements, with None for a marker."""

    def __init__(self, markup):
        self.root = Node("#root")
        self.stack, self.active = [self.root], []
        for is_end, tag, css_class, text in re.findall(
            r"<(/?)(\w+)(?: class=(\w+))?>|([^<]+)", markup
        ):
            if text:
                self.reconstruct()
                self.insert(Node("#text", data=text))
            elif is_end:
                self.end_tag(tag)
            elif tag not in ("tr", "td") or self.in_scope("table", ()):
                self.start_tag(Node(tag, [("class", css_class)]))

    def in_scope(self, tag, boundary_tags):
        candidate = next(
            (
                node
                for node in reversed(self.stack)
                if node.tag == tag or node.tag in boundary_tags
            ),
            self.root,
        )
        return candidate if candidate.tag == tag else None

    def pop_through(self, node):
        while node in self.stack:
            if self.stack.pop().tag in MARKER_TAGS:
                while self.active.pop():
                    pass

    def since_marker(self):
        return self.active[
            max(
                (index + 1 for index, node in enumerate(self.active) if not node),
                default=0,
            ) :
        ]

    def insert(self, node, parent=None):
        parent = parent or self.stack[-1]
        siblings, index = parent.nodes, len(parent.nodes)
        if parent.tag in ("table", "tr") and node.tag not in ("tr", "td"):
            table = self.in_scope("table", ())
            siblings = next(
                candidate.nodes
                for candidate in [self.root, *self.root.find()]
                if table in candidate.nodes
            )
            index = siblings.index(table)
        if index and node.tag == siblings[index - 1].tag == "#text":
            siblings[index - 1].data += node.data
        else:
            siblings.insert(index, node)

    def reconstruct(self):
        start = len(self.active)
        while (
            start
            and self.active[start - 1]
            and self.active[start - 1] not in self.stack
        ):
            start -= 1
        for index in range(start, len(self.active)):
            self.active[index] = clone_node(self.active[index])
            self.insert(self.active[index])
            self.stack.append(self.active[index])

    def start_tag(self, node):
        while node.tag in ("tr", "td") and self.stack[-1].tag not in {"table", "tr"} - {
            node.tag
        }:
            self.pop_through(self.stack[-1])
        if node.tag in ("li", "table"):
            self.pop_through(
                self.in_scope(
                    node.tag,
                    MARKER_TAGS if node.tag == "table" else SPECIAL_TAGS - {"div", "p"},
                )
            )
        if node.tag == "a":
            self.adopt("a")
        if node.tag in BLOCK_TAGS:
            self.pop_through(self.in_scope("p", SCOPE_TAGS))
        elif node.tag not in ("tr", "td"):
            self.reconstruct()
        self.insert(node)
        self.stack.append(node)
        if node.tag in MARKER_TAGS:
            self.active.append(None)
        elif node.tag in FORMATTING_TAGS:
            duplicates = [
                entry
                for entry in self.since_marker()
                if (entry.tag, entry.attrs) == (node.tag, node.attrs)
            ]
            if len(duplicates) == 3:
                self.active.remove(duplicates[0])
            self.active.append(node)

    def end_tag(self, tag):
        boundaries_by_tag = {
            "li": SCOPE_TAGS | {"ul"},
            "span": SPECIAL_TAGS,
            **dict.fromkeys(("table", "tr", "td"), {"table"}),
        }
        if tag in FORMATTING_TAGS:
            self.adopt(tag)
        elif node := self.in_scope(tag, boundaries_by_tag.get(tag, SCOPE_TAGS)):
            self.pop_through(node)
        elif tag == "p":
            self.insert(Node("p"))

    def adopt(self, tag):
        stack, active = self.stack, self.active
        for _ in range(8):
            element = next(
                (node for node in reversed(self.since_marker()) if node.tag == tag),
                None,
            )
            if not element:
                return self.pop_through(self.in_scope(tag, SPECIAL_TAGS))
            stack_tail = stack[stack.index(element) :] if element in stack else []
            if any(node.tag in SCOPE_TAGS for node in stack_tail):
                return None
            if not (
                furthest_block := next(
                    (node for node in stack_tail if node.tag in SPECIAL_TAGS), None
                )
            ):
                self.pop_through(element)
                return active.remove(element)

            bookmark, last_node = element, furthest_block
            stack[stack.index(furthest_block) - 1].nodes.remove(furthest_block)
            for step, node in enumerate(
                reversed(stack_tail[1 : stack_tail.index(furthest_block)])
            ):
                if step >= 3 and node in active:
                    active.remove(node)
                if node not in active:
                    stack.remove(node)
                    continue
                active[active.index(node)] = stack[stack.index(node)] = clone = (
                    clone_node(node)
                )
                bookmark, clone.nodes, last_node = (
                    clone if last_node is furthest_block else bookmark,
                    [last_node],
                    clone,
                )
            self.insert(last_node, stack[stack.index(element) - 1])
            new_element = clone_node(element)
            new_element.nodes, furthest_block.nodes = furthest_block.nodes, [
                new_element
            ]
            active.insert(active.index(bookmark) + 1, new_element)
            stack.insert(stack.index(furthest_block) + 1, new_element)
            active.remove(element)
            stack.remove(element)
        return None


def clone_node(node):
    return Node(node.tag, list(node.attrs.items()))
