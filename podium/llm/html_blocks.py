"""Cut web pages into blocks of text with the markup around each."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the key ends where one of its kind, or for p any block, begins.
SIBLINGS = frozenset("li dt dd tr td th option".split())

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*+\Z)"
    r"|<(?P<raw>script|style|title|template|iframe|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
    r"(?:.*?</(?P=raw)\b[^>]*+>|.*+\Z)"
    r"|<(?P<hidden>noscript|svg|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'](?=[^\"']*\Z))*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
#: Ends of elements that hide their content; without an end only the tag itself is hidden.
_HIDDEN_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*+>", re.I) for tag in ("noscript", "svg", "select")}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Block(NamedTuple):
    """A run of text: the elements around it (tag and names), the text, its characters in links."""

    path: tuple[str, ...]
    text: str
    linked: int


def page_blocks(html: str) -> list[Block]:
    """The page's visible texts in order; white space is one blank, references are decoded."""
    blocks, stack, parts, linked, links, at, endless = [], [], [], 0, 0, 0, set()

    def close_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                blocks.append(Block(tuple(name for tag, name in stack if tag not in INLINE), text, linked))
            parts.clear()
        linked = 0

    def pop_to(tag: str, barrier: frozenset[str] = frozenset()) -> None:
        nonlocal links
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == tag:
                links -= sum(t == "a" for t, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in barrier:
                return

    while token := _TOKEN.search(html, at):
        if token.start() > at:
            parts.append(html[at:token.start()])
            linked += links and token.start() - at
        at = token.end()
        if token["hidden"]:
            tag = token["hidden"].lower()
            if tag in endless or tag == "svg" and html[at - 2] == "/":
                continue
            if end := _HIDDEN_ENDS[tag].search(html, at):
                at = end.end()
            else:
                endless.add(tag)
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif token["end"]:
                pop_to(tag)
            elif tag not in VOID:
                stack.append((tag, tag))
                links += tag == "a"
            continue
        close_block()
        if token["end"]:
            pop_to(tag)
            continue
        pop_to("p", _CONTAINERS)
        if tag in SIBLINGS:
            pop_to(tag, _LISTS)
        if tag not in VOID:
            names = [next(filter(None, m.groups()), "") for m in _NAMES.finditer(token["rest"])] if token["rest"] else []
            stack.append((tag, " ".join([tag, *names])))
    parts.append(html[at:])
    close_block()
    return blocks


_CONTAINERS = frozenset("div section article main aside nav header footer table ul ol td th li form body".split())
_LISTS = frozenset("ul ol dl table".split())
