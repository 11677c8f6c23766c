"""Cut HTML pages into leaf blocks of text with the features of their place in the page."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple


class Block(NamedTuple):
    """Text of one block-level element, without that of blocks inside it."""

    text: str
    features: frozenset[str]


#: Elements whose content is never text of the page, with what ends them.
_SILENT = {tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?>", re.IGNORECASE)
           for tag in "script style noscript template iframe svg object canvas".split()}
#: Of these, those that hide the rest of the page if nothing ends them.
_ENDLESS = ("script", "style")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>"""
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)
#: Styles that hide an element; other styles say nothing about what it is for.
_UNSEEN = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
#: Hints and landmarks that a whole page can carry too, such as a layout with a sidebar or a form around it.
_WRAPPING = frozenset("form aside header footer nav address menu dialog".split()) | {"menu", "edge", "side", "form", "notice", "social"}
#: What marks the article itself.
_MARKED = frozenset(["in article", "in main", "named body", "tag h1"])
#: Words that make a block prose, and the share of a page's prose that only its wrappers hold.
_PROSE_WORDS, _WRAPPED_SHARE = 8, 0.8
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr canvas iframe object svg "
                    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover "
                    "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr "
                    "munder munderover semantics".split())
#: Parts of formulas that stand apart from the text before them.
_APART = ("annotation", "mtd")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their kind begins, unless one of the others lies between.
_IMPLIED_END = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",),
                "th": ("table",), "option": ("select",)}
#: Elements that say what their content is for.
_LANDMARKS = frozenset("article main nav header footer aside form button select textarea dialog head address menu".split())
#: What words in a class, id or role say about an element.
_HINTS = {word: hint for hint, listed in {
    "advert": "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toolbar skip toc",
    "edge": "header masthead footer copyright legal colophon contentinfo",
    "side": "sidebar side aside widget complementary related recommended trending popular more",
    "notice": "cookie cookies consent gdpr notice notification alert popup modal overlay paywall",
    "form": "form search newsletter subscribe subscription signup login register",
    "reader": "comment comments reply replies respond disqus discussion",
    "social": "share sharing social follow byline author meta tags",
    "hidden": "hidden none",
    "body": "article content main post entry story text body",
}.items() for word in listed.split()}


class _Open(NamedTuple):
    """An open element: its tag, what its content inherits, and what lies around it."""

    tag: str
    number: int
    ancestors: frozenset[str]
    nearest: str
    linked: bool
    block: int  # place in the stack of the nearest block-level element, itself included
    named: tuple[int, ...]  # numbers of the open elements that only a wrapper may be around an article


def blocks(page: str) -> list[Block]:
    """The blocks of a page in page order; the markup may be broken.

    An element that holds nearly all prose of the page wraps it, whatever its name says: a form
    around a whole page, or a layout named after its sidebar.  It does not if headlines or parts
    marked as the article lie outside it.
    """
    found, around = _blocks(page, frozenset())
    prose = [len(block.text) if len(block.text.split()) >= _PROSE_WORDS else 0 for block in found]
    held: Counter[int] = Counter()
    for size, named in zip(prose, around):
        held.update({number: size for number in named} if size else {})
    marked = [set(named) for block, named in zip(found, around) if block.features & _MARKED]
    wrappers = frozenset(number for number, size in held.items()
                         if size >= _WRAPPED_SHARE * sum(prose) and all(number in named for named in marked))
    return _blocks(page, wrappers)[0] if wrappers else found


def _blocks(page: str, wrappers: frozenset[int]) -> tuple[list[Block], list[tuple[int, ...]]]:
    """The blocks, and the numbers of the named elements around each; names of ``wrappers`` say nothing."""
    found: list[Block] = []
    around: list[tuple[int, ...]] = []
    stack = [_Open("", 0, frozenset(), "", False, 0, ())]
    # Open block-level elements, and for each of them the inline elements open right inside it.
    open_blocks: Counter[str] = Counter()
    open_inline: list[Counter[str]] = [Counter()]
    texts: list[str] = []
    linked, at, number, block = 0, 0, 0, stack[0]
    unended: set[str] = set()

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            found.append(Block(text, _features(text, linked, stack[-1], block.tag)))
            around.append(stack[-1].named)
        texts.clear()
        linked = 0

    def hear(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            texts.append(text)
            if stack[-1].linked:
                linked += len(text.strip())

    def silent_end(tag: str, start: int) -> int:
        """Where a silent element that starts at ``start`` ends, or 0 if it is not closed."""
        if tag not in unended:
            if end := _SILENT[tag].search(page, page.index(">", start)):
                return end.end()
            unended.add(tag)
        return len(page) if tag in _ENDLESS else 0

    def leave(depth: int) -> None:
        """Close all elements from this place in the stack on."""
        while len(stack) > depth:
            tag = stack.pop().tag
            if tag in _INLINE:
                open_inline[-1][tag] -= 1
            else:
                open_blocks[tag] -= 1
                open_inline.pop()

    def leave_tag(tag: str) -> None:
        """Close the last open element of this kind; an inline one only if no block began in it."""
        if (open_inline[-1] if tag in _INLINE else open_blocks)[tag]:
            depth = len(stack) - 1
            while stack[depth].tag != tag:
                depth = depth - 1 if tag in _INLINE or stack[depth].tag not in _INLINE else stack[depth].block
            leave(depth)

    def end_implied(tag: str) -> None:
        """Close what ends when this element begins."""
        if stack[stack[-1].block].tag == "p":
            leave(stack[-1].block)
        if tag in _IMPLIED_END and tag != "p" and open_blocks[tag]:
            depth = stack[-1].block
            while depth and stack[depth].tag != tag and stack[depth].tag not in _IMPLIED_END[tag]:
                depth = stack[depth - 1].block
            if depth and stack[depth].tag == tag:
                leave(depth)

    while match := _MARKUP.search(page, at):
        hear(page[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        ends, attributes = match[1] or match[4], match[3] or match[6] or ""
        if tag in _SILENT and not ends:
            if tag == "svg" and attributes.endswith("/"):
                continue
            if end := silent_end(tag, match.start()):
                at = end
                continue
        if tag not in _INLINE:
            close()
        elif tag == "br" or (tag in _APART and not ends):
            texts.append(" ")
        if ends:
            leave_tag(tag)
        else:
            if tag not in _INLINE:
                end_implied(tag)
            if tag not in _VOID and not attributes.endswith("/"):
                number += 1
                stack.append(_opened(stack[-1], len(stack), tag, attributes, number, number in wrappers))
                if tag in _INLINE:
                    open_inline[-1][tag] += 1
                else:
                    open_blocks[tag] += 1
                    open_inline.append(Counter())
        block = stack[stack[-1].block]
    hear(page[at:])
    close()
    return found, around


def _opened(parent: _Open, place: int, tag: str, attributes: str, number: int, wraps: bool) -> _Open:
    """An element with the ancestor features of its content and the nearest thing that tells its purpose."""
    own, nearest, named = set(), parent.nearest, parent.named
    if tag in _LANDMARKS and not (wraps and tag in _WRAPPING):
        own.add(f"in {tag}")
        nearest = tag
        if tag in _WRAPPING:
            named = (*parent.named, number)
    if attributes and tag not in ("body", "html"):
        for match in _NAMES.finditer(attributes):
            value = match[1] or match[2] or match[3] or match[0]
            if match[0][:5].lower() == "style":
                value = "hidden" if _UNSEEN.search(value) else ""
            for part in _NAME_PART.findall(value):
                hint = _HINTS.get(part.lower())
                if hint and not (wraps and hint in _WRAPPING):
                    own.add(f"named {hint}")
                    nearest = hint if hint != "body" or nearest == "" else nearest
                    if hint in _WRAPPING and named[-1:] != (number,):
                        named = (*named, number)
    return _Open(tag, number, parent.ancestors | own if own else parent.ancestors, nearest, parent.linked or tag == "a",
                 parent.block if tag in _INLINE else place, named)


def _features(text: str, linked: int, inside: _Open, tag: str) -> frozenset[str]:
    own = {"any", f"nearest {inside.nearest or 'nothing'}", f"tag {tag or 'none'}",
           "short" if len(text) < 30 else "long" if len(text) > 120 else "medium"}
    if text[-1] in ".!?:\"')":
        own.add("stops")
    if 2 * linked > len(text):
        own.add("linked")
    if "©" in text[:40]:
        own.add("copyright")
    return inside.ancestors | own
