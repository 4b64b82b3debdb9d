"""Text blocks of a web page with their tag paths, and the features a labeller reads."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

PATH_WIDTH, WORD_WIDTH = 48, 32
#: Elements whose content is never text of the page.
HIDDEN = "script|style|template|noscript|title|svg|iframe|textarea|select"
#: Elements that stand inside a line; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>[^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+)>|<[/!?a-z][^>]*+>",
    re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


#: Starts of elements that hide all that follows when nothing closes them.
UNCLOSED = re.compile(rf"<!--|<(?:{HIDDEN})\b", re.I)
#: How much less an element says about a block than the element inside it.
FADE = np.float32(0.85)


class Block(NamedTuple):
    text: str
    path: np.ndarray
    linked: int


class _OpenTags:
    """The open elements, with a path vector each; no step depends on how many are open."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.paths = [np.zeros(PATH_WIDTH, np.float32)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def innermost(self, *tags: str) -> int:
        """The place of the last opened of these tags, -1 if none is open."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def open(self, tag: str, names: str) -> None:
        self.places[tag].append(len(self.tags))
        self.tags.append(tag)
        outer = self.paths[-1]
        self.paths.append(outer if tag in INLINE else FADE * outer + _name_vector(f"{tag} {names}".lower()))

    def close(self, place: int) -> None:
        """Close the element at this place and all within it."""
        for tag in self.tags[place:]:
            self.places[tag].pop()
        del self.tags[place:], self.paths[place + 1:]


def blocks(html: str) -> list[Block]:
    """Blocks in page order: text with references decoded and single spaces, tag path, linked characters.

    Unclosed and crossing tags are taken as browsers do; a ``<`` that opens no tag is text.
    Time grows with the length of the page, however deeply its elements are nested.
    """
    tagged = html.rfind(">") + 1
    if "<" in html[tagged:]:  # no tag can end here, so none is looked for
        hidden = UNCLOSED.search(html, tagged)
        html = html[:tagged] + html[tagged:hidden.start() if hidden else None].replace("<", "&lt;")
    found: list[Block] = []
    opened = _OpenTags()
    parts: list[str] = []
    linked, at = 0, 0

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, opened.paths[-1], linked))
            parts.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += (m.start() - at) * bool(opened.places["a"])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag == "br":
            continue
        if tag not in INLINE:
            finish()
        if m["end"]:
            place = opened.innermost(tag)
            if place >= 0:
                opened.close(place)
        elif tag not in VOID and not m["more"].endswith("/"):
            if tag in CLOSES_ITSELF:
                place = opened.innermost(tag)
                if place > opened.innermost("ul", "ol", "table"):
                    opened.close(place)
            opened.open(tag, " ".join("".join(x) for x in NAMES.findall(m["more"])) if m["more"] else "")
    if at < len(html):
        parts.append(html[at:])
    finish()
    return found


@lru_cache(1 << 16)
def _slot(word: str, width: int) -> tuple[int, int]:
    code = zlib.crc32(word.encode("utf-8", "replace"))
    return code % width, 1 if code >> 31 else -1


@lru_cache(1 << 14)
def _name_vector(name: str) -> np.ndarray:
    """Signed hash of a tag and of the words in its class, id and role."""
    out = np.zeros(PATH_WIDTH, np.float32)
    tag, *names = re.findall(r"[^\s_-]+", name)
    for word in [f"<{tag}>", *names]:
        slot, sign = _slot(word, PATH_WIDTH)
        out[slot] += sign
    return out


def features(page: list[Block]) -> np.ndarray:
    """One row per block: tag path, hashed words, length, share of linked text, sentence ends."""
    out = np.zeros((len(page), PATH_WIDTH + WORD_WIDTH + 3), np.float32)
    for row, block in zip(out, page, strict=True):
        words = block.text.lower().split(" ")
        row[:PATH_WIDTH] = block.path
        slots = np.array([_slot(w, WORD_WIDTH) for w in words])
        said = np.bincount(slots[:, 0], slots[:, 1], WORD_WIDTH)
        row[PATH_WIDTH:-3] = said / max(np.linalg.norm(said), 1)
        size = max(len(block.text), 1)
        row[-3:] = np.log1p(size) / 4, min(block.linked / size, 1), min(8 * sum(map(block.text.count, ".!?")) / len(words), 2)
    return out
