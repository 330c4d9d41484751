"""Reading one web page into blocks of text, each with the path of the element around it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements whose text never belongs to an article.
DROPPED_TAGS = frozenset(
    "head nav footer aside script style noscript template iframe object svg canvas audio video map "
    "select textarea button dialog menu".split()
)
# Any other element ends a head that is still open, as its closing tag may be left out.
HEAD_TAGS = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
# Words in a class, id or role that mark elements around an article.  One that holds most of the
# page's text outside links is taken for a layout element and kept, as is a form.
LAYOUT_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs footer login menu modal nav navbar navigation overlay pager pagination popup "
    "recommended related search share sharing sidebar signup social toolbar".split()
)
# Adverts, notices and readers' comments can be longer than a short article, so these never stay.
FOREIGN_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies copyright disclaimer "
    "disqus gdpr newsletter notice notices promo promoted promotion replies respond responses sponsor sponsored "
    "subscribe subscription".split()
)
# Words that say where or what an element is, but not what it is about.
PLAIN_WORDS = frozenset(
    "a area bar block bottom box class container content div group inner item items left links list main outer page "
    "panel post right row section site text title top wrap wrapper".split()
)
# These hold a whole page or article, so a word in their class says nothing against them.
KEPT_TAGS = frozenset("html body main article".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "html body main article section header form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody "
    "tfoot tr td th blockquote pre figure figcaption address center details summary fieldset hgroup hr".split()
)
# Elements that hold text themselves; the element around them is what a page can be cut by.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre summary figcaption caption".split())
# Their names often tell what a part of an article is about ("related-work", "share-price"), so
# a listed word counts only if the rest of the name is plain.
NAMED_BY_TOPIC = TEXT_TAGS | {"section"}
# What an opening tag closes if it is still open right above.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
CLOSES["th"] = CLOSES["td"]
# Elements nested more deeply share the path of the one at this depth.
DEEPEST_PATH = 100
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMES_A_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\w+", re.I)


class Element(NamedTuple):
    """An open element: where it is, whether its text is dropped, and the marked element it is in."""

    tag: str
    path: str
    depth: int
    dropped: bool
    mark: int
    in_article: bool


class PageBlocks(HTMLParser):
    """Collects ``blocks``: (path of the surrounding element, text, characters in links, is a title)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Blocks with the marked element each is in; number 0 stands for none.
        self.found: list[tuple[tuple[str, str, int, bool], int]] = []
        # Marked elements: the one around it, and whether it stays if it holds most of the text.
        self.marks: list[tuple[int, bool]] = [(0, True)]
        self.open = [Element("", "", 0, False, 0, False)]
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False

    @property
    def blocks(self) -> list[tuple[str, str, int, bool]]:
        """The blocks outside marked elements, and in those that hold most of the text outside links."""
        chars = [0] * len(self.marks)
        for (_, text, link_chars, _), mark in self.found:
            chars[mark] += len(text) - link_chars
        total = sum(chars)
        for mark in range(len(self.marks) - 1, 0, -1):
            chars[self.marks[mark][0]] += chars[mark]
        kept = [True]
        for mark, (around, may_stay) in enumerate(self.marks[1:], 1):
            kept.append(kept[around] and may_stay and 2 * chars[mark] > total)
        return [block for block, mark in self.found if kept[mark]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_TAGS:
            self._pop()
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.pieces.append(" ")
        is_block = tag in BLOCK_TAGS or tag in DROPPED_TAGS
        if is_block:
            self._end_block()
            closed = CLOSES.get(tag, ())
            while tag != "hr" and (self.open[-1].tag == "p" or self.open[-1].tag in closed):
                self._pop()
        if tag in VOID_TAGS:
            return
        around = self.open[-1]
        if not is_block and not attrs and not around.dropped:
            return
        listed = self._listed(tag, attrs, around.in_article)
        dropped = around.dropped or tag in DROPPED_TAGS or _is_hidden(attrs) or (bool(listed) and not is_block)
        if not is_block and not dropped:
            return
        mark = around.mark
        if not dropped and (listed or tag == "form"):
            self.marks.append((mark, not listed & FOREIGN_WORDS))
            mark = len(self.marks) - 1
        path = around.path
        if tag not in TEXT_TAGS and around.depth < DEEPEST_PATH:
            path = f"{path}/{_general_name(tag, attrs)}"
        in_article = around.in_article or tag in ("article", "main")
        self.open.append(Element(tag, path, around.depth + 1, dropped, mark, in_article))
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if not self.n_open[tag]:
            return
        if tag in BLOCK_TAGS or tag in DROPPED_TAGS:
            self._end_block()
        while self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._pop()
        if not self.open[-1].dropped:
            self.pieces.append(data)
            if self.in_link:
                self.link_chars += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _pop(self) -> str:
        tag = self.open.pop().tag
        self.n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            around = self.open[-1]
            block = (around.path, text, min(self.link_chars, len(text)), around.tag == "h1")
            self.found.append((block, around.mark))
        self.pieces.clear()
        self.link_chars = 0

    def _listed(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> set[str]:
        """The words by which an element's names mark it as no part of an article."""
        if tag in KEPT_TAGS:
            return set()
        marks = LAYOUT_WORDS | FOREIGN_WORDS | (set() if in_article else {"header"})
        found = {"header"} if tag == "header" and not in_article else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for one in _NAMES_A_LAYOUT.sub(" ", value).split():
                    words = {word.lower() for word in _WORDS.findall(one)}
                    if tag not in NAMED_BY_TOPIC or words <= marks | PLAIN_WORDS:
                        found |= words & marks
        return found


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)


def _general_name(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """Tag and classes with numbers blanked out, so that pages made from one template agree."""
    classes = next((value for name, value in attrs if name == "class" and value), "")
    return ".".join([tag, *sorted({re.sub(r"\d+", "0", name) for name in classes.split()})]).replace("/", "")


def page_blocks(html: str) -> list[tuple[str, str, int, bool]]:
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


def best_container(blocks: list[tuple[str, str, int, bool]]) -> str:
    """Path of the element that holds the article: much text, few links, and the title if near.

    Each block counts for the element around it and half for the next one out.  An article or
    main element around the winner stands for it; otherwise the closest element around it
    that also holds a title, if there is one below the body.
    """
    scores: dict[str, float] = {}
    for path, text, link_chars, _ in blocks:
        score = len(text) - 2.0 * link_chars
        outer = path.rpartition("/")[0]
        scores[path] = scores.get(path, 0.0) + score
        scores[outer] = scores.get(outer, 0.0) + score / 2
    if not scores:
        return ""
    best = max(scores, key=lambda path: (scores[path], path))
    around = ["/".join(best.split("/")[:depth]) for depth in range(2, best.count("/") + 2)]
    for tag in ("article", "main"):
        for path in around:
            if path.rpartition("/")[2].split(".")[0] == tag:
                return path
    titles = [path for path, _, _, is_title in blocks if is_title]
    for path in reversed(around):
        if path.rpartition("/")[2].split(".")[0] in ("html", "body"):
            break
        if any(inside(title, path) for title in titles):
            return path
    return best


def inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")
