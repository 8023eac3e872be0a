"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from transit_lakehouse.llm.common import with_text_columns

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Inline elements don't end a block of text and don't count as tags of their own.
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i kbd mark q s samp small span strike strong sub sup "
             "time tt u var wbr br img".split())
#: Elements that never belong to the main text.
OUTSIDE = set("head script style noscript template nav footer aside button select textarea iframe svg canvas "
              "object dialog menu".split())
#: Words in a class, id or role that mark menus, adverts, notices and the like, unless the element holds the text.
OUTSIDE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                    "consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter "
                    "notice pagination popup promo promotion recommended related respond search share sharing sidebar "
                    "signup social sponsor sponsored subscribe toolbar widget".split())
#: An opening tag closes the elements named here, up to the enclosing ones after them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "body"})
_KEPT_WHOLE = {"html", "body", "article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Page(HTMLParser):
    """Elements in page order, with their parents, and pieces of text with their element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.outside = ["body"], [0], [False]
        self.open, self.block, self.texts = [0], 0, []
        self.open_tags, self.told = Counter(), [False]  # told: inside an article or main element
        self.marked: dict[int, bool] = {}  # elements that may be menus and the like; True if named so
        self.feed(html)
        self.close()
        if self.marked:
            self._leave_out_marked()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.block += 1
            self._close(*CLOSES.get(tag, _PARAGRAPH))
        elif tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        if tag in VOID:
            return
        parent, found = self.open[-1], dict(attrs)
        outside = self.outside[parent] or self._is_outside(tag, found)
        if not outside and tag not in _KEPT_WHOLE:
            self._mark(tag, found)
        self.open.append(len(self.tags))
        self.open_tags[tag] += 1
        self.told.append(self.told[parent] or tag in ("article", "main"))
        self.tags.append(tag)
        self.parents.append(parent)
        self.outside.append(outside)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in ("html", "body"):
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.outside[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.open_tags.subtract(self.tags[k] for k in self.open[depth:])
                del self.open[depth:]
                return
            if tag in within:
                return

    def _is_outside(self, tag: str, attrs: dict) -> bool:
        if tag in OUTSIDE or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        return tag not in _KEPT_WHOLE and "display:none" in (attrs.get("style") or "").replace(" ", "").lower()

    def _mark(self, tag: str, attrs: dict) -> None:
        names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower().split()
        words = [set(re.findall("[a-z]+", name)) for name in names]
        listed = OUTSIDE_WORDS
        if not self.told[self.open[-1]]:
            listed = OUTSIDE_WORDS | {"header"}
            words += [{"header"}] * (tag == "header")
        if tag == "form" or any(w & listed for w in words):
            self.marked[len(self.tags)] = any(w and w <= listed for w in words)

    def _leave_out_marked(self) -> None:
        """Marked elements are outside the main text, except those that hold it.

        An element stays if it encloses a main element or a large article, or has more unlinked
        text than all that stays without it. One whose whole name is on the list, such as
        ``comments``, needs the largest article or, on pages without article and main elements,
        nine times that text: comments and notices are often longer than the article. Several articles
        in such an element are comments themselves and don't count. What stays is still subject to
        the densities.
        """
        n, parents = len(self.tags), self.parents
        own, linked, nearest = [0] * n, [False] * n, [0] * n
        for k in range(1, n):
            linked[k] = self.tags[k] == "a" or linked[parents[k]]
            nearest[k] = k if k in self.marked else nearest[parents[k]]
        for at, _, text in self.texts:
            own[at] += 0 if linked[at] else len(text) - text.count(" ")
        direct, size, article, has_main = [0] * n, own[:], [0] * n, [False] * n
        several = Counter(nearest[k] for k in range(1, n) if self.tags[k] == "article")
        for k in range(n - 1, -1, -1):
            direct[nearest[k]] += own[k]
            if k:
                up = parents[k]
                size[up] += size[k]
                if self.marked.get(k) and several[k] > 1:
                    article[k] = 0
                article[up] = max(article[up], article[k], size[k] if self.tags[k] == "article" else 0)
                has_main[up] |= has_main[k] or self.tags[k] == "main" and not self.outside[k]
        stays = {k for k, named in self.marked.items()
                 if has_main[k] or article[k] and article[k] * (1 if named else 3) >= article[0]}
        kept = direct[0] + sum(direct[k] for k in stays)
        told = any(tag in ("article", "main") and not out for tag, out in zip(self.tags, self.outside))
        for k in sorted(self.marked.keys() - stays, key=lambda k: (self.marked[k], -size[k], k)):
            if not (told and self.marked[k]) and size[k] > kept * (9 if self.marked[k] else 1):
                stays.add(k)
                kept += direct[k]
        for k in range(1, n):
            self.outside[k] |= self.outside[parents[k]] or k in self.marked and k not in stays
        self.texts = [t for t in self.texts if not self.outside[t[0]]]


def main_text(html: str) -> str:
    """The page's main text: one line per block, in page order.

    Every element gets its composite text density: characters per tag, lowered by the share of
    characters and tags that belong to links. The element whose children's densities have the
    largest sum holds the text; if an article encloses it, that is taken whole, or else a main
    element without the articles in it that link elsewhere, which are teasers of other stories.
    Otherwise the least density on the path from the body sets the threshold by which
    neighbours of the path, such as further sections, and text held directly by elements on it
    are added; headings always are.
    """
    page = _Page(html)
    n, tags, parents = len(page.tags), page.tags, page.parents
    chars, link_chars, inner, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for k in range(1, n):
        in_link[k] = tags[k] == "a" or in_link[parents[k]]
    for at, _, text in page.texts:
        size = len(text) - text.count(" ")
        chars[at] += size
        link_chars[at] += size * in_link[at]
    for k in range(n - 1, 0, -1):
        if not page.outside[k]:
            up = parents[k]
            chars[up] += chars[k]
            link_chars[up] += link_chars[k]
            inner[up] += inner[k] + (tags[k] not in INLINE)
            links[up] += links[k] + (tags[k] == "a")
    body_share = link_chars[0] / max(chars[0], 1)

    def density(c: int, linked: int, t: int, a: int) -> float:
        if not c:
            return 0.0
        t, plain = max(t, 1), max(c - linked, 1)
        base = math.log(c / plain * linked + body_share * c + math.e)
        return c / t * max(math.log(max(c / max(linked, 1) * t / max(a, 1), 1)) / math.log(max(base, 1.001)), 0)

    densities, sums = [density(*of) for of in zip(chars, link_chars, inner, links)], [0.0] * n
    for k in range(1, n):
        if tags[k] not in INLINE and not page.outside[k]:
            sums[parents[k]] += densities[k]
    best = max(range(n), key=lambda k: (sums[k], densities[k], -k))
    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    taken, holder, held, teasers = [False] * n, list(range(n)), set(), set()
    if whole := [k for k in path if tags[k] in ("article", "main")]:
        articles = [k for k in whole if tags[k] == "article"]
        taken[(articles or whole)[-1]] = True
        teasers = set() if articles else {k for k in range(1, n) if tags[k] == "article" and links[k]}
    else:
        least, on_path = min(densities[k] for k in path), set(path)
        taken[best] = True
        for k in range(1, n):
            if parents[k] in on_path and k not in on_path and (densities[k] >= least or tags[k] in _HEADINGS):
                taken[k] = True
        for k in range(1, n):
            if tags[k] in INLINE:
                holder[k] = holder[parents[k]]
        direct = {k: [0, 0, 1, 0] for k in path[1:]}
        for at, _, text in page.texts:
            if holder[at] in direct:
                size = len(text) - text.count(" ")
                direct[holder[at]][0] += size
                direct[holder[at]][1] += size * in_link[at]
        for k in range(1, n):
            if tags[k] == "a" and holder[k] in direct:
                direct[holder[k]][3] += 1
        held = {k for k, of in direct.items() if density(*of) >= least}
    for k in range(1, n):
        taken[k] = (taken[k] or taken[parents[k]]) and not page.outside[k] and k not in teasers
    blocks: dict[int, list[str]] = {}
    for at, block, text in page.texts:
        if taken[at] or holder[at] in held:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``text``, the page's main text, and its length ``n_chars``.

    A null or empty page, and one without main text, gives an empty text. Nothing is cut,
    repeated rows are kept, and columns named like the results are replaced.
    """
    def start():
        def extract(pages: list) -> tuple[list, list]:
            texts = [main_text(html) if html else "" for html in pages]
            return texts, [len(t) for t in texts]

        return extract

    return with_text_columns(pages, html_col, start, "text string, n_chars long",
                             keep if keep is not None else pages.columns, rows=200)
