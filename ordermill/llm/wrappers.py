"""Wrapper induction: separate main content from the template shared by pages of one layout.

Each page is aligned with the first page of its layout, whose nodes are the wrapper's slots. Text
that appears in the same slot on most pages is template text. The content slot is the smallest slot
containing most of the variable text. Adverts and comments also vary, so elements marked up as such
are excluded from the count, as are links.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from ordermill.llm.dom import HEADINGS, TEXT, Node
from ordermill.llm.tree_matching import match_trees

# A page matches a wrapper's layout if more than this fraction of the smaller tree is aligned.
_SAME_LAYOUT_THRESHOLD = 0.5

# Text belongs to the template if at least this fraction of pages have it in the same slot.
_TEMPLATE_TEXT_SHARE = 0.8

# The content search descends into a child only if it holds this fraction of the variable text.
_DOMINANT_SHARE = 0.75

# Minimum number of distinct articles needed to treat text inside the content slot as template.
# The minimum is higher for <article> slots, since a few articles may share a line by chance.
_MIN_ARTICLES, _MIN_MARKED_ARTICLES = 3, 8

# A (slot, text) pair.
SlotText = tuple[Node, str]


def extract_main_blocks(trees: Sequence[Node]) -> list[list[str]]:
    """Return the main text blocks of each page, given pages from a single site."""
    pages = [_Page(tree) for tree in trees]
    wrappers = []
    for page in pages:
        if not any(wrapper.admit(page) for wrapper in wrappers):
            wrappers.append(_Wrapper(page))
    blocks = {page: texts for wrapper in wrappers for page, texts in wrapper.extract()}
    return [blocks[page] for page in pages]


def is_same_layout(n_aligned: int, size: int, other_size: int) -> bool:
    """Return whether two trees of the given sizes have enough aligned nodes to share a layout."""
    return n_aligned > max(_SAME_LAYOUT_THRESHOLD * min(size, other_size), 1)


class _Page:
    def __init__(self, root: Node):
        self.root, self.nodes = root, list(root.walk())
        self.slot_of: dict[Node, Node] = {}
        self.with_title = self._holders({"h1"})
        self._spare_frames()
        self.with_article = self._holders({"article", "main"}, skip_furniture=True)

    def _holders(self, tags: set[str], skip_furniture: bool = False) -> set[Node]:
        """Return the non-empty elements with one of `tags`, plus their ancestors."""
        containers = set()
        for node in reversed(self.nodes):
            if node.children and not (skip_furniture and node.is_furniture):
                if node.tag in tags or not containers.isdisjoint(node.children):
                    containers.add(node)
        return containers

    def _spare_frames(self) -> None:
        """Clear the boilerplate flag on non-header nodes holding the title and most of the text.

        Such a node, e.g. a form or a `with-sidebar` container, wraps the page itself.
        """

        def count_chars(node: Node) -> int:
            return sum(len(descendant.text) for descendant in node.walk())

        for node in self.with_title:
            if (
                node.is_furniture
                and node.tag != "header"
                and 2 * count_chars(node) > count_chars(self.root)
            ):
                node.is_furniture = False

    def texts(
        self, node: Node, slot: Node, with_links: bool
    ) -> Iterator[tuple[Node, SlotText]]:
        """Yield each text node under `node` with the nearest aligned slot above its paragraph."""
        if _has_blocks(node):
            slot = self.slot_of.get(node, slot)
        for child in node.children:
            if child.tag != TEXT:
                if not child.is_furniture:
                    yield from self.texts(child, slot, with_links)
            elif (
                with_links
                or not child.is_link
                or node.tag in HEADINGS
                or node.tag == "p"
            ):
                yield child, (slot, child.text)


class _Wrapper:
    def __init__(self, first: _Page):
        first.slot_of = {node: node for node in first.nodes}
        self._pages = [first]
        self._root = first.root

    def admit(self, page: _Page) -> bool:
        pairs = match_trees(page.root, self._root)
        if not is_same_layout(len(pairs), len(page.nodes), len(self._pages[0].nodes)):
            return False
        page.slot_of = dict(pairs)
        self._pages.append(page)
        return True

    def extract(self) -> Iterator[tuple[_Page, list[str]]]:
        contents, article_flags = [], []
        for page, weights in zip(self._pages, self._varying_text()):
            node = _find_content_node(page, weights)
            article_flags.append(node.tag == "article")
            contents.append(
                [
                    pair
                    for _, pair in page.texts(
                        node, self._root, with_links=article_flags[-1]
                    )
                ]
            )
        articles = list(_deduplicate_articles(contents))
        default_template, strict_template = (
            _find_template_texts(articles, n)
            for n in (_MIN_ARTICLES, _MIN_MARKED_ARTICLES)
        )
        for page, content, is_article in zip(self._pages, contents, article_flags):
            template = strict_template if is_article else default_template
            yield page, [text for slot, text in content if (slot, text) not in template]

    def _varying_text(self) -> list[dict[Node, float]]:
        """Count each page's non-template characters per subtree, averaging over aligned slots."""
        page_texts = [
            dict(page.texts(page.root, self._root, False)) for page in self._pages
        ]
        template = _find_template_texts(
            {frozenset(texts.values()) for texts in page_texts}, 2
        )
        totals = Counter()
        counts = Counter()
        page_chars = []
        for page, texts in zip(self._pages, page_texts):
            chars = {
                node: len(node.text)
                for node, pair in texts.items()
                if pair not in template
            }
            for node in reversed(page.nodes):
                if node.children:
                    chars[node] = sum(chars.get(child, 0) for child in node.children)
                    slot = page.slot_of.get(node, node)
                    totals[slot] += chars[node]
                    counts[slot] += 1
            page_chars.append(chars)
        return [
            chars
            | {
                node: totals[s] / counts[s]
                for node, s in page.slot_of.items()
                if node.children
            }
            for page, chars in zip(self._pages, page_chars)
        ]


def _has_blocks(node: Node) -> bool:
    return len(node.children) > 1 or bool(
        node.children and node.children[0].tag != TEXT
    )


def _find_template_texts(
    pages: Iterable[frozenset[SlotText]], min_pages: int
) -> set[SlotText]:
    pages = list(pages)
    counts = Counter(slot_text for page in pages for slot_text in page)
    min_count = max(min_pages, _TEMPLATE_TEXT_SHARE * len(pages))
    return {slot_text for slot_text, count in counts.items() if count >= min_count}


def _deduplicate_articles(
    contents: Iterable[list[SlotText]],
) -> Iterator[frozenset[SlotText]]:
    """Yield articles that are at least one third new, so duplicates are not taken for template."""
    seen: set[SlotText] = set()
    for content in map(frozenset, contents):
        n_new, n_total = (
            sum(len(text) for _, text in part) for part in (content - seen, content)
        )
        seen |= content
        if n_new and 3 * n_new >= n_total:
            yield content


def _find_content_node(page: _Page, weights: dict[Node, float]) -> Node:
    """Descend into the dominant child, stopping before a title or similar section is dropped."""
    node = page.root
    while node.tag != "article":
        candidates = [child for child in node.children if child in page.with_article]
        candidates = candidates or [
            child for child in node.children if weights.get(child)
        ]
        if not candidates:
            break
        best = max(candidates, key=weights.get)
        siblings = [child for child in candidates if child is not best]
        if best.is_furniture or weights[best] < _DOMINANT_SHARE * sum(
            map(weights.get, candidates)
        ):
            break
        if best not in page.with_article:
            loses_title = (
                best not in page.with_title and not page.with_title.isdisjoint(siblings)
            )
            has_similar_sibling = best.label not in ("div", "td", "tr") and any(
                sibling.label == best.label for sibling in siblings
            )
            is_in_prose = any(
                sibling.tag == "p" or sibling.tag in HEADINGS for sibling in siblings
            )
            if (
                loses_title
                or has_similar_sibling
                or is_in_prose
                or not _has_blocks(best)
            ):
                break
        node = best
    return node
