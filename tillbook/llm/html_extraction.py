"""Extract the main content of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised by its proportion of links. Summing the
densities of an element's children favours elements with many dense paragraphs, and the top-scoring
one is taken as the article's core. The minimum density on the path from the body to the core is
the per-page threshold that any additional article parts must meet.

Density alone cannot distinguish an article from a long comment or notice, so elements whose markup
identifies them as boilerplate are removed first.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse
from tillbook.llm.workers import ship_package

# Tags, ARIA roles, and class/id tokens that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))
_PROSE_TAGS = HEADING_TAGS | {"p", "pre"}
_CONTAINER_TAGS = BLOCK_TAGS - _PROSE_TAGS
_PROSE_STRUCTURE_TAGS = frozenset(
    "blockquote dd dl figure li ol section tbody thead tr ul".split()
)

_HEADLINE_WEIGHT = 4
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, min_density_ratio: float = 0.25) -> DataFrame:
    """Return `pages` with a `text` column containing the article extracted from `html`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order. A part outside the article's core is included if it has matching
    markup and its density sum is at least `min_density_ratio` times the core's.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no limit on page length or depth. Each input row produces one output
    row. Other columns are preserved; an existing `text` column is overwritten.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html.as_py() or "", min_density_ratio) for html in htmls],
            pa.string(),
        )

    return pages.withColumn("text", extract(F.make_valid_utf8("html")))


def extract_article(html: str, min_density_ratio: float = 0.25) -> str:
    """Extract the article text from a single HTML page."""
    page = _PageDensities(parse(html))
    blocks = (
        block
        for part in page.article_parts(min_density_ratio)
        for block in page.blocks(part)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


@dataclass(slots=True)
class _Counts:
    """Text, tag and link statistics for an element's subtree."""

    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0
    has_blocks: bool = False
    has_headline: bool = False
    has_paragraph: bool = False

    @property
    def plain_characters(self) -> int:
        return self.characters - self.link_characters

    @property
    def is_menu(self) -> bool:
        is_mostly_links = self.link_characters > 3 * self.plain_characters
        return is_mostly_links and self.link_tags > 2 and not self.has_paragraph

    def add(self, tag: str, child: "_Counts") -> None:
        self.characters += child.characters
        self.link_characters += child.link_characters
        self.tags += child.tags + 1
        self.link_tags += child.link_tags + (tag == "a")
        self.has_blocks |= child.has_blocks or tag in BLOCK_TAGS
        self.has_headline |= child.has_headline or tag in ("h1", "main")
        self.has_paragraph |= child.has_paragraph or (
            tag == "p" and child.plain_characters > 0
        )

    def density(self, page_link_ratio: float) -> float:
        """Compute the composite text density. Zero counts in denominators are treated as 1."""
        if not self.characters:
            return 0.0
        chars = self.characters
        link_chars = self.link_characters
        tags = max(self.tags, 1)
        link_penalty = chars / max(self.plain_characters, 1) * max(link_chars, 1)
        base = math.log(link_penalty + page_link_ratio * chars + math.e)
        inverse_link_density = (
            chars / max(link_chars, 1) * tags / max(self.link_tags, 1)
        )
        return chars / tags * math.log(inverse_link_density, base)


class _PageDensities:
    """Text densities of a page's elements after boilerplate removal."""

    def __init__(self, elements: list[Element]):
        self._body = elements[0]
        self._counts = _compute_element_counts(_remove_boilerplate(elements))
        body_counts = self._counts[self._body]
        link_ratio = body_counts.link_characters / max(body_counts.characters, 1)
        self._density = {
            element: counts.density(link_ratio)
            for element, counts in self._counts.items()
        }
        self._density_sum = {
            element: _Counts(_count_direct_characters(element)).density(link_ratio)
            + sum(self._density[child] for child in self._children(element))
            for element in self._counts
            if element.tag in _CONTAINER_TAGS or self._counts[element].has_blocks
        }

    def article_parts(self, min_density_ratio: float) -> list[Element]:
        """Return the subtrees that make up the article, in document order."""
        core = self._narrow(max(reversed(self._density_sum), key=self._claim))
        if not self._counts[core].plain_characters:
            return []
        path = list(_iter_self_and_ancestors(core))
        article = self._widen(path)
        if article.tag == "article":
            return [article]
        threshold = min(self._density[element] for element in path)
        parts = self._parts_like(
            article, threshold, min_density_ratio * self._density_sum[core]
        )
        if self._counts[article].has_headline:
            return parts[parts.index(article) :]
        return [*self._headline_before(parts[0]), *parts]

    def blocks(self, part: Element) -> Iterator[str]:
        """Yield the text of a subtree, split at block boundaries and `<br>` tags."""
        stack: list[Element | str | None] = [None, part]
        fragments: list[str] = []
        in_article = part.tag == "article"
        while stack:
            node = stack.pop()
            if node is None:
                yield "".join(fragments)
                fragments = []
            elif isinstance(node, str):
                fragments.append(node)
            else:
                boundary = [None] if node.tag in BLOCK_TAGS or node.tag == "br" else []
                is_content = node in self._counts and (
                    in_article or not self._counts[node].is_menu
                )
                stack += (
                    boundary + node.children[::-1] + boundary
                    if is_content
                    else boundary
                )

    def _claim(self, element: Element) -> tuple[float, int]:
        """Score an element as a core candidate, boosting it if it has `<h1>` and `<p>` children."""
        has_h1_and_paragraph = {"h1", "p"} <= {
            child.tag for child in self._children(element)
        }
        weight = _HEADLINE_WEIGHT if has_h1_and_paragraph else 1
        return (
            weight * self._density_sum[element],
            self._counts[element].plain_characters,
        )

    def _parts_like(
        self, article: Element, threshold: float, min_density_sum: float
    ) -> list[Element]:
        """Return the article and other dense subtrees with the same tag and class path."""
        parts = [self._body]
        for path_element in reversed(list(_iter_self_and_ancestors(article))[:-1]):
            parts = [
                child
                for part in parts
                for child in self._children(part)
                if self._density[child] >= threshold
                and _get_tag_and_class(child) == _get_tag_and_class(path_element)
            ]
        dominant_tag = self._staple(article)
        candidates = (part for part in parts if self._staple(part) == dominant_tag)
        return [
            p
            for p in candidates
            if p is article or self._density_sum.get(p, 0) >= min_density_sum
        ]

    def _staple(self, element: Element) -> str | None:
        """Return the tag of the child with the most text, to tell prose from comment lists."""
        children = sorted(
            self._children(element), key=lambda e: self._counts[e].characters
        )
        return children[-1].tag if children else None

    def _headline_before(self, part: Element) -> list[Element]:
        """Return the previous non-empty sibling, in a list, if it has the headline and no links."""
        return [
            element
            for element in self._earlier_siblings(part)[-1:]
            if self._counts[element].has_headline
            and not self._counts[element].link_tags
        ]

    def _narrow(self, core: Element) -> Element:
        """Return the child containing the article if `core` is only a wrapper, otherwise `core`.

        A page wrapper can have a higher density sum than a short article inside it. A child is
        selected if it has at least two of: an article tag, the headline, most of the non-link text.
        """
        children = self._children(core)
        if not any(child.tag in _PROSE_TAGS for child in children):
            for child in children:
                counts = self._counts[child]
                has_most_text = (
                    2 * counts.plain_characters > self._counts[core].plain_characters
                )
                if (
                    sum(
                        (child.tag in _ARTICLE_TAGS, counts.has_headline, has_most_text)
                    )
                    >= 2
                ):
                    return child
        return core

    def _widen(self, path: list[Element]) -> Element:
        """Walk up from the core to the element that includes its headings and short paragraphs."""
        for element in path:
            if element.tag == "article":
                return element
        for element in path[:-1]:
            follows_prose = any(
                e.tag in _PROSE_TAGS for e in self._earlier_siblings(element)
            )
            should_expand = follows_prose or element.tag in _PROSE_STRUCTURE_TAGS
            if (
                element.tag == "main"
                or self._counts[element].has_headline
                or not should_expand
            ):
                return element
        return self._body

    def _earlier_siblings(self, element: Element) -> list[Element]:
        siblings = self._children(element.parent) if element.parent else [element]
        preceding = siblings[: siblings.index(element)]
        return [sibling for sibling in preceding if self._counts[sibling].characters]

    def _children(self, element: Element) -> list[Element]:
        return [child for child in element.children if child in self._counts]


def _compute_element_counts(elements: list[Element]) -> dict[Element, _Counts]:
    """Compute subtree counts. `elements` must be in document order and include all ancestors."""
    counts = {
        element: _Counts(_count_direct_characters(element)) for element in elements
    }
    for element in reversed(elements[1:]):
        element_counts = counts[element]
        if element.tag == "a" and "href" in element.attributes:
            element_counts.link_characters = element_counts.characters
        counts[element.parent].add(element.tag, element_counts)
    return counts


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Remove boilerplate subtrees, except those containing the headline and most of the text."""
    counts = _compute_element_counts(elements)
    half_page_chars = counts[elements[0]].characters / 2
    in_article = {elements[0]: False}
    for element in elements[1:]:
        if element.parent in in_article:
            names = _names(element)
            is_article = element.tag in _ARTICLE_TAGS or not names.isdisjoint(
                _ARTICLE_NAMES
            )
            is_in_article = is_article or in_article[element.parent]
            is_wrapper = (
                counts[element].has_headline
                and counts[element].characters > half_page_chars
            )
            if is_wrapper or not _is_boilerplate(element, names, is_in_article):
                in_article[element] = is_in_article
    return list(in_article)


def _is_boilerplate(element: Element, names: set[str], in_article: bool) -> bool:
    """Return whether an element is hidden or marked up as boilerplate.

    Headers count as boilerplate only outside an article, since an article's header has its title.
    """
    return bool(
        element.tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_NAMES
        or ("header" in (element.tag, *names) and not in_article)
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in element.attributes
        or _HIDDEN_STYLE_PATTERN.search(element.attributes.get("style") or "")
    )


def _names(element: Element) -> set[str]:
    """Return the lowercased class and id tokens that may indicate an element's role in the page."""
    if not element.attributes or element.parent.tag in ("code", "pre"):
        return set()
    # Ignore heading ids, which are usually generated from the heading text.
    values = map(
        element.attributes.get,
        ["class"] if element.tag in HEADING_TAGS else ["class", "id"],
    )
    return {
        name.lower()
        for value in values
        for name in _NAME_TOKEN_PATTERN.findall(value or "")
    }


def _get_tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _count_direct_characters(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
