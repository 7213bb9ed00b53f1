"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors
with decreasing weight. An element's score is discounted by its link density. The top-scoring
element is kept, along with any siblings that appear to be part of the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_texts
from shoptrail.llm.html_tree import HEADINGS, Element, Text, parse_html

# Tags, ARIA roles and words in class names or ids that indicate boilerplate or article content.
IGNORED_TAGS = frozenset(
    """audio button canvas datalist head iframe noscript object script select style svg template
    textarea title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs consent cookie cookies copyright disclaimer foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended
    related share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
STORY_WORDS = frozenset("article entry hentry post story".split())
ARTICLE_WORDS = STORY_WORDS | frozenset("body content main prose text".split())
# A class like "has-sidebar" or "tag-social" is a modifier and does not identify the element's role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Elements that contain text directly. Their score is credited to the enclosing container.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption li ol p pre ul".split()
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_LINK_LIST_DENSITY = 0.5
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each (page_id, url, html) row, without a shuffle.

    The text is the article's blocks in document order, separated by a blank line. Character
    references are decoded, and whitespace within a block is collapsed to one space. Null html or a
    boilerplate-only page yields an empty string. Null and duplicate ids and URLs are passed
    through.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("text"))
    texts = map_texts(rows, lambda: _extract_text_batch, "text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    elements, runs = parse_html(html)
    page = _Page(elements, _build_paragraphs(runs, _find_boilerplate(elements, runs)))
    if not page.paragraphs:
        return ""
    selected = page.with_siblings(page.best_container())
    for element in elements:
        if element.parent in selected and not page.is_link_list(element):
            selected.add(element)
    return "\n\n".join(
        para.text for para in page.paragraphs if para.element in selected
    )


def _extract_text_batch(pages: list[str]) -> list[list[str]]:
    return [list(map(main_text, pages))]


class _Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int

    def points(self) -> float:
        commas = sum(map(self.text.count, ",，、،"))
        length = len(self.text)
        return (1 + commas + min(3, length / 100)) * min(
            1, length / _FULL_PARAGRAPH_CHARS
        )


class _Page:
    """A page's paragraphs, with text statistics and scores for the elements containing them."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]) -> None:
        self.elements = elements
        self.paragraphs = paragraphs
        self.chars, self.link_chars, self.count, self.points = (
            Counter() for _ in range(4)
        )
        for paragraph in paragraphs:
            self.chars[paragraph.element] += len(paragraph.text)
            self.link_chars[paragraph.element] += paragraph.link_chars
            self.count[paragraph.element] += 1
        for element in reversed(elements[1:]):
            if element in self.count:
                for counter in (self.chars, self.link_chars, self.count):
                    counter[element.parent] += counter[element]
        for paragraph in paragraphs:
            ancestor = self._container(paragraph.element)
            points = paragraph.points()
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                self.points[ancestor] += points * weight
                if not (ancestor := ancestor.parent):
                    break

    def link_density(self, element: Element) -> float:
        return min(1, self.link_chars[element] / max(1, self.chars[element]))

    def is_link_list(self, element: Element) -> bool:
        is_container = element.tag in ("div", "dl", "ol", "section", "table", "ul")
        return is_container and self.link_density(element) > _LINK_LIST_DENSITY

    def score(self, element: Element) -> float:
        # Cap the article bonus at a multiple of the base score to avoid inflating small elements.
        bonus = min(_ARTICLE_BONUS, 4 * self.points[element]) * _has_article_hint(
            element
        )
        return (self.points[element] + bonus) * (1 - self.link_density(element))

    def best_container(self) -> Element:
        """Return the top-scoring element's article, or its outermost wrapper that adds no text."""
        best = ancestor = max(self.points, key=self.score)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        best = ancestor or best
        while (
            best.tag != "article"
            and best.parent
            and self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        return best

    def with_siblings(self, best: Element) -> set[Element]:
        max_scores = Counter({element: self.score(element) for element in self.points})
        for element in reversed(self.elements[1:]):
            max_scores[element.parent] = max(
                max_scores[element.parent], max_scores[element]
            )

        # A container that has an article hint and includes the title is considered complete.
        title_containers = _with_ancestors(
            element for element in self.chars if element.tag == "h1"
        )
        has_title = best in title_containers
        is_complete = best.tag in ARTICLE_TAGS or (
            has_title and _has_article_hint(best)
        )
        threshold = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * max_scores[best])

        def should_include(sibling: Element) -> bool:
            tag = sibling.tag
            class_name = sibling.attributes.get("class")
            if self.link_density(sibling) > _LINK_LIST_DENSITY / 2:
                return False
            if (
                sibling in title_containers
                and not has_title
                and self.count[sibling] == 1
            ):
                return True
            matches_best = (tag, class_name) == (best.tag, best.attributes.get("class"))
            if matches_best and (class_name or tag == "section"):
                return True
            if is_complete:
                return _has_article_hint(sibling) and max_scores[sibling] >= threshold
            if tag in PROSE_TAGS:
                is_long = self.chars[sibling] >= _LONG_PARAGRAPH_CHARS
                return not has_title and (tag in HEADINGS or is_long)
            return max_scores[sibling] >= threshold

        siblings = (element for element in self.chars if element.parent is best.parent)
        return {best, *filter(should_include, siblings)}

    def _container(self, element: Element) -> Element:
        """Return the first element to receive a paragraph's score.

        A single-paragraph wrapper with no article hint is treated as prose.
        """
        for _ in _ANCESTOR_SCORE_WEIGHTS:
            is_plain_wrapper = self.count[element] == 1 and not _has_article_hint(
                element
            )
            if not element.parent or not (
                element.tag in PROSE_TAGS or is_plain_wrapper
            ):
                break
            was_wrapper = element.tag not in PROSE_TAGS
            element = element.parent
            if was_wrapper or element.tag not in PROSE_TAGS:
                break
        return element


def _build_paragraphs(
    runs: list[list[Text]], boilerplate: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    for run in runs:
        parts = [part for part in run if part.element not in boilerplate]
        if text := " ".join("".join(part.text for part in parts).split()):
            link_chars = sum(
                len(part.text.strip()) for part in parts if part.element.in_link
            )
            paragraphs.append(_Paragraph(parts[0].element.block, text, link_chars))
    return paragraphs


def _find_boilerplate(elements: list[Element], runs: list[list[Text]]) -> set[Element]:
    """Return the elements that cannot be part of the article, including their descendants.

    Some sites wrap the whole page in a form or a container named after its sidebar, so an element
    is exempt if it contains ``main``, the article's title, or a container with an article hint and
    most of the page's text.
    """
    ignored, in_story = set(), set()
    for element in elements:
        if element.parent in ignored or _is_ignored(element):
            ignored.add(element)
        if element.parent in in_story or STORY_WORDS & {
            element.tag,
            *_class_and_id_words(element),
        }:
            in_story.add(element)

    chars = Counter()
    for element, text in (
        part for run in runs for part in run if part.element not in ignored
    ):
        chars[element] += len(text.strip())
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element]
    contains_most_text = {
        element for element in elements if 2 * chars[element] > chars[elements[0]]
    }
    contains_main, contains_title = (
        _with_ancestors(element for element in elements if element.tag == tag)
        for tag in ("main", "h1")
    )
    contains_story = _with_ancestors(
        element
        for element in contains_most_text
        if _has_article_hint(element) and not _has_boilerplate_hint(element)
    )

    def is_exempt(element: Element) -> bool:
        if element in contains_main or (
            element in contains_title and element in in_story
        ):
            return True
        may_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        has_story = element in contains_story and COMMENT_WORDS.isdisjoint(
            _class_and_id_words(element)
        )
        return (
            may_wrap
            and element in contains_most_text
            and (has_story or element in contains_title)
        )

    boilerplate = ignored
    for element in elements:
        if element.parent in boilerplate or (
            _has_boilerplate_hint(element) and not is_exempt(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _is_ignored(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in IGNORED_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(attributes.get("style") and _HIDDEN_STYLE.search(attributes["style"]))
    )


def _has_boilerplate_hint(element: Element) -> bool:
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    return not BOILERPLATE_WORDS.isdisjoint(_class_and_id_words(element))


def _has_article_hint(element: Element) -> bool:
    return (
        element.tag in ARTICLE_TAGS
        or element.attributes.get("role") in ARTICLE_TAGS
        or not ARTICLE_WORDS.isdisjoint(_class_and_id_words(element))
    )


def _class_and_id_words(element: Element) -> list[str]:
    """Split an element's classes and id into words, truncating each name at its first modifier."""
    words = []
    # Classes and ids on html and body describe the whole page, not any specific part of it.
    for attribute in () if element.tag in ("html", "body") else ("class", "id"):
        for name in (element.attributes.get(attribute) or "").split():
            for word in map(str.lower, _NAME_WORD.findall(name)):
                if word in MODIFIER_WORDS:
                    break
                words.append(word)
    return words
