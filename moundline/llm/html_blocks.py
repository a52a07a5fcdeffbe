"""Split a web page into a flat list of text blocks with shallow text features.

The core features are the word count and link density of a block and its two neighbours
(Kohlschütter et al., 2010). These cannot distinguish user comments or notices from article text, so
additional features describe the enclosing markup and the location of the main content.
"""

from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from moundline.llm.html_runs import PROSE_TAGS, Element, TextRun, parse_runs

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "is_prose",
    "in_furniture",
    "in_thread",
    "in_article",
    "in_story",
    "past_densest",
    "container_words",
)

_BYLINE_WORDS = 8


class Block(NamedTuple):
    """A run of text between block-level tags, with its feature values in `FEATURES` order."""

    text: str
    features: tuple[float, ...]


def extract_blocks(html: str) -> list[Block]:
    """Extract the non-empty text blocks in document order. Accepts any string."""
    runs, elements = parse_runs(html)
    _propagate_boilerplate_flag(elements, runs)
    threads = _find_thread_elements(elements, runs)
    weights = [
        0 if r.innermost.furniture or r.holder in threads else _count_non_link_words(r)
        for r in runs
    ]
    containers = _find_containers(runs, elements)
    word_counts = Counter()
    for container, weight in zip(containers, weights, strict=True):
        word_counts[container] += weight
    max_words, last_densest_index, has_article_markup, article_range = (
        1,
        0,
        False,
        range(0),
    )
    if any(weights):
        ((densest, max_words),) = word_counts.most_common(1)
        last_densest_index = max(
            index for index in densest.runs if containers[index] is densest
        )
        has_article_markup = densest.article or any(
            r.holder.article and r.holder.tag == "h1" for r in runs
        )
        article_range = _find_article_range(
            runs, elements, weights, has_article_markup, densest
        )
    core_features = [
        (0, 0.0),
        *((run.words, run.link_density) for run in runs),
        (0, 0.0),
    ]

    def compute_features(index: int, run: TextRun) -> tuple[float, ...]:
        return (
            *core_features[index + 1],
            *core_features[index],
            *core_features[index + 2],
            run.holder.tag == "h1",
            _is_prose(run),
            run.innermost.furniture,
            run.holder in threads,
            (1 if run.holder.article else -1) if has_article_markup else 0,
            index in article_range,
            index > last_densest_index,
            word_counts[containers[index]] / max_words,
        )

    return [
        Block(run.text, tuple(map(float, compute_features(i, run))))
        for i, run in enumerate(runs)
    ]


def _count_non_link_words(run: TextRun) -> float:
    return run.words * (1 - run.link_density)


def _is_prose(run: TextRun) -> bool:
    return run.holder.tag in PROSE_TAGS or run.holder.tag in ("td", "th")


def _propagate_boilerplate_flag(elements: list[Element], runs: list[TextRun]) -> None:
    """Propagate the boilerplate flag to descendants, ignoring flags set on page wrappers.

    A wrapper contains most of the text and either includes the title or is a whole-page form.
    """
    cum_words = [0, *accumulate(map(_count_non_link_words, runs))]
    cum_titles = [0, *accumulate(run.holder.tag == "h1" for run in runs)]
    for element in elements[1:]:
        start, end = element.first_run, element.end_run
        is_page_form = element.tag == "form" and len(element.runs) == len(runs)
        has_most_text = 2 * (cum_words[end] - cum_words[start]) > cum_words[-1]
        is_wrapper = has_most_text and (
            is_page_form or cum_titles[end] > cum_titles[start]
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )


def _find_thread_elements(elements: list[Element], runs: list[TextRun]) -> set[Element]:
    """Find the posts in comment threads, including their descendants.

    A thread is a group of siblings with the same tag and classes that all start with a short byline.
    """

    def is_post(element: Element) -> bool:
        if len(element.runs) < 2 or element.tag in PROSE_TAGS or element.tag == "td":
            return False
        first = runs[element.first_run]
        second = runs[element.first_run + 1]
        has_byline = first.words <= _BYLINE_WORDS and not _is_prose(first)
        return (
            has_byline
            and first.holder.family != second.holder.family
            and second.holder.tag != "h1"
        )

    non_empty = [element for element in elements[1:] if element.runs]
    sibling_counts = Counter(element.family for element in non_empty)
    post_counts = Counter(element.family for element in non_empty if is_post(element))
    thread_elements = set()
    for element in non_empty:
        if (
            element.parent in thread_elements
            or 1 < post_counts[element.family] == sibling_counts[element.family]
        ):
            thread_elements.add(element)
    return thread_elements


def _find_containers(runs: list[TextRun], elements: list[Element]) -> list[Element]:
    """Return each block's nearest enclosing container, skipping paragraphs, lists and tables.

    A single-block element counts as a paragraph if it has a single-block sibling with the same tag
    and classes, or if its parent contains no other block.
    """
    single_run_counts = Counter(
        element.family for element in elements if len(element.runs) == 1
    )
    container_by_element = {}
    for element in elements[1:]:
        has_single_run = len(element.runs) == 1
        parent = element.parent
        is_paragraph = has_single_run and (
            len(parent.runs) == 1 or single_run_counts[element.family] > 1
        )
        if is_paragraph or element.tag in PROSE_TAGS:
            container_by_element[element] = container_by_element.get(parent, parent)
    return [container_by_element.get(run.holder, run.holder) for run in runs]


def _find_article_range(
    runs: list[TextRun],
    elements: list[Element],
    weights: list[float],
    has_article_markup: bool,
    densest: Element,
) -> range:
    """Return the block range from the title to the end of its ancestor with a quarter of the text.

    The title is the `<h1>` closest to the densest container, which is the fallback if there is no
    title. Without article markup, an `<h1>` whose only common ancestor with that container spans
    the whole page is treated as the site name, unless the content directly follows it.
    """
    title_indices = [
        index
        for index, run in enumerate(runs)
        if run.holder.tag == "h1"
        and (run.holder.article if has_article_markup else weights[index])
    ]
    if not title_indices:
        return _expand_article_range(densest, elements)
    title_index = min(title_indices, key=lambda index: abs(index - densest.first_run))
    cum_words = [
        0,
        *accumulate(weight * (i != title_index) for i, weight in enumerate(weights)),
    ]
    element = runs[title_index].holder
    while (
        4 * (word_count := cum_words[element.end_run] - cum_words[element.first_run])
        < cum_words[-1]
    ):
        if word_count and (
            element.tag == "article" or densest.first_run in element.runs
        ):
            break
        element = element.parent
    if has_article_markup or len(element.runs) < len(runs):
        expanded = _expand_article_range(element, elements)
        return expanded if has_article_markup else range(title_index, expanded.stop)
    body = _expand_article_range(densest, elements)
    return (
        range(title_index, body.stop)
        if body.start - 1 <= title_index < body.stop
        else body
    )


def _expand_article_range(target: Element, elements: list[Element]) -> range:
    """Return the block range of the enclosing `<article>`, or of `target` and matching siblings."""
    ancestor = target
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor or not (target.classes or target.tag == "section"):
        return (ancestor or target).runs
    siblings = [element for element in elements if element.family == target.family]
    return range(siblings[0].first_run, siblings[-1].end_run)
