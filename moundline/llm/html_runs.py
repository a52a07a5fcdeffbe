"""Parse arbitrary HTML into text runs and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tags that contain or structure prose, followed by the other tags that start a new block.
PROSE_TAGS = _HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr "
    "figure figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "html body main article section div header footer nav aside menu form fieldset legend address "
    "center details summary dialog hgroup hr td th".split()
)
# Elements without an end tag, and elements whose content is not rendered as page text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "title script style template noscript noframes iframe object svg canvas audio video "
    "select textarea button".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in classes, ids and roles, that identify boilerplate around an article.
_BOILERPLATE_TAGS = {"header", "footer", "nav", "aside", "menu", "form", "dialog"}
_BOILERPLATE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|\w*nav(bar|igation)?|\w*menu(bar)?|\w*crumbs?"
    r"|pagination|pager|header|masthead|topbar|toolbar|footer|foot|contentinfo|copyright|legal"
    r"|sidebar|side|aside|complementary|widgets?|related|recommend\w*|popular|trending|teasers?"
    r"|notices?|cookies?\w*|consent|gdpr|alert\w*|popup|modal|overlay|dialog|paywall|disclaimer"
    r"|newsletter|subscri\w*|signup|login|search|cta|shar(e|ing)|social|tags|byline|meta"
    r"|comments?|commentlist|repl(y|ies)|respon(d|ses?)|discussion|disqus|feedback"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Boilerplate false positives: state or topic classes such as `has-sidebar`, and article headers.
_INCIDENTAL_CLASS = re.compile(
    r"\b(has|with|no|tag|category)[-_]\S+|\b(article|entry|post|story)[-_]*[hH]eader"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Thai, Japanese and Chinese have no spaces between words, so assume two characters per word.
_UNSPACED_WORD = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{2}")


@dataclass(eq=False)
class Element:
    """An HTML element with its range of text runs and the flags derived from its markup."""

    tag: str
    parent: "Element | None"
    first_run: int
    end_run: int = 0
    classes: str = ""
    furniture: bool = False
    article: bool = False
    unseen: bool = False

    @property
    def runs(self) -> range:
        """The indices of the text runs inside the element."""
        return range(self.first_run, self.end_run)

    @property
    def family(self) -> tuple:
        """The grouping key shared by siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes


class TextRun(NamedTuple):
    """Text between two block-level tags, with its enclosing block (`holder`) and innermost element."""

    text: str
    words: int
    link_density: float
    holder: Element
    innermost: Element


def parse_runs(html: str) -> tuple[list[TextRun], list[Element]]:
    """Parse any string into non-empty text runs (document order) and elements (parents first).

    Character references are decoded, and whitespace within a run is collapsed to one space. A
    single `<br>` counts as whitespace, and two in a row end the run.
    """
    parser = _TextRunParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.runs, parser.elements


class _TextRunParser(HTMLParser):
    """Collects text runs and their enclosing elements in linear time."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("", None, 0)
        self.runs: list[TextRun] = []
        self.elements = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._holders: set[Element] = set()
        self._link_characters = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1].unseen and not self._open_blocks[-1].unseen:
                    break
                self._close(open_tag)
        elif tag == "br" and not self._open[-1].unseen:
            if self._after_break:
                self._end_run()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and self._open_blocks[-1].tag in _HEADINGS:
            tag = self._open_blocks[-1].tag
        if tag in _BLOCK_TAGS:
            self._end_run()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen:
            return
        self._parts.append(data)
        if data.strip():
            self._holders.add(self._open[-1])
            self._after_break = False
            if self._open_tags["a"]:
                self._link_characters += sum(map(len, data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; older Pythons raise on unknown types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_run()
        self._open[0].end_run = len(self.runs)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = Element(
            tag, parent, len(self.runs), classes=attributes.get("class", "")
        )
        element.furniture = _is_boilerplate(tag, attributes)
        element.article = parent.article or _is_article(tag, attributes)
        element.unseen = (
            parent.unseen or tag in _NON_CONTENT_TAGS or _is_hidden(tag, attributes)
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_run()
                self._open_blocks.pop()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            element.end_run = len(self.runs)
            if element.tag == tag:
                return

    def _end_run(self) -> None:
        if self._open[-1].unseen:
            return
        if words := "".join(self._parts).split():
            text = " ".join(words)
            block_element = self._open_blocks[-1]
            link_density = self._link_characters / (len(text) - len(words) + 1)
            word_count = len(words) + (
                0 if text.isascii() else len(_UNSPACED_WORD.findall(text))
            )
            innermost = (
                self._holders.pop() if len(self._holders) == 1 else block_element
            )
            self.runs.append(
                TextRun(text, word_count, link_density, block_element, innermost)
            )
        self._parts, self._holders, self._link_characters = [], set(), 0


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    # Heading ids are generated from the heading text, so they do not indicate a role in the page.
    attr_names = ("class", "role") if tag in _HEADINGS else ("class", "role", "id")
    labels = _INCIDENTAL_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in attr_names)
    )
    return any(
        _BOILERPLATE_WORDS.fullmatch(word.lower())
        for word in _NAME_WORDS.findall(labels)
    )


def _is_article(tag: str, attributes: dict[str, str]) -> bool:
    labels = {tag, attributes.get("role"), attributes.get("itemprop")}
    return not labels.isdisjoint(("article", "main", "articleBody"))


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
    return bool(hidden) and tag not in ("html", "body")
