"""A small synthetic dataset of labelled pages in common layouts, for use without real labels.

Block features do not depend on the actual words, so the pages vary only in section length, links,
section order and how informative the markup is.
"""

from itertools import batched
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Page sections are identified by HTML5 tags, by class names, or not at all.
_MARKUP_STYLES = ("tags", "names", "bare")
# Maps each boilerplate section's class name to its semantic HTML5 tag, where one exists.
_PART_TAGS = {
    "header": "header",
    "menu": "nav",
    "notice": "div",
    "advert": "div",
    "sidebar": "aside",
    "related": "aside",
    "share": "div",
    "newsletter": "form",
    "comments": "section",
    "footer": "footer",
}
# Sections that may appear mid-article. Without markup they are indistinguishable from paragraphs.
_INSERTS = ("advert", "newsletter", "notice", "sidebar")


def generate_labelled_pages(
    spark: SparkSession, count: int = 450, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic pages with `html` and `main_text` columns."""
    rng = Random(seed)
    pages = (_PageGenerator(rng, _MARKUP_STYLES[index % 3]) for index in range(count))
    rows = [
        {"html": page.html(), "main_text": "\n\n".join(page.main_blocks)}
        for page in pages
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _PageGenerator:
    def __init__(self, rng: Random, style: str) -> None:
        self.main_blocks: list[str] = []
        self._random = rng
        self._style = style
        self._paragraph_tag = "div" if self._chance(0.15) else "p"

    def html(self) -> str:
        section_probability = self._random.choice([0.1, 0.5, 0.5, 0.8])
        before = self._parts(section_probability, "notice", "header", "menu", "advert")
        before += self._parts(section_probability / 3, "sidebar") + self._unnamed(
            "notice", "advert"
        )
        main_html = self._article() + self._unnamed("comments")
        main_html += self._parts(
            section_probability, "share", "related", "newsletter", "comments"
        )
        after = self._unnamed("sidebar", "notice")
        after += self._parts(
            section_probability, "sidebar", "menu", "advert", "notice", "footer"
        )
        tag = "main" if self._style == "tags" and self._chance(0.5) else "div"
        main_html = f"<{tag}>{main_html}</{tag}>" if self._chance(0.7) else main_html
        return f"<html><body>{before}{main_html}{after}</body></html>"

    def _article(self) -> str:
        has_semantic_markup = self._style != "bare"
        fragments = []
        if self._chance(0.9):
            level = 1 if self._chance(0.85) else 2
            title = f"<h{level}>{self._main(1, 14, 0.1)}</h{level}>"
            if self._style == "tags" and level == 1 and self._chance(0.3):
                title = f"<header>{title}<p>{self._other(2, 8)}</p></header>"
            fragments.append(title)
        body = [self._paragraph(1 if self._style == "tags" else 25)]
        for _ in range(self._random.choice([0, 1, 2, 4, 6, 9, 14])):
            body.append(
                self._parts(0.05, *(_INSERTS if has_semantic_markup else ()), "related")
            )
            body.append(self._element())
        if self._chance(0.4 if self._style == "tags" else 0.15):
            chunk_size = self._random.choice([2, 4, 6])
            body[1:] = [
                f"<div>{''.join(chunk)}</div>"
                for chunk in batched(body[1:], chunk_size)
            ]
        fragments.append(
            f"<div>{''.join(body)}</div>" if self._chance(0.3) else "".join(body)
        )
        fragments.append(
            self._parts(
                0.25, "share", *(("comments", "footer") if has_semantic_markup else ())
            )
        )
        if self._chance(0.2):
            # With no container, this link heading can only be identified from adjacent blocks.
            fragments.append(f"<h3>{self._other(1, 3)}</h3>{self._links(3, 12)}")
        if not has_semantic_markup:
            fragments.append(self._parts(0.2, "comments"))
            if self._chance(0.15):
                return "".join(fragments)
        tag = "article" if self._style == "tags" else "div"
        return f"<{tag}>{''.join(fragments)}</{tag}>"

    def _element(self) -> str:
        match self._random.choices(range(6), weights=[12, 3, 2, 1, 1, 0.4])[0]:
            case 0:
                return self._paragraph(8)
            case 1:
                return f"<{self._paragraph_tag}>{self._main(1, 8, 0.05)}</{self._paragraph_tag}>"
            case 2:
                return f"<h2>{self._main(1, 9)}</h2>{self._paragraph(8)}"
            case 3:
                items = (
                    f"<li>{self._main(1, 20, 0.15)}</li>" for _ in self._times(2, 5)
                )
                return f"<ul>{''.join(items)}</ul>"
            case 4:
                return f"<blockquote>{self._main(4, 60)}</blockquote>"
            case _:
                cells = (
                    f"<td>{self._main(1, 4)}<td>{self._main(1, 4)}"
                    for _ in self._times(2, 3)
                )
                return f"<table><tr>{'<tr>'.join(cells)}</table>"

    def _paragraph(self, min_words: int) -> str:
        return f"<{self._paragraph_tag}>{self._main(min_words, 200, 0.3)}</{self._paragraph_tag}>"

    def _main(self, min_words: int, max_words: int, link_probability: float = 0) -> str:
        """Record one main text block and return its markup. Up to 60% of it may be link text."""
        words = ["story"] * self._length(min_words, max_words)
        self.main_blocks.append(" ".join(words))
        n_link_words = int(
            len(words) * 0.6 * self._random.random() ** 2
        ) * self._chance(link_probability)
        return f"<a href='/'>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}"

    def _parts(self, probability: float, *kinds: str) -> str:
        return "".join(self._part(kind) for kind in kinds if self._chance(probability))

    def _part(self, kind: str) -> str:
        inner_html = self._content(kind)
        is_unnamed = kind in ("menu", "share", "related") and self._chance(0.3)
        if self._style == "bare" or is_unnamed:
            return self._box(inner_html)
        tag = _PART_TAGS[kind] if self._style == "tags" else "div"
        return f"<{tag} class='{kind}'>{inner_html}</{tag}>"

    def _unnamed(self, *kinds: str) -> str:
        """Generate sections without meaningful class names, which occur even in semantic markup."""
        return "".join(
            self._box(self._content(kind)) for kind in kinds if self._chance(0.15)
        )

    def _box(self, inner_html: str) -> str:
        class_attr = (
            f" class='c{self._random.randrange(999)}'" if self._chance(0.8) else ""
        )
        return f"<div{class_attr}>{inner_html}</div>"

    def _content(self, kind: str) -> str:
        heading = f"<h3>{self._other(1, 3)}</h3>" if self._chance(0.5) else ""
        match kind:
            case "header":
                site_name = self._link(1, 3) if self._chance(0.7) else self._other(1, 3)
                tag = self._random.choice(["h1", "div", "div"])
                return f"<{tag}>{site_name}</{tag}><p>{self._other(2, 10)}</p>"
            case "menu":
                return self._links(1, 2)
            case "share":
                return self._other(1, 2) + "".join(
                    self._link(1, 2) for _ in self._times(3, 6)
                )
            case "related":
                return heading + self._links(3, 12)
            case "sidebar":
                return f"{heading}<p>{self._other(8, 100)}</p>{self._links(1, 8)}"
            case "comments":
                posts = (
                    f"<div class='p'><div>{self._other(1, 5)}</div><p>{self._other(3, 200)}</div>"
                    for _ in self._times(1, 5)
                )
                return heading + "".join(posts)
            case "advert":
                return self._link(3, 15) if self._chance(0.4) else self._other(1, 60)
            case _:
                link = self._link(1, 3) if self._chance(0.5) else ""
                return f"<p>{self._other(4, 50)}{link}</p>"

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}</li>" for _ in self._times(2, 6)
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._other(min_words, max_words)}</a>"

    def _other(self, min_words: int, max_words: int) -> str:
        return "other " * self._length(min_words, max_words)

    def _length(self, min_words: int, max_words: int) -> int:
        return round(min_words * (max_words / min_words) ** self._random.random())

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
