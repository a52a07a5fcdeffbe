import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundline.llm.decision_tree import decide, fit_tree
from moundline.llm.html_blocks import FEATURES, extract_blocks
from moundline.llm.main_text import (
    extract_main_text,
    label_blocks,
    extract_page_text,
    train_block_tree,
)
from moundline.llm.page_layouts import generate_labelled_pages
from moundline.operators.frames import create_literal_df
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# These synthetic pages were written independently of the decision tree's training layouts.
ONE = generate_text(1, 70)
TWO = generate_text(2, 45)
OTHER = generate_text(3, 40)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>World news</a><li><a href=/s>Sport</a></ul>"
ARTICLE_HTML = (
    f"<h1>Fish &amp; chips</h1><p>{ONE}</p><h2>Why?</h2><p>Be<b>cause</b>\n it&#39;s<br>good."
    f"<ul><li>salt<li>malt <a href=/v>vinegar</a> too</ul><p>{TWO}</p>"
)
ADVERT_HTML = f"</div><div class=sponsored>{OTHER}</div><div class=part>"
EXPECTED_TEXT = "\n\n".join(
    ["Fish & chips", ONE, "Why?", "Because it's good.", "salt", "malt vinegar too", TWO]
)
PAGES = {
    "tags": f"""<head><title>T</title><script>x="</p>"</script><style>p{{}}</style></head>
        <header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div id=cookieBar><p>{OTHER}</div>
        <main><article>{ARTICLE_HTML}<div class="ad-slot">{OTHER}</div><p hidden>{OTHER}</p>
        <footer>Filed under food</footer></article><section id=comments><article><p>{OTHER * 9}
        </article><form><label>Name</label><textarea>Say</textarea></form></section></main>
        <aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>""",
    "names": f"""<body class=has-sidebar><form><div class="page with-sidebar"><div id=topnav>{NAV_LINKS_HTML}
        </div><div class="post category-social">{ARTICLE_HTML}</div><div class=comment-list><p>{OTHER}
        </div><div class=widget><p>{OTHER}</div></div></form>""",
    "bare": f"""<div><p>{OTHER} <a href=/p>Read more</a></div><div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}
        </div><div><h3>Replies</h3><div><b>Kim</b><p>{OTHER}</div><div><b>Lee</b><p>{OTHER}</div>
        </div></div><div>All rights reserved. <a href=/i>Imprint</a></div>""",
    "thread": f"""<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}<h3>Read on</h3>{NAV_LINKS_HTML}<div class=c><b>Kim</b>
        <p>{OTHER * 9}</div><div class=c><b>Lee</b><p>{OTHER}</div></div>""",
    "parts": f"""<div>{NAV_LINKS_HTML}</div><div class=part>{ARTICLE_HTML.replace("<h2>", ADVERT_HTML + "<h2>")}</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}<tr><td>Made with care</table>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(tree, layout):
    assert extract_page_text(PAGES[layout], tree) == EXPECTED_TEXT


def test_block_classification_accuracy_on_holdout_layouts(spark, tree):
    blocks = label_blocks(generate_labelled_pages(spark, 150, seed=1)).collect()
    assert (
        np.mean([decide(tree, block.features) == block.main for block in blocks]) > 0.98
    )


def test_features_include_word_count_and_link_density_of_block_and_neighbours():
    blocks = extract_blocks("<p><a>ab</a></p><p>ab <a>cd</a> ef gh</p><p>one two</p>")
    assert blocks[1].features[:6] == (4, 0.25, 1, 1, 2, 0)
    assert len(blocks[1].features) == len(FEATURES)


def test_extracts_text_from_edge_case_pages(spark, tree):
    nested_html = "<div>" * 20_000 + f"<p>{ONE}"
    long_html = f"<article>{f'<p>{TWO}' * 5000}"
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        ONE,
        f"<div>{ONE}<br> <br>{TWO}",
        nested_html,
        long_html,
        long_html,
    ]
    pages_df = with_conflicting_columns(make_documents(spark, pages))
    texts = [
        text
        for (text,) in collect_by_doc_id(
            extract_main_text(pages_df, tree, html_col="text"), "text"
        )
    ]
    assert texts == [
        "",
        "",
        "",
        ONE,
        f"{ONE}\n\n{TWO}",
        ONE,
        *["\n\n".join([TWO] * 5000)] * 2,
    ]


def test_handles_empty_input(spark):
    empty_df = create_literal_df(spark, [], "html string, main_text string")
    assert extract_main_text(empty_df, train_block_tree(empty_df)).collect() == []


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> </h2> <a> </a> <li> <td> <tr> </table> <svg> </svg> <br> <nav> "
    "<article> <script> </script> <!-- --> <![x <?y &#x110000; &amp < > word <p/hidden>"
).split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_malformed_html_yields_non_empty_trimmed_blocks(fragments):
    for block in extract_blocks("".join(fragments)):
        assert block.text == " ".join(block.text.split()) != ""


def test_decision_tree_learns_xor():
    features = np.array([(a, b) for a in (0, 1) for b in (0, 1)] * 5, float)
    labels = features[:, 0] != features[:, 1]
    fitted_tree = fit_tree(features, labels, max_depth=2, min_leaf=2)
    assert [decide(fitted_tree, row) for row in features] == labels.tolist()
