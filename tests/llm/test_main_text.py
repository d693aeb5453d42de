"""Test main text extraction on synthetic sites, and check the suffix array against a naive sort."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_words,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import main_text, queries
from tradepanel.llm.suffix_array import find_cross_page_repeats, sort_suffixes
from tradepanel.sources.tables import read_table

PAGES_SCHEMA = "page_id long, url string, html string"


def generate_sentence(seed, n_words=25):
    return " ".join(generate_words(seed, n_words))


def make_unmarked_page(*blocks):
    """Build a page of plain divs, with no semantic markup to identify boilerplate."""
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_texts(spark, pages, **options):
    pages_df = create_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in main_text.extract_main_text(pages_df, **options)
        .orderBy("page_id")
        .collect()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(tokens):
    suffixes, _ = sort_suffixes(np.array(tokens, np.uint64), len(tokens) + 1)
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=12), min_size=1),
    st.integers(1, 6),
    st.integers(2, 3),
)
def test_repeats_are_counted_by_distinct_pages(pages, length, min_pages):
    concatenated = "".join(pages)
    tokens = np.frombuffer(concatenated.encode(), np.uint8)
    page_lengths = np.array(list(map(len, pages)))
    starts = find_cross_page_repeats(tokens, page_lengths, length, min_pages)
    actual = [concatenated[start : start + length] for start in starts]
    page_ngrams = [
        {page[start : start + length] for start in range(len(page) - length + 1)}
        for page in pages
    ]
    page_counts = Counter(ngram for ngrams in page_ngrams for ngram in ngrams)
    assert actual == sorted(
        ngram for ngram, count in page_counts.items() if count >= min_pages
    )


@pytest.mark.parametrize("shard_bytes", [2**23, 25_000])
def test_detects_template_from_repetition_regardless_of_shard_size(spark, shard_bytes):
    menu, offer, rare_line, quote, promo, legal = (
        generate_sentence(-seed, 9) for seed in range(9001, 9007)
    )
    pages, expected = [], []
    for i in range(200):
        first = generate_sentence(i)
        last = generate_sentence(1000 + i)
        middle = [quote] * (i % 3 == 0)
        # The offer appears on exactly 10% of the pages; the rare line is one page short of that.
        tail = [offer] * (i < 20) + [rare_line] * (i > 180)
        page = make_unmarked_page(menu, first, *middle, promo, last, *tail, legal)
        pages.append((f"https://A.example/{i}", page))
        expected.append("\n\n".join([first, *middle, last]))
    pages.append(("https://b.example/", make_unmarked_page(menu, legal)))
    actual = extract_texts(
        spark, pages, settings=main_text.TemplateSettings(shard_bytes=shard_bytes)
    )
    assert actual == [*expected, f"{menu}\n\n{legal}"]


@pytest.mark.parametrize("shard_bytes", [40, 2_500])
def test_small_shards_match_single_shard_output(spark, shard_bytes):
    notice = generate_sentence(9001, 9)
    promo = generate_sentence(9002, 9)
    pages, expected = [], []
    for n_pages in (2, 20, 21):
        for i in range(n_pages):
            first = generate_sentence(i)
            last = generate_sentence(1000 + i)
            page = make_unmarked_page(first, promo, last, *[notice] * (i < 2))
            article = [first, promo, last] if n_pages == 2 else [first, last]
            text = "\n\n".join(article + [notice] * (i < 2 and n_pages == 21))
            # A page too short to contain an n-gram still counts, putting the notice below 10%.
            pages.append((f"http://of{n_pages}.example", "Brief" if i == 20 else page))
            expected.append("Brief" if i == 20 else text)
    pages_df = create_df(spark, pages, "url string, html string")
    sharded_settings = main_text.TemplateSettings(shard_bytes=shard_bytes)
    templates_df = main_text.detect_host_templates(pages_df, settings=sharded_settings)
    actual = extract_texts(spark, pages, templates=templates_df)
    assert sum(a != b for a, b in zip(actual, expected, strict=True)) == 0
    assert sorted(templates_df.collect()) == sorted(
        main_text.detect_host_templates(pages_df).collect()
    )


def test_removes_line_shared_by_two_pages_only_at_ten_percent_of_host(spark):
    offer = generate_sentence(9001, 9)
    pages = []
    expected = []
    for n_pages in (20, 21):
        for i in range(n_pages):
            blocks = [generate_sentence(i)] + [offer] * (i < 2)
            pages.append((f"http://of{n_pages}.example", make_unmarked_page(*blocks)))
            expected.append(blocks[0] if n_pages == 20 else "\n\n".join(blocks))
    assert extract_texts(spark, pages) == expected


def test_removes_rotating_ads_from_large_unmarked_hosts(spark):
    pages, expected = [], []
    for i in range(600):
        menu = generate_sentence(7000 + i % 60, 4)
        ad = generate_sentence(8000 + i % 60, 16)
        body = [generate_sentence(i), generate_sentence(1000 + i)]
        duplicate_body = [generate_sentence(i // 3), generate_sentence(1000 + i // 3)]
        layouts = {
            "blocks": ([menu], body, [ad]),
            "runs": ([], body, [f"slot{i} {ad} visit{i}"]),
            "long": (
                [],
                [f"<h1>Title {i}</h1>", *body],
                [generate_sentence(9000 + i % 60, 150)],
            ),
            "copies": ([menu], duplicate_body, [ad]),
        }
        for host, (header, article, footer) in layouts.items():
            pages.append(
                (
                    f"http://{host}.example/{i}",
                    make_unmarked_page(*header, *article, *footer),
                )
            )
            expected.append(re.sub("</?h1>", "", "\n\n".join(article)))
    pages.append(("http://other.example", make_unmarked_page(*body, ad)))
    expected.append("\n\n".join([*body, ad]))
    actual = extract_texts(spark, pages)
    mismatched_urls = [
        url for (url, _), a, b in zip(pages, actual, expected, strict=True) if a != b
    ]
    assert len(mismatched_urls) == 0


def test_preserves_duplicated_and_quoted_articles_on_large_unmarked_host(spark):
    articles = [[generate_sentence(i), generate_sentence(1000 + i)] for i in range(200)]
    for i in range(6):
        edited_words = generate_words(2001, 40)
        edited_words[15 + i] = "changed"
        articles.append(
            [generate_sentence(2000), " ".join(edited_words), generate_sentence(2002)]
        )
        articles.append(
            [generate_sentence(3000), generate_sentence(3001), f"Updated on day{i}"]
        )
        articles.append(
            [generate_sentence(4000 + i), articles[0][0], generate_sentence(5000 + i)]
        )
    pages = [("http://a.example", make_unmarked_page(*blocks)) for blocks in articles]
    for i in range(10, 16):
        pages[i] = ("http://a.example", make_unmarked_page(*articles[i], *articles[1]))
    assert extract_texts(spark, pages) == ["\n\n".join(blocks) for blocks in articles]


def test_removes_unmarked_comments_outside_title_container(spark):
    def build_page(i):
        article = f"<h1>Title {i}</h1><p>{generate_sentence(i)}</p><ul><li>{generate_sentence(100 + i)}</ul>"
        comments = make_unmarked_page(
            generate_sentence(200 + i, 9), generate_sentence(300 + i, 9)
        )
        return make_unmarked_page(
            generate_sentence(999),
            generate_sentence(400 + i, 9),
            article,
            comments,
            generate_sentence(998),
        )

    actual = extract_texts(
        spark, [("http://a.example", build_page(i)) for i in range(4)]
    )
    assert actual == [
        f"Title {i}\n\n{generate_sentence(i)}\n\n{generate_sentence(100 + i)}"
        for i in range(4)
    ]


def test_removes_inline_boilerplate_but_preserves_duplicate_articles(spark):
    promo = generate_sentence(99, 8)
    pages = [
        (
            "http://a.example",
            make_unmarked_page(f"{generate_sentence(i)} {promo} end{i}"),
        )
        for i in range(6)
    ]
    pages += [("http://b.example", make_unmarked_page(generate_sentence(7)))] * 6
    pages += [
        ("http://c.example", f"<nav>{i}</nav><article>{promo}</article>")
        for i in range(6)
    ]
    expected = (
        [f"{generate_sentence(i)} end{i}" for i in range(6)]
        + [generate_sentence(7)] * 6
        + [promo] * 6
    )
    assert extract_texts(spark, pages) == expected


def test_near_duplicate_articles_are_not_treated_as_template(spark):
    articles = [
        ["Same title", generate_sentence(99, 80), generate_sentence(i)]
        for i in range(8)
    ]
    markup = "<article><h1>{}</h1><p>{}<p>{}</article>"
    actual = extract_texts(
        spark, [("http://a.example", markup.format(*parts)) for parts in articles]
    )
    assert actual == ["\n\n".join(parts) for parts in articles]


def test_handles_markup_entities_and_edge_case_pages(spark):
    long_text = generate_sentence(0, 200_000)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain 1 < 2": "plain 1 < 2",
        f"<p>{long_text}": long_text,
        "<p>a&amp;b &lt;i&gt; &#233;&#xE9;\n\t c<br>d<p>un<b>clo</b>sed</i>": (
            "a&b <i> éé c d\n\nunclosed"
        ),
        "<title>t</title><style>p{}</style><SCRIPT>'</p>'</SCRIPT><!-- <p>x -->kept<!-- y": "kept",
        '<p title="a>b">one <a href=x>two</a> three<span class="ad">buy</span><p hidden>no': (
            "one two three"
        ),
        f"&#{'9' * 5000};": "�",
        """<header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
           <article><header><h1>Title</h1>by someone</header><p>Body</p><ul><li>a<li>b</ul>
           <form>Sign up</form><div id="userComments">Nice</div><article>Reply</article></article>
           <aside><article>Teaser</article></aside><div>Imprint</div>""": "Title\n\nBody\n\na\n\nb",
        "<div><a href=/>Home</a></div><h1>Title</h1><div class='post has-sidebar'>Body</div>": (
            "Title\n\nBody"
        ),
    }
    assert extract_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_preserves_article_inside_boilerplate_like_wrapper(spark):
    body = "<header><h1>Title</h1></header><p>Body</p><form>Sign up</form><p class=comment>Nice"
    cases = {
        f"<form><nav>Menu</nav><article>{body}</article>Search</form>": "Title\n\nBody",
        f"<div class=content-sidebar><article>{body}</article><p>Links</div>": "Title\n\nBody",
        f"<article class='post category-social'>{body}</article><p>Imprint": "Title\n\nBody",
        f"<aside><article>{body}</article></aside>": "",
        f"<div class=related><article>{body}</article></div><main>Brief</main>": "Brief",
    }
    assert extract_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert main_text.extract_main_text(create_df(spark, [], PAGES_SCHEMA)).count() == 0
    pages_df = add_conflicting_columns(
        create_df(spark, [(None, "http://a.example", "")], PAGES_SCHEMA)
    )
    assert_conflicting_columns_preserved(main_text.extract_main_text(pages_df))


def test_page_texts_query_extracts_articles_from_generated_pages(spark, medium_dir):
    expected = set()
    for page in read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.add((page.page_id, page.url, text, len(text)))
    actual_df = queries.page_texts(spark, medium_dir)
    assert (
        set(collect_sorted_rows(actual_df, "page_id", "url", "text", "n_chars"))
        == expected
    )
