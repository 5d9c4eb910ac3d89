import html
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ironquarry.llm import queries
from ironquarry.llm.branch_pruning import Branch, compute_keep_mask
from ironquarry.llm.page_outline import outline
from ironquarry.llm.style_tree import (
    extract_main_text,
    outline_pages,
    build_site_style_tree,
)
from tests.llm.support import collect_by_id, generate_text, stored, table
from tests.support import assert_same_rows, get_test_data_path, rows_of


def article_text(page):
    article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    parts = re.split("</?(?:p|h1)>", article[1]) if article else []
    blocks = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return "\n\n".join(filter(None, blocks))


def test_main_text_matches_article_text(spark, any_corpus):
    rows = stored("pages", any_corpus)
    pages = [(row["page_id"], row["url"], article_text(row["html"])) for row in rows]
    expected = [
        {"page_id": n, "url": url, "text": t, "n_chars": len(t)} for n, url, t in pages
    ]
    assert_same_rows(queries.main_texts(spark, any_corpus), expected)


def extract_texts(spark, pages):
    rows = [(n, url, page) for n, (url, page) in enumerate(pages)]
    texts = collect_by_id(
        extract_main_text(table(spark, "pages", rows)), "text", key="page_id"
    )
    return [texts[n] for n in range(len(pages))]


def unmarked_page(n):
    """Return the HTML and main text of a page whose markup does not identify its boilerplate."""
    paragraphs = [generate_text(10 * n + part, 20) for part in range(1 + n % 4)] + [
        "Thanks for reading."
    ]
    page = (
        f"<div>Welcome to our site</div><div><div>Offer number {n % 8}</div><div>Story {n}</div>"
        f"<div><p>{'<p>'.join(paragraphs)}</div></div><table><tr><td>All rights reserved</table>"
    )
    return page, "\n\n".join([f"Story {n}", *paragraphs])


def test_entropy_detects_boilerplate_without_semantic_markup(spark):
    pages, articles = zip(*map(unmarked_page, range(30)))
    site_pages = [(f"https://a.example/{n}", page) for n, page in enumerate(pages)]
    standalone_pages = [
        ("https://b.example/", pages[0]),
        (None, pages[0]),
        (None, pages[1]),
    ]
    duplicate_pages = [(f"https://c.example/{n}", pages[0]) for n in range(10)]
    texts = extract_texts(spark, site_pages + standalone_pages + duplicate_pages)
    assert texts[:30] == list(articles)
    assert all(
        text.startswith("Welcome") and text.endswith("reserved") for text in texts[30:]
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><div><p>{0}<p>{1}</div><div class=sidebar>{2}</div></div>",
        "<form><nav>Welcome</nav><div><p>{0}<p>{1}</div><footer>{2}</footer></form>",
        "<div class=sidebar><p>{0}<p>{1}</div>",
        "<article><section id=market-share>{0}</section><section id=related-work>{1}</section>"
        "<div class=share-buttons>Share</div></article>",
        "<article><p>{0}<section id=social-history>{1}</section><div id=comments>{2} {0} {1} {2}",
    ],
)
def test_boilerplate_name_heuristics_preserve_main_content(spark, layout):
    articles = [
        [generate_text(3 * n + part, 70) for part in range(3)] for n in range(31)
    ]
    hosts = ["alone", *["many"] * 30]
    pages = [
        (f"https://{host}.example/", layout.format(*article))
        for host, article in zip(hosts, articles)
    ]
    assert extract_texts(spark, pages) == [
        "\n\n".join(article[:2]) for article in articles
    ]


def test_prunes_article_elements_repeated_on_every_page(spark):
    teaser = f"<article>{generate_text(0, 80)}</article>"
    pages = [
        ("https://a.example/", f"<article>{generate_text(n)}</article>{teaser}")
        for n in range(1, 20)
    ]
    assert extract_texts(spark, pages) == [generate_text(n) for n in range(1, 20)]


def reference_main_texts(pages):
    """Merge page outlines into a dict-based style tree and prune each page by its node metrics."""
    outlines = [outline(url.split("/")[2], page) for url, page in pages]
    styles = defaultdict(Counter)
    texts = defaultdict(Counter)
    link_chars = Counter()
    for branches, blocks in outlines:
        for node, _, _, style, branch_link_chars in branches:
            styles[node][style] += 1
            link_chars[node] += branch_link_chars
        for branch_index, text in blocks:
            texts[branches[branch_index][0]][text] += 1

    def compute_metrics(node):
        count = styles[node].total()
        chars = sum(len(text) * n for text, n in texts[node].items())
        if not chars:
            return count, 0.0, 0.0, 1.0
        base = max(count, 2)
        presentation = sum(
            n / count * math.log(count / n, base) for n in styles[node].values()
        )
        content = sum(
            len(t) * n / chars * math.log(count / n, base)
            for t, n in texts[node].items()
        )
        weight = 0.9 ** len(styles[node])
        entropy = max(content, weight * max(content, 0) + (1 - weight) * presentation)
        return (
            count,
            (entropy * (count - 1) + 0.6) / count,
            chars / count,
            min(link_chars[node] / chars, 1),
        )

    tree = {node: compute_metrics(node) for node in styles}
    for branches, blocks in outlines:
        keep_mask = compute_keep_mask(
            [Branch(*branch[1:3], *tree[branch[0]]) for branch in branches], 0.35
        )
        yield "\n\n".join(
            text for branch_index, text in blocks if keep_mask[branch_index]
        )


def test_extracts_articles_from_large_hosts_without_semantic_markup(spark):
    rows = stored("pages", get_test_data_path("sf0.1"))
    semantic_tag_pattern = r'<(/?)(?:article|nav|footer|div class="ad")>'
    pages = [
        (row["url"], re.sub(semantic_tag_pattern, r"<\1div>", row["html"]))
        for row in rows
    ]
    texts = extract_texts(spark, pages)
    pages_per_host = Counter(url.split("/")[2] for url, _ in pages)
    assert texts == list(reference_main_texts(pages))
    large_host_pages = [
        (t, row)
        for t, row in zip(texts, rows)
        if pages_per_host[row["url"].split("/")[2]] >= 90
    ]
    assert large_host_pages and all(
        text == article_text(row["html"]) for text, row in large_host_pages
    )


def test_removes_boilerplate_inside_article_but_keeps_repeated_paragraphs(spark):
    def make_page(n):
        return f"<article><p>By our staff<p>{generate_text(n)}<div>Print this page</div></article>"

    texts = extract_texts(
        spark, [(f"https://a.example/{n}", make_page(n)) for n in range(12)]
    )
    assert texts == [f"By our staff\n\n{generate_text(n)}" for n in range(12)]


def test_entropies_of_a_small_site(spark):
    bodies = ["<p>aa", "<p>aa", "<h2>bb</h2>", "<h3>cc</h3>"]
    pages = table(
        spark,
        "pages",
        [(n, "http://a.example/", body) for n, body in enumerate(bodies)],
    )
    [root] = rows_of(build_site_style_tree(outline_pages(pages)))
    entropy = -sum(p * math.log(p, 4) for p in (0.5, 0.25, 0.25))
    assert (root["presentation"], root["content"]) == pytest.approx((entropy, entropy))
    assert root["pages"] == 4


def test_single_page_hosts_use_markup_heuristics(spark):
    cases = {
        None: "",
        "<p>Cut off<div class='x": "Cut off",
        "plain &lt;text&gt; &#x1F642;&eacute;": "plain <text> 🙂é",
        "<title>t</title><script>a='</p>'</script>"
        "<p>a\n\t b<br>c<i>d</i>&nbsp;<p> <p>e": "a b cd\n\ne",
        "<header>Site</header><article><header><h1>Title</h1></header><p>Body<footer>Tags</footer>"
        "<section id=comments><article>First!</article></section></article>"
        "<div>Else</div>": "Title\n\nBody",
        "<div class=cookieNotice>Accept</div><p>Body</p><form><p>Search</form><aside>More": "Body",
        "<form><div class='page has-sidebar'><main><p>Body</main></div></form>": "Body",
        "<ul><li><a href=/>Home</a><li><a href=/x>News</a></ul>"
        "<p>See <a href=/y>this</a> today": "See this today",
        "<article><h2 id=related-work>Related</h2>"
        "<ul><li>a<li>b</ul><p class=ad>Buy</p>": "Related\n\na\n\nb",
        "<p><b>one<p>two</b> more</p></div><![odd[ x ]]><p hidden>no": "one\n\ntwo more",
        "<article><section id=market-share>It grew.</section>"
        "<div class=newsletter-cta>Join us</div></article>": "It grew.",
        f"<article><p>Intro<div class=social-history>{generate_text(2)}": f"Intro\n\n{generate_text(2)}",
        "<div>" * 5_000 + "deep": "deep",
        f"<article><p>{generate_text(1, 100_000)}": generate_text(1, 100_000),
    }
    pages = [(f"https://{n}.example/", page) for n, page in enumerate(cases)]
    assert extract_texts(spark, pages) == list(cases.values())


_TAGS = "a b p div td li h1 article main nav script svg title body".split()
_HTML_FRAGMENTS = ["<", "<!", "<![", "&#", "x", " "]
_HTML_FRAGMENTS += [f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS)).map("".join))
def test_arbitrary_markup_produces_valid_tree(page):
    branches, blocks = outline("a.example", page)
    assert all(
        parent < branch_index for branch_index, (_, parent, *_) in enumerate(branches)
    )
    assert all(
        text and 0 <= branch_index < len(branches) for branch_index, text in blocks
    )
