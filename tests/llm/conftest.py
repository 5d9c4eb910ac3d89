import pytest

from tests.llm.support import make_edge_case_documents, write_corpus
from tests.support import get_test_data_path

_EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "https://EXAMPLE.NET/en/a",
    "https://example.net/EN/a",
    "https://example.net",
    "https://example.net?x=/en/",
    "https://example.net:8080/",
    "https://myexample.net/en/",
    "https://a.b.example.com/de/#x",
    "https://example.com/de",
    "https://net/",
    "https://planet/",
    "https://.org/fr/é",
    "https://É.org/fr/\n?u=http://example.net/",
    "https://example.net/" + "x/" * 50_000,
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        (1, 0, 0),
        (4, None, None),
        (5, 1, 0),
        (5, 1, 0),
        (6, 0, 1),
        (None, 1, 1),
        (99, 7, 7),
    ]
    pages = [
        {"page_id": n, "url": url, "html": None}
        for n, url in enumerate(_EDGE_CASE_URLS)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        labels=[dict(zip(("doc_id", "quality", "toxic"), label)) for label in labels],
        pages=[*pages, pages[4], pages[4] | {"page_id": None}],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sf0.01", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    name = request.param
    return (
        get_test_data_path(name)
        if name.startswith("sf")
        else request.getfixturevalue(name)
    )
