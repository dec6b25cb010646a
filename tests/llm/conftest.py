import pytest

from tests.llm.corpora import BENCHMARK_ITEM, EDGE_CASE_TEXTS, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTPS://WWW.Example.COM/en/page",
    "http://example.com/EN/",
    "http://example.com",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/?next=http://x.net/es/",
    "http://example.com:8080/en/",
    "ftp://net/fr/#top",
    "http://ÉX.net/es/a\nb",
    "http://x.org?/es/",
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=enumerate(EDGE_CASE_TEXTS),
        labels=[
            (0, 0, 0),
            (1, None, None),
            (5, 0, 1),
            (5, 1, 0),
            (9, 1, 0),
            (None, 1, 1),
            (99, 1, 1),
        ],
        benchmark=[
            (2, BENCHMARK_ITEM),
            (10, BENCHMARK_ITEM),
            (3, None),
            (4, "?!"),
            (5, "two, words"),
            (6, "A a a"),
        ],
        pages=enumerate(EDGE_CASE_URLS),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_data", "odd_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
