import threading

import pytest
import tiktoken

from tarmac.llm.byte_bpe import read_ranks
from tarmac.llm.corpus import resolve_tokenizer_path
from tarmac.llm.queries import RANK_FILE
from tests.llm.brute_force import SPLIT_PATTERN
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    edge_case_pages,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    documents = edge_case_documents()
    labels = [
        (row[0], [1, 1, 0, None][i % 4], None) for i, row in enumerate(documents)
    ] + [(999, 0, 0)]
    pages = [page[:3] for page in edge_case_pages()]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=documents,
        labels=labels,
        pages=pages,
    )


@pytest.fixture(params=["odd", "sample", "empty"])
def corpus(request, folders, odd_corpus, tmp_path):
    """Return the input folder for the edge-case, realistic or empty corpus."""
    if request.param == "empty":
        return write_corpus(tmp_path)
    return odd_corpus if request.param == "odd" else folders["sample"]


@pytest.fixture
def texts(corpus):
    return read_rows(corpus, "documents", "doc_id", "text")


@pytest.fixture
def task_counts(spark, monkeypatch):
    """Record the partition counts passed to ``repartition`` on the main thread, with ``TASK_BYTES`` set to 10,000."""
    dataframe_cls = type(spark.range(0))
    partition_counts = []

    def repartition_spy(
        df, num_partitions, *cols, repartition=dataframe_cls.repartition
    ):
        if threading.current_thread() is threading.main_thread():
            partition_counts.append(num_partitions)
        return repartition(df, num_partitions, *cols)

    monkeypatch.setattr("tarmac.llm.corpus.TASK_BYTES", 10_000)
    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return partition_counts


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def library_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
