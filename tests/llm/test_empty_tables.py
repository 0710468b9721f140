"""Test that multi-step operators return no rows for empty input."""

import pytest

from tests.llm.corpus import documents
from tests.support import frame, run_concurrently
from zonecast.llm.co_training import co_train
from zonecast.llm.jaccard_join import cluster_similar_documents
from zonecast.llm.mixing import mix_sources
from zonecast.llm.quality_rules import apply_quality_rules
from zonecast.llm.sanitisation import sanitise
from zonecast.llm.substring_dedup import remove_repeated_passages
from zonecast.llm.suffix_arrays import SuffixIndex, remove_repeated_strings


def classify(docs):
    labels = frame(docs.sparkSession, "doc_id bigint, quality int", [(1, 1)])
    return co_train(docs, labels).score(docs)


OPERATORS = {
    "classifier": classify,
    "join": lambda docs: cluster_similar_documents(docs, count_links=True),
    "mixing": mix_sources,
    "mixing to weights": lambda docs: mix_sources(docs, {"web": 1}),
    "rules": apply_quality_rules,
    "sanitisation": sanitise,
    "passages": remove_repeated_passages,
    "strings": remove_repeated_strings,
}


@pytest.fixture(scope="module")
def results(spark):
    docs = documents(spark, [])
    return run_concurrently(
        {n: lambda n=n: OPERATORS[n](docs).collect() for n in OPERATORS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results(name) == []


def test_suffix_index_without_batches_raises(spark):
    with pytest.raises(ValueError, match="add documents"):
        SuffixIndex(spark).remove_repeats(documents(spark, []))
