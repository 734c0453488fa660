"""Tests that results are unchanged when tasks fail midway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext

from hearthlake.llm.exact_duplicates import exact_groups
from hearthlake.llm.near_duplicates import near_groups
from hearthlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import replace_random_words, generate_text
from tests.support import assert_same_rows, collect_dicts


@pytest.mark.parametrize(
    "operator", [exact_groups, near_groups, remove_repeated_passages]
)
def test_results_are_independent_of_task_retries_and_row_order(frame, rng, operator):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")

    texts = [generate_text(rng, 100) for _ in range(20)]
    rows = list(
        enumerate(texts * 2 + [replace_random_words(rng, text, 1) for text in texts])
    )
    documents_df = frame(reversed(rows)).select("doc_id", "text")
    flaky_df = documents_df.mapInArrow(fail_on_first_attempt, documents_df.schema)
    assert_same_rows(
        collect_dicts(operator(flaky_df)), collect_dicts(operator(frame(rows)))
    )
