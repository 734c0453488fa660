"""Join labels to document text to build classifier training data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthlake.llm.expressions import hash_bucket

MAX_LABELS = 1_000_000


def labelled_texts(
    documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Deduplicate `labels`, drop rows containing nulls, and join the rest to the document `text` on `doc_id`.

    Labels are downsampled by hash to at most `max_labels` rows so that they can be broadcast,
    which avoids shuffling the text.
    """
    labels = labels.dropna().distinct()
    sample_df, num_buckets = labels, 1
    while (count := sample_df.count()) > max_labels:
        num_buckets *= math.ceil(count / max_labels)
        sample_df = labels.filter(hash_bucket(num_buckets, *labels.columns) == 0)
    return documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
