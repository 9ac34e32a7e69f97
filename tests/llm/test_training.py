from collections import Counter

from jobscope.llm.training import sample_labelled_documents
from tests.llm.support import make_documents_df
from tests.support import make_df


def test_sample_is_bounded_balanced_and_deterministic(spark):
    documents_df = make_documents_df(spark, [f"text {i}" for i in range(1000)])
    labels = ["rare"] * 2 + ["fewer"] * 200 + ["most"] * 790 + [None] * 8
    labels_df = make_df(spark, "doc_id long, label string", enumerate(labels))
    sample = sample_labelled_documents(
        documents_df, labels_df, max_rows=60, max_chars=10_000
    )
    label_counts = Counter(sample.labels)
    assert (
        len(sample.texts) == 60
        and label_counts["rare"] == 2
        and min(label_counts["fewer"], label_counts["most"]) >= 20
    )
    assert sample.totals == {"most": 790, "fewer": 200, "rare": 2}
    assert all(
        labels[int(text.split()[1])] == label
        for text, label in zip(sample.texts, sample.labels)
    )
    assert sample == sample_labelled_documents(
        documents_df.union(documents_df).repartition(5),
        labels_df.repartition(3),
        60,
        10_000,
    )
    assert (
        0
        < sum(
            map(
                len,
                sample_labelled_documents(
                    documents_df, labels_df, 60, max_chars=90
                ).texts,
            )
        )
        <= 90
    )
