"""The similarity join shuffles only input texts and matches, not every candidate pair that shares a trigram."""

import random

from reelmill.operators import similarity
from reelmill.operators.similarity import similar_texts
from reelmill.scratch import checkpoint_table
from tests.support import assert_rows_equal, create_df, collect_shuffle_stats


def test_dissimilar_pairs_sharing_rare_trigrams_are_not_shuffled(spark, like_a_cluster):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefg", k=24)) for _ in range(600)]
    trigrams = {
        text: {text[start : start + 3] for start in range(22)} for text in texts
    }
    scored_pairs = [
        (0, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in texts
        for b in texts
    ]
    texts_df = create_df(spark, [(0, text) for text in texts], "block INT, text STRING")
    matches = similar_texts(texts_df, texts_df, 0.5)
    assert max(row_count for row_count, _ in collect_shuffle_stats(matches)) < 15 * len(
        texts
    )
    assert_rows_equal(matches, [pair for pair in scored_pairs if pair[3] >= 0.5])


def test_trigrams_unique_to_one_side_are_shuffled_once(
    spark, like_a_cluster, monkeypatch
):
    rng, shuffle_row_counts = random.Random(3), []

    def record_shuffles_and_checkpoint(df):
        shuffle_row_counts.extend(
            row_count for row_count, _ in collect_shuffle_stats(df)
        )
        return checkpoint_table(df)

    monkeypatch.setattr(similarity, "checkpoint_table", record_shuffles_and_checkpoint)
    texts_by_side = [
        ["".join(rng.choices(letters, k=40)) for _ in range(300)]
        for letters in ("abcde", "vwxyz")
    ]
    trigram_count = sum(
        len({text[start : start + 3] for start in range(38)})
        for texts in texts_by_side
        for text in texts
    )
    left, right = (
        create_df(
            spark, [(0, text) for text in [*texts, "kin"]], "block INT, text STRING"
        )
        for texts in texts_by_side
    )
    assert_rows_equal(similar_texts(left, right, 0.5), [(0, "kin", "kin", 1.0)])
    assert sum(shuffle_row_counts) < 1.5 * trigram_count
