from pyspark.ml.feature import StringIndexer

from nextshelf.operators import dictionaries
from nextshelf.queries.dataset import Dataset
from tests.support import assert_same_rows, make_dataframe, settings, collect_sorted


def ids(spark, *values):
    return make_dataframe(spark, [(value,) for value in values], "user_id bigint")


def test_frequency_ties_are_broken_by_id_as_string(spark):
    dictionary = dictionaries.build_dictionary(
        ids(spark, 7, 7, 7, 2, 2, 10, 10, 9, None), "user_id"
    )
    assert collect_sorted(dictionary.index) == [
        (0, 7, 3),
        (1, 10, 2),
        (2, 2, 2),
        (3, 9, 1),
    ]
    assert (dictionary.n_ids, dictionary.n_rows, dictionary.most_rows) == (4, 8, 3)


def test_indices_match_string_indexer_across_partitions(spark, odd_dir):
    log = Dataset(spark, odd_dir).log
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        index = dictionaries.build_dictionary(log, "book_id").index
    assert len(index.inputFiles()) > 1
    labels = StringIndexer(inputCol="book_id", outputCol="idx").fit(log).labels
    assert [(idx, str(raw_id)) for idx, raw_id, _ in collect_sorted(index)] == list(
        enumerate(labels)
    )


def test_decoding_restores_raw_ids(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    indexes = data.model.user_index, data.model.book_index
    encoded = dictionaries.encode_ids(data.test.select("user_id", "book_id"), *indexes)
    decoded = dictionaries.decode_ids(encoded.select("user_idx", "book_idx"), *indexes)
    assert_same_rows(decoded.select(*encoded.columns), encoded)


def test_extending_preserves_existing_indices_and_is_idempotent(spark):
    index = make_dataframe(spark, [(0, 5), (8, 6)], "idx bigint, user_id bigint")
    ids_df = ids(spark, 5, 2, 10, 3, 3, None)
    extended = dictionaries.extend_dictionary(index, ids_df, "user_id")
    expected = [
        (0, 5, False),
        (8, 6, False),
        (9, 3, True),
        (10, 10, True),
        (11, 2, True),
    ]
    assert collect_sorted(extended) == expected
    extended_twice = dictionaries.extend_dictionary(extended, ids_df, "user_id")
    assert collect_sorted(extended_twice) == [
        (idx, raw_id, False) for idx, raw_id, _ in expected
    ]


def test_extending_empty_dictionary_starts_at_zero(spark):
    index = make_dataframe(spark, [], "idx bigint, user_id bigint")
    assert collect_sorted(
        dictionaries.extend_dictionary(index, ids(spark, 4), "user_id")
    ) == [(0, 4, True)]
