"""Queries that map between raw ids and model indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.model import SIDES, Vectors
from nextshelf.operators import dictionaries
from nextshelf.operators.dictionaries import union_sides
from nextshelf.operators.interactions import filter_read, project_ratings
from nextshelf.operators.recommend import SHOWN_BOOKS
from nextshelf.operators.search.top_k import exact_top_k, ranked
from nextshelf.plans import serving
from nextshelf.queries.dataset import Dataset
from nextshelf.queries.shared_sql import DEDUPLICATED_EVENTS, READ
from nextshelf.sources.models import load_dictionary


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to users and books in read interactions, most frequent first."""
    reads_df = filter_read(Dataset(spark, data_dir).log).filter(
        F.col("user_id").isNotNull()
    )
    return union_sides(
        *(side.index for side in dictionaries.build_dictionaries(reads_df))
    )


INDEX_IDS_SQL = """
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, id::TEXT) - 1 AS idx,
       count(*) AS n_rows
FROM (SELECT unnest(['user', 'book']) AS side, unnest([user_id, book_id]) AS id
      FROM interactions WHERE is_read = 1 AND user_id IS NOT NULL)
WHERE id IS NOT NULL GROUP BY side, id"""


def extend_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved dictionaries with the feed's new ids added, preserving existing indices."""
    dataset = Dataset(spark, data_dir)
    tables = serving.extend_dictionaries(
        spark, dataset.feed_path, dataset.model_path, dataset.new_output()
    )
    return union_sides(tables["user_index"], tables["book_index"])


EXTEND_ID_INDEX_SQL = f"""
WITH {DEDUPLICATED_EVENTS},
old AS (
    SELECT 'user' AS side, user_id AS id, idx FROM user_index
    UNION ALL SELECT 'book', book_id, idx FROM book_index),
seen AS (
    SELECT unnest(['user', 'book']) AS side, unnest([user_id, book_id]) AS id
    FROM events_once WHERE {READ})
SELECT *, false AS is_new FROM old
UNION ALL
SELECT side, id, (SELECT coalesce(max(idx), -1) FROM old WHERE old.side = seen.side)
                 + row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, id::TEXT), true
FROM seen ANTI JOIN old USING (side, id) GROUP BY side, id"""


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode read interactions with the saved model's indices, dropping rows with unknown ids."""
    dataset = Dataset(spark, data_dir)
    id_dictionaries = (
        load_dictionary(spark, dataset.model_path, side) for side in SIDES
    )
    return dictionaries.encode_ids(
        project_ratings(filter_read(dataset.log)), *id_dictionaries
    )


ENCODE_RATINGS_SQL = """
SELECT user_id, book_id, rating, user_index.idx AS user_idx, book_index.idx AS book_idx
FROM interactions JOIN user_index USING (user_id) JOIN book_index USING (book_id)
WHERE is_read = 1"""


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten books per user factor row, with both model indices and raw ids."""
    model = Dataset(spark, data_dir).model
    # Search books by raw id so that only indexed books are ranked and ties break consistently.
    results_df = exact_top_k(
        Vectors(model.user_factors, "id", model.rank), model.books, SHOWN_BOOKS
    )
    decoded_df = dictionaries.decode_ids(
        ranked(results_df, "user_idx", "book_id"), model.user_index
    )
    encoded_df = dictionaries.encode_ids(decoded_df, model.book_index)
    return encoded_df.select(
        "user_idx", "rank", "book_idx", "score", "user_id", "book_id"
    )


DECODE_IDS_SQL = """
WITH u AS (FROM user_factors JOIN user_index ON idx = id),
b AS (FROM book_factors JOIN book_index ON idx = id),
scored AS (
    SELECT u.id AS user_idx, b.id AS book_idx,
           list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score, user_id, book_id
    FROM u, b)
SELECT user_idx, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS rank,
       book_idx, score, user_id, book_id
FROM scored QUALIFY rank <= 10"""
