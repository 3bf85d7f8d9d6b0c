"""SQL expressions and CTEs shared by multiple queries."""

READ = "is_read = 1 AND user_id IS NOT NULL AND book_id IS NOT NULL"
LOG_FIELDS = "user_id, book_id, is_read, rating, updated_at, review_text"
DEDUPLICATED_EVENTS = "events_once AS (SELECT DISTINCT * FROM interaction_feed)"

STATUS = """
CASE WHEN user_id IS NULL THEN 'null_user'
     WHEN book_id IS NULL THEN 'null_book'
     WHEN is_read IS NULL OR is_read NOT IN (0, 1) THEN 'bad_flag'
     WHEN rating IS NULL THEN 'null_rating'
     WHEN rating < 0 OR rating > 5 THEN 'bad_rating'
     ELSE 'ok' END"""

_UNIFORM = "(('0x' || md5({})[:8])::BIGINT / 4294967296.0::DOUBLE)"
SAMPLE_DRAW = _UNIFORM.format("'42:sample:' || user_id")
COHORT_DRAW = _UNIFORM.format("'42:split:' || user_id")
HOLDOUT_DRAW = _UNIFORM.format("'42:holdout:' || user_id || ':' || book_id")
FOLD_DRAW = _UNIFORM.format("'42:fold:' || user_id || ':' || book_id")

SPLIT = f"""
CASE WHEN {COHORT_DRAW} < 0.6 OR {HOLDOUT_DRAW} < 0.5 THEN 'train'
     WHEN {COHORT_DRAW} < 0.8 THEN 'val'
     ELSE 'test' END"""

ACTIVE = f"""
active AS (
    SELECT user_id, count(*) AS n_rows, count(DISTINCT book_id) AS n_books
    FROM interactions WHERE {READ} GROUP BY user_id HAVING n_books > 30)"""

POPULAR = f"""
popular AS (
    SELECT book_id, count(DISTINCT user_id) AS n_readers,
           row_number() OVER (ORDER BY n_readers DESC, book_id)::INT AS rank
    FROM interactions WHERE {READ} GROUP BY book_id)"""

VECTORS = """
users AS (
    SELECT user_id, features::DOUBLE[] AS u, sqrt(list_dot_product(u, u)) AS user_norm
    FROM user_index JOIN user_factors ON idx = id),
books AS (
    SELECT book_id, features::DOUBLE[] AS b, sqrt(list_dot_product(b, b)) AS book_norm
    FROM book_index JOIN book_factors ON idx = id)"""

SCORED = """
scored AS (
    SELECT user_id, book_id, rating, list_dot_product(u, b) AS prediction
    FROM test_ratings JOIN users USING (user_id) JOIN books USING (book_id))"""

RANKED = """
ranked AS (
    SELECT user_id, book_id, list_dot_product(u, b) AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS rank
    FROM users, books)"""

# Relevant user-book test pairs known to the model, with their rank among all of its books.
HELD_OUT_RANKS = f"""{VECTORS}, {RANKED},
placed AS (
    SELECT DISTINCT user_id, book_id, score, rank
    FROM test_ratings JOIN ranked USING (user_id, book_id) WHERE rating >= 3)"""

# Per-user ranking metrics at each cutoff, computed from the relevant pairs in the `placed` CTE.
USER_METRICS = """
by_cutoff AS (
    SELECT user_id, k, count(*) AS n_relevant, count(hit) AS n_hits,
           coalesce(sum(nth / hit), 0) / n_relevant AS ap,
           coalesce(sum(1 / log2(hit + 1)), 0) / sum(1 / log2(nth + 1)) FILTER (nth <= k) AS ndcg,
           n_hits / k AS precision_at_k
    FROM (SELECT user_id, k, CASE WHEN rank <= k THEN rank END AS hit,
                 row_number() OVER (PARTITION BY user_id, k ORDER BY rank NULLS LAST) AS nth
          FROM placed, (VALUES (5), (10), (50), (100), (500)) cutoffs(k))
    GROUP BY user_id, k),
user_metrics AS (SELECT * EXCLUDE (k) FROM by_cutoff WHERE k = 500)"""

METRIC_MEANS = """count(*) AS n_users, avg(ap) AS mean_ap, avg(ndcg) AS ndcg,
           avg(precision_at_k) AS precision_at_k"""
