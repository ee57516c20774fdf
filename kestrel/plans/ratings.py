"""Rating-matrix and word-count jobs over ``rating_lines``.

SQL constants (DuckDB dialect, tables registered under their own names) state what the exact
jobs return; tests compare each job with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ratings as R
from kestrel.operators import tokens as TK
from kestrel.session import fresh_dir
from kestrel.sources import sinks
from kestrel.sources.tables import read_table
from kestrel.sources.text import parse_rating_lines as parse_lines
from kestrel.sources.text import scan_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines").select("line_id", "line")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(_lines(spark, data_dir))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as ``(line_id, title, ratings)``, each rating field validated."""
    return _parsed(spark, data_dir)


def materialize_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the parsed matrix as a typed table (replacing earlier output) and return it."""
    return sinks.materialize(_parsed(spark, data_dir), _out(spark, out_dir, "materialize_ratings"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma token of every line: ``(line_id, pos, token)``."""
    return TK.tokenize(_lines(spark, data_dir))


def token_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word count over all lines, written as ``token,n`` text lines; returns ``(token, n)``."""
    out = _out(spark, out_dir, "token_count_report")
    counts = sinks.materialize(TK.token_counts(TK.tokenize(_lines(spark, data_dir))), f"{out}/table")
    sinks.sink_delimited(counts, f"{out}/text")
    return counts


def top_raters_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per line, the users giving its highest rating; written as ``title,u1,u2,...`` lines."""
    out = _out(spark, out_dir, "top_raters_report")
    report = sinks.materialize(R.top_raters(_parsed(spark, data_dir)), f"{out}/table")
    sinks.sink_delimited(report, f"{out}/text")
    return report


def total_ratings_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The number of non-blank cells, written as one line in a single file."""
    out = _out(spark, out_dir, "total_ratings_report")
    report = sinks.materialize(R.total_ratings(_parsed(spark, data_dir)), f"{out}/table")
    sinks.sink_single_sorted(report, f"{out}/text", ["n"])
    return report


def ratings_per_user_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings per user 1..W (zeros included), written as text in user order."""
    out = _out(spark, out_dir, "ratings_per_user_report")
    report = sinks.materialize(R.ratings_per_user(_parsed(spark, data_dir)), f"{out}/table")
    sinks.sink_sorted(report, f"{out}/text", ["user_id"])
    return report


def unpivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form with every cell: ``(line_id, title, user_id, rating)``, blanks as NULL."""
    return R.unpivot_ratings(_parsed(spark, data_dir), keep_missing=True)


def rated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form with only the rated cells: ``(line_id, title, user_id, rating)``."""
    return R.unpivot_ratings(_parsed(spark, data_dir), keep_missing=False)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on more than one line: ``(title, n_lines, n_variants)``."""
    return R.duplicate_titles(_lines(spark, data_dir))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines, parsed; fails when a title is on two different lines."""
    return parse_lines(R.distinct_movie_lines(_lines(spark, data_dir))).select("title", "ratings")


def movie_similarity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Agreeing users for every pair of movies, zero pairs included; written as
    ``title_a,title_b,similarity`` lines in gzip files.  Returns ``(title_a, title_b, similarity)``."""
    out = _out(spark, out_dir, "movie_similarity_report")
    pairs = sinks.materialize(R.movie_similarity(_movies(spark, data_dir), include_zero=True), f"{out}/table")
    sinks.sink_delimited(pairs, f"{out}/text", compression="gzip")
    return pairs


def movie_similarity_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie pairs with at least one agreeing user."""
    return R.movie_similarity(_movies(spark, data_dir), include_zero=False)


def most_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the other movies at its highest positive similarity, ties kept."""
    return R.most_similar(R.movie_similarity(_movies(spark, data_dir), include_zero=False, best_only=True))


def approx_movie_similarity(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Similarity estimated from a hash sample of users (``fraction`` of them), scaled up."""
    return R.sampled_similarity(_movies(spark, data_dir), fraction=fraction, seed=seed)


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blank cell of the matrix with a rating predicted by matrix factorization."""
    return R.rating_prediction(_parsed(spark, data_dir))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies of ``taste_lines`` for each user to watch next; copies of a line are one movie.

    A tenth of the ratings (:func:`~kestrel.operators.ratings.withhold`) counts as unknown, so that the choice can be judged by them."""
    lines = read_table(spark, data_dir, "taste_lines").groupBy("line").agg(F.min("line_id").alias("line_id"))
    return R.recommendations(R.withhold(parse_lines(lines)))


def reports_from_text(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """The four movie reports over the text files in ``text_dir``: ``(report, line)``.

    Each report is written as text in a folder of its own under ``out_dir``, replacing earlier
    output; the pairs of movies are many, so theirs is compressed.  A title on two different lines, or a rating that is no integer, fails the job.
    """
    lines = scan_lines(spark, text_dir).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    movies = parse_lines(R.distinct_movie_lines(lines)).select("title", "ratings")
    parsed = parse_lines(lines)
    raters = R.top_raters(parsed).select("title", F.array_join(F.col("user_ids").cast("array<string>"), ",").alias("users"))
    sinks.sink_delimited(raters, f"{out_dir}/top_raters")
    sinks.sink_single_sorted(R.total_ratings(parsed), f"{out_dir}/total_ratings", ["n"])
    sinks.sink_sorted(R.ratings_per_user(parsed), f"{out_dir}/ratings_per_user", ["user_id"])
    sinks.sink_delimited(R.movie_similarity(movies), f"{out_dir}/movie_similarity", compression="gzip")
    names = ("top_raters", "total_ratings", "ratings_per_user", "movie_similarity")
    written = [scan_lines(spark, f"{out_dir}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line")) for name in names]
    return reduce(DataFrame.unionByName, written)


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct comma tokens."""
    return TK.approx_distinct(TK.tokenize(_lines(spark, data_dir)))


def top_tokens_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 most frequent tokens above 0.1% of all tokens, found in bounded memory."""
    return TK.heavy_tokens(TK.tokenize(_lines(spark, data_dir)), k=100, min_share=0.001)


_PARSED_SQL = """
SELECT line_id,
       string_split(line, ',')[1] AS title,
       list_transform(string_split(line, ',')[2:], lambda x: CAST(nullif(x, '') AS INTEGER)) AS ratings
FROM rating_lines
"""

PARSE_RATING_LINES_SQL = _PARSED_SQL

_TOKENS_SQL = """
WITH t AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(line, ',+') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM rating_lines)
SELECT line_id, CAST(unnest(range(0, len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

TOKENIZE_LINES_SQL = _TOKENS_SQL

TOKEN_COUNT_SQL = f"""
SELECT token, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS_SQL}) GROUP BY token
"""

TOP_RATERS_SQL = f"""
SELECT title,
       CAST(list_filter(list_transform(range(1, len(ratings) + 1),
                                       lambda i: CASE WHEN ratings[i] = list_max(ratings) THEN i END),
                        lambda u: u IS NOT NULL) AS INTEGER[]) AS user_ids
FROM ({_PARSED_SQL})
"""

TOTAL_RATINGS_SQL = f"""
SELECT CAST(coalesce(sum(len(list_filter(ratings, lambda x: x IS NOT NULL))), 0) AS BIGINT) AS n
FROM ({_PARSED_SQL})
"""

_CELLS_SQL = f"""
SELECT line_id, title, CAST(unnest(range(1, len(ratings) + 1)) AS INTEGER) AS user_id,
       unnest(ratings) AS rating
FROM ({_PARSED_SQL})
"""

UNPIVOT_RATINGS_SQL = _CELLS_SQL

RATED_CELLS_SQL = f"SELECT * FROM ({_CELLS_SQL}) WHERE rating IS NOT NULL"

RATINGS_PER_USER_SQL = f"""
WITH p AS ({_PARSED_SQL}),
     w AS (SELECT max(len(ratings)) AS w FROM p),
     u AS (SELECT CAST(unnest(range(1, w + 1)) AS INTEGER) AS user_id FROM w WHERE w >= 1),
     c AS (SELECT user_id, rating FROM ({_CELLS_SQL}) WHERE rating IS NOT NULL)
SELECT u.user_id, CAST(count(c.rating) AS BIGINT) AS n
FROM u LEFT JOIN c ON c.user_id = u.user_id
GROUP BY u.user_id
"""

DUPLICATE_TITLES_SQL = """
SELECT split_part(line, ',', 1) AS title, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT line) AS BIGINT) AS n_variants
FROM rating_lines GROUP BY 1 HAVING count(*) >= 2
"""

_MOVIE_CELLS_SQL = """
WITH d AS (SELECT DISTINCT line FROM rating_lines),
     p AS (SELECT string_split(line, ',')[1] AS title,
                  list_transform(string_split(line, ',')[2:], lambda x: CAST(nullif(x, '') AS INTEGER)) AS ratings
           FROM d),
     c AS (SELECT title, unnest(range(1, len(ratings) + 1)) AS uid, unnest(ratings) AS r FROM p),
     s AS (SELECT a.title AS title_a, b.title AS title_b, count(*) AS n
           FROM c a JOIN c b ON a.uid = b.uid AND a.r = b.r AND a.title < b.title
           GROUP BY 1, 2)
"""

MOVIE_SIMILARITY_SQL = _MOVIE_CELLS_SQL + """
SELECT a.title AS title_a, b.title AS title_b, CAST(coalesce(s.n, 0) AS BIGINT) AS similarity
FROM p a JOIN p b ON a.title < b.title
LEFT JOIN s ON s.title_a = a.title AND s.title_b = b.title
"""

MOVIE_SIMILARITY_NONZERO_SQL = _MOVIE_CELLS_SQL + """
SELECT title_a, title_b, CAST(n AS BIGINT) AS similarity FROM s
"""

MOST_SIMILAR_SQL = _MOVIE_CELLS_SQL + """
, both_ways AS (SELECT title_a AS title, title_b AS similar_title, n FROM s
                UNION ALL SELECT title_b, title_a, n FROM s),
  best AS (SELECT title, max(n) AS n FROM both_ways GROUP BY title)
SELECT b.title, b.similar_title, CAST(b.n AS BIGINT) AS similarity
FROM both_ways b JOIN best USING (title, n)
"""
