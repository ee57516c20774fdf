"""Rating-matrix and word-count jobs: small hand-worked matrices and the job's SQL."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from kestrel.operators import tokens as TK
from kestrel.plans import ratings as P
from kestrel.sources.sinks import sink_sorted
from kestrel.sources.text import parse_rating_lines
from tests.conftest import folder_path
from tests.oracle import check_against_sql

SAMPLE = ["Apocalypto,3,5,4,,5,4", "Apollo 13,,,4,5,,5", "The Lord of The Rings,5,4,4,,3,2"]
EDGES = ["A,5,5,,", "B,5,5,1,", "C,,,,", "D,2"]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


def test_empty_and_title_only_lines(spark):
    wide = parse_rating_lines(lines_df(spark, ["", "solo", ",", ",,3"]))
    rows = {r.line_id: (r.title, r.ratings) for r in wide.collect()}
    assert rows == {0: ("", []), 1: ("solo", []), 2: ("", [None]), 3: ("", [None, 3])}


@pytest.mark.parametrize("bad", ["x,1,a", "x, 3", "x,3.5", "x,99999999999"])
def test_bad_rating_fails_job(spark, bad):
    with pytest.raises(Exception, match="line_id"):
        parse_rating_lines(lines_df(spark, ["ok,1", bad])).select("line_id").collect()


def test_tokens(spark):
    lines = lines_df(spark, ["a,,b,,", "", ",,,", "Kino,kino", "x"])
    toks = [(r.line_id, r.pos, r.token) for r in TK.tokenize(lines).orderBy("line_id", "pos").collect()]
    assert toks == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (1, 0, ""), (3, 0, "Kino"), (3, 1, "kino"), (4, 0, "x")]


def test_sample_token_counts(spark):
    counts = {r.token: r.n for r in TK.token_counts(TK.tokenize(lines_df(spark, SAMPLE))).collect()}
    assert counts[""] == 5 and counts["4"] == 5 and counts["5"] == 5 and counts["3"] == 2 and counts["2"] == 1
    assert counts["Apollo 13"] == 1


def test_heavy_tokens_against_exact(spark):
    # Skewed made-up tokens: "h0" very frequent, a long tail of singletons.
    lines = [",".join(["h0"] * 30 + ["h1"] * 5 + [f"t{i}"]) for i in range(400)]
    df = TK.tokenize(lines_df(spark, lines).repartition(4))
    got = {r.token: r.estimate for r in TK.heavy_tokens(df, k=100, min_share=0.001, counters=50).collect()}
    assert got["h0"] == 12000 and got["h1"] == 2000
    assert all(not t.startswith("t") for t in got)


CASES = [
    (P.parse_rating_lines, P.PARSE_RATING_LINES_SQL),
    (P.tokenize_lines, P.TOKENIZE_LINES_SQL),
    (P.token_count_report, P.TOKEN_COUNT_SQL),
    (P.top_raters_report, P.TOP_RATERS_SQL),
    (P.total_ratings_report, P.TOTAL_RATINGS_SQL),
    (P.ratings_per_user_report, P.RATINGS_PER_USER_SQL),
    (P.unpivot_ratings, P.UNPIVOT_RATINGS_SQL),
    (P.rated_cells, P.RATED_CELLS_SQL),
    (P.duplicate_titles, P.DUPLICATE_TITLES_SQL),
    (P.movie_similarity_report, P.MOVIE_SIMILARITY_SQL),
    (P.movie_similarity_nonzero, P.MOVIE_SIMILARITY_NONZERO_SQL),
    (P.most_similar_movies, P.MOST_SIMILAR_SQL),
    (P.materialize_ratings, P.PARSE_RATING_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    d = folder_path(data_root, folder)
    check_against_sql(job(spark, d), d, sql)


def test_reports_write_text(spark, sf_small, tmp_dir):
    P.top_raters_report(spark, sf_small, out_dir=tmp_dir)
    text = spark.read.text(f"{tmp_dir}/text")
    assert text.count() == spark.read.parquet(f"{sf_small}/rating_lines.parquet").count()
    P.ratings_per_user_report(spark, sf_small, out_dir=f"{tmp_dir}/u")
    import glob

    parts = [p for p in glob.glob(f"{tmp_dir}/u/text/part-*") if not p.endswith(".crc")]
    assert len(parts) == 1
    ids = [int(line.split(",")[0]) for line in open(parts[0]).read().splitlines()]
    assert ids == sorted(ids)


def test_approx_distinct_within_two_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = P.approx_distinct_tokens(spark, d).first().estimate
    exact = P.token_count_report(spark, d).count()
    assert abs(est - exact) <= 0.02 * exact


def test_materialized_round_trip(spark, sf_small, tmp_dir):
    back = P.materialize_ratings(spark, sf_small, out_dir=tmp_dir)
    again = spark.read.parquet(tmp_dir)
    assert sorted(back.collect()) == sorted(again.collect()) == sorted(P.parse_rating_lines(spark, sf_small).collect())
    assert dict(again.dtypes)["ratings"] == "array<int>"


def test_prediction_covers_blank_cells(spark, sf_small):
    out = P.rating_prediction(spark, sf_small)
    blanks = P.unpivot_ratings(spark, sf_small).where("rating IS NULL").count()
    assert out.count() == blanks
    assert out.where("prediction IS NULL OR prediction < 1 OR prediction > 5").count() == 0


def test_top_tokens_meet_bounds_on_table(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r.token: r.n for r in P.token_count_report(spark, d).collect()}
    total = sum(exact.values())
    got = {r.token: r.estimate for r in P.top_tokens_approx(spark, d).collect()}
    assert len(got) <= 100
    assert all(t in got for t, n in exact.items() if n > total / 100)
    assert all(abs(est - exact[t]) <= 0.01 * exact[t] and exact[t] >= total / 1000 for t, est in got.items())


def test_reports_from_text_files(spark, tmp_dir):
    spark.createDataFrame([(s,) for s in [*SAMPLE, "Nobody saw this,,"]], "line string").repartition(3).write.text(f"{tmp_dir}/in")
    for _ in range(2):
        rows = [tuple(r) for r in P.reports_from_text(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect()]
    assert ("top_raters", "Apocalypto,2,5") in rows and ("top_raters", "Nobody saw this,") in rows
    assert ("total_ratings", "13") in rows and ("ratings_per_user", "3,3") in rows
    assert ("movie_similarity", "Apocalypto,Apollo 13,1") in rows and ("movie_similarity", "Apollo 13,Nobody saw this,0") in rows
    assert len(rows) == 4 + 1 + 6 + 6


def test_sorted_report_has_ordered_parts(spark, tmp_dir):
    """Large reports come as several files, whose lines in file order are in key order."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sink_sorted(spark.range(5000).select((F.col("id") * 37 % 5000).alias("user_id"), "id"), tmp_dir, ["user_id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(Path(tmp_dir).glob("part-*"))
    users = [int(line.split(",")[0]) for f in files for line in f.read_text().splitlines()]
    assert len(files) > 1 and users == list(range(5000))


def test_frequent_tokens_over_many_partitions(spark):
    """Tokens spread thinly over every partition are found, and rare ones are no candidates."""
    rows = spark.range(20_000, numPartitions=40).select(
        F.when(F.col("id") % 20 == 0, "often").when(F.col("id") % 50 == 1, "sometimes").otherwise(F.col("id").cast("string")).alias("token")
    )
    got = {r.token: r.estimate for r in TK.heavy_tokens(rows, min_share=0.01).collect()}
    assert got == {"often": 1000.0, "sometimes": 400.0}


def test_frequent_tokens_are_not_shuffled(spark):
    """All copies of a frequent token would meet in one task; the few candidates go to the tokens instead."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = TK.heavy_tokens(spark.range(1000).select(F.when(F.col("id") % 2 == 0, "often").otherwise("also").alias("token")))
        assert [tuple(r) for r in found.collect()] == [("also", 500.0), ("often", 500.0)]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _made_up_movies(spark, n, users=40):
    rng = random.Random(3)
    lines = [",".join([f"Made-up movie number {i}", *(rng.choice(["", "", "1", "4"]) for _ in range(users))]) for i in range(n)]
    return lines_df(spark, lines)


def _bytes_per_line(spark, folder):
    return sum(f.stat().st_size for f in Path(folder).glob("part-*")) / spark.read.text(folder).count()


def test_pair_report_is_compressed(spark, tmp_dir):
    _made_up_movies(spark, 300).write.parquet(f"{tmp_dir}/in/rating_lines.parquet")
    P.movie_similarity_report(spark, f"{tmp_dir}/in", out_dir=f"{tmp_dir}/out")
    assert _bytes_per_line(spark, f"{tmp_dir}/out/text") < 10


def test_pair_report_from_text_is_compressed(spark, tmp_dir):
    _made_up_movies(spark, 300).select("line").write.text(f"{tmp_dir}/in")
    P.reports_from_text(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert _bytes_per_line(spark, f"{tmp_dir}/out/movie_similarity") < 10
