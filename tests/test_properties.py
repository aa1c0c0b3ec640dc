"""Results do not depend on row order or partitioning; counts add up."""

from pyspark.sql import functions as F

from churnlens.operators import cleaning, features, profiling, segments
from churnlens.plans.log_jobs import HISTOGRAM_BINS
from churnlens.sources.tables import read_listen_log


def test_feature_matrix_independent_of_partitioning(spark, tables_root):
    raw = read_listen_log(spark, f"{tables_root}/sf0.001")
    a = features.user_feature_matrix(cleaning.clean_log(raw))
    b = features.user_feature_matrix(cleaning.clean_log(raw.repartition(7).orderBy(F.rand(3))))
    rows_a = sorted(tuple(r) for r in a.collect())
    rows_b = sorted(tuple(r) for r in b.collect())
    assert len(rows_a) == len(rows_b)
    for x, y in zip(rows_a, rows_b):
        assert all((u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))
                   for u, v in zip(x, y))


def test_histogram_counts_sum_to_non_null_rows(spark, tables_root):
    clean = cleaning.clean_log(read_listen_log(spark, f"{tables_root}/sf0.01"))
    hist = profiling.histogram(clean, HISTOGRAM_BINS).groupBy("column_name").agg(F.sum("count").alias("n"))
    got = {r.column_name: r.n for r in hist.collect()}
    expected = clean.agg(*[F.count(c).alias(c) for c in HISTOGRAM_BINS]).first().asDict()
    assert got == expected


def test_segment_counts_sum_to_matrix_users(spark, tables_root):
    clean = cleaning.clean_log(read_listen_log(spark, f"{tables_root}/sf0.01"))
    matrix = features.user_feature_matrix(clean)
    report = segments.segment_report(matrix)
    totals = {r.segment: r.n for r in report.groupBy("segment")
              .agg(F.sum(F.col("churned") + F.col("stayed")).alias("n")).collect()}
    n = matrix.count()
    assert set(totals.values()) == {n} and len(totals) == 9


def test_cleaning_keeps_repeated_rows(spark, tables_root):
    raw = read_listen_log(spark, f"{tables_root}/sf0.01")
    doubled = raw.unionByName(raw)
    assert cleaning.clean_log(doubled).count() == 2 * cleaning.clean_log(raw).count()


def test_jobs_read_a_written_clean_table(spark, tables_root, scratch):
    from churnlens.plans import log_jobs
    clean = cleaning.clean_log(read_listen_log(spark, f"{tables_root}/sf0.001"))
    clean.write.parquet(f"{scratch}/written")
    written = log_jobs.clean_listen_log_frame(spark, scratch, clean_table=f"{scratch}/written")
    assert written.exceptAll(clean).count() == 0 == clean.exceptAll(written).count()
