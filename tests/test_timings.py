from benchlake.plans import timings


def test_revisions_are_compared_within_each_scale(spark):
    rows = [("a", 1, 1, 1, 10.0), ("a", 1, 1, 1, 20.0), ("b", 1, 1, 1, 30.0), ("b", 10, 1, 1, 90.0),
            ("a", 10, 2, 1, 0.0), ("b", 10, 2, 1, 5.0), ("c", 1, 1, 1, 1.0)]
    stmts = spark.createDataFrame(rows, "revision string, scale int, query int, statement int, elapsed_ms double")
    got = timings.compare_medians_by_scale(stmts, "a", "b")
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 1, 2, 1, 15.0, 30.0, 2.0), (10, 1, 1, 0, 1, None, 90.0, None), (10, 2, 1, 1, 1, 0.0, 5.0, None)]
    for scale in (1, 10):
        one = timings.compare_medians(stmts, "a", "b", scale)
        assert sorted(map(tuple, one.collect())) == sorted(
            map(tuple, got.where(f"scale = {scale}").select(*one.columns).collect()))


def test_all_scales_of_the_logs_are_compared(spark, sf0001):
    got = timings.compare_revision_timings_all_scales(spark, sf0001)
    assert got.count() == got.select("scale", "query", "statement").distinct().count() > 0
