from kestrel.testing import frames_match


def assert_same(spark_df, con, sql, key=None, rel=1e-6, abs_tol=1e-9):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = frames_match(got, want, key=key, rel=rel, abs_tol=abs_tol)
    assert not problems, "\n".join(problems)
