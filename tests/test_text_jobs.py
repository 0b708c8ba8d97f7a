"""Jobs over headerless text, with results worked out by hand."""

from __future__ import annotations

from loom.plans import text_jobs
from loom.session import fresh_dir


def _write(spark, lines):
    path = fresh_dir(spark, "text")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_kmeans_of_text(spark):
    points = _write(spark, ["0,0", "0,2,extra", "5,1", "10,0", "10,2"])
    out = fresh_dir(spark, "out")
    got = text_jobs.kmeans_of_text(spark, points, _write(spark, ["0,1", "10,1", "50,50"]), out)
    assert sorted((r.cid, round(r.x, 2), r.y) for r in got.collect()) == [(0, 1.67, 1.0), (1, 10.0, 1.0)]
    assert _lines(spark, out) == ["\t1.67\t1.00", "\t10.00\t1.00"]


def test_mean_and_join_of_text(spark):
    out = fresh_dir(spark, "out")
    got = text_jobs.group_mean_of_text(spark, _write(spark, ["7,1.5", "7,2.5", "-8,-4"]), out)
    assert sorted(map(tuple, got.collect())) == [(-8, -4.0), (7, 2.0)]
    assert sorted(_lines(spark, out)) == ["-8\t-4.0", "7\t2.0"]
    out = fresh_dir(spark, "out")
    got = text_jobs.join_of_text(spark, _write(spark, ["Ada,1,a,b", " Bo,1,", "Cy,2,c"]),
                                 _write(spark, ["Ops,1", "Lab,1", "Law,3"]), out)
    assert got.count() == 4
    assert sorted(_lines(spark, out)) == ["1\t Bo Lab", "1\t Bo Ops", "1\tAda Lab", "1\tAda Ops"]
