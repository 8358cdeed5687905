from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.session import prepare


def test_text_after_the_object_is_no_message(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1}]', '{"a":1}] junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "null", "", "[1]", "{x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    accepted = J.with_object(rows, "t", "o").where("o is not null").orderBy("i")
    assert [r.i for r in accepted.select("i").collect()] == [0, 1]


def test_type_suffixes_are_not_part_of_a_number(spark):
    rows = spark.createDataFrame([(t,) for t in ['{"a":"80"}', '{"a":"80d"}', '{"a":"80f"}', '{"a":" 1e3 "}']], "t string")
    got = J.with_object(rows, "t", "o").select(J.as_lax_double(J.member(F.col("o"), "a")).alias("x"))
    assert [r.x for r in got.collect()] == [80.0, None, None, 1000.0]


def test_the_last_value_of_a_repeated_key_counts(spark):
    rows = prepare(spark).createDataFrame([('{"a":1,"b":2,"a":3}',), ('{"a":3,"b":{"c":1,"c":2}}',)], "t string")
    got = J.with_object(rows, "t", "o").select(F.size("o").alias("n"), J.as_long(J.member(F.col("o"), "a")).alias("a"))
    assert [tuple(r) for r in got.collect()] == [(2, 3), (2, 3)]
