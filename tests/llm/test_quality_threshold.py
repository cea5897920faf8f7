"""The quality verdict learns from every labelled row."""

from pyspark.sql import functions as F

from feedlens.llm.quality import quality_rules
from feedlens.llm.sampling import hash_place


def test_one_bad_row_among_many_is_learned(spark):
    ids = spark.range(12_000).withColumnRenamed("id", "doc_id")
    odd = ids.orderBy(F.desc(hash_place("doc_id"))).first().doc_id
    is_odd = F.col("doc_id") == odd
    words = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(F.lit("word"), i.cast("string")))
    # Made up for the test: one text full of marks.
    plain, marked = F.array_join(words, " "), F.array_join(words, "#$!% ")
    docs = ids.withColumn("text", F.when(is_odd, marked).otherwise(plain))
    verdicts = quality_rules(docs, ids.select("doc_id", (~is_odd).cast("int").alias("quality")))
    assert [r.doc_id for r in verdicts.where("not kept").collect()] == [odd]
