"""Language identification of tables that hold no labels or no rows, read from Parquet files."""

from pyspark.sql import functions as F

from bourse.llm import language


def test_tables_without_labels_or_rows(spark, tmp_folder):
    docs = spark.createDataFrame([(1, "Some words."), (2, "½ ²"), (3, None)], "doc_id long, text string")
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    for name, rows in (("unlabelled", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_folder}/{name}")
        found = language.language_by_fold(spark.read.parquet(f"{tmp_folder}/{name}")).collect()
        assert sorted((r.doc_id, r.lang_pred, r.rejected) for r in found) == (
            [] if name == "empty" else [(1, "und", False), (2, "und", True), (3, "und", True)])


def test_digits_and_marks_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "Plain words of a text.", "en") for i in range(40)] + [(99, "½ ²", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.language_by_fold(docs).collect()}
    assert found[99] == "und" and found[0] == "en"
