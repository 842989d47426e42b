"""Texts without secrets are not shuffled."""

from dimloom.llm import secret_scan


def test_texts_without_secrets_stay_where_they_are(spark):
    made_up = "password = 'hT7kQ9zLw2Xv4Rb8'"  # made up for this test
    docs = spark.createDataFrame([(1, made_up), (2, "no secret here"), (3, None)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        redacted = secret_scan.redacted(docs)
        plan = redacted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Union" in plan and plan.count("SortMergeJoin") == 1
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert "hT7kQ9zLw2Xv4Rb8" not in texts[1] and texts[2] == "no secret here" and texts[3] is None
