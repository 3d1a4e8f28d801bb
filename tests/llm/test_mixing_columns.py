"""Mixing leaves the columns of its input as they are."""

from folioflow.llm import mixing


def test_a_column_named_key_keeps_its_values(spark):
    words = {"clean": "calm river stone light", "poor": "buy click now cheap"}  # texts made up for the test
    rows = [(i, f"{words[d]} {i} " * 5, f"k{i}") for i, d in enumerate(["clean", "poor"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    labels = spark.createDataFrame([(i, d) for i, d in enumerate(["clean", "poor"] * 40)], "doc_id long, domain string")
    found = mixing.mix_to_targets(docs, labels, {"clean": 0.5, "poor": 0.5}).collect()
    assert sorted((r.doc_id, r.text, r.key) for r in found) == rows
