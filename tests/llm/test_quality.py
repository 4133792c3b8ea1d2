import random

from canvass.llm import jobs, quality


def test_held_out_documents_are_told_apart(spark, data_root):
    found = jobs.quality_scores(spark, f"{data_root}/sf0.1")
    labels = jobs.read(spark, f"{data_root}/sf0.1", "labels")
    judged = found.where("held_out").join(labels, "doc_id").collect()
    assert found.count() == jobs.read(spark, f"{data_root}/sf0.1", "documents").count()
    good = [r["predicted"] for r in judged if r["quality"] == 1]
    bad = [r["predicted"] for r in judged if r["quality"] == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.2


def test_odd_rows_and_missing_labels(spark):
    rng = random.Random(2)
    prose = [" ".join(rng.choices(["river", "house", "walks", "green", "the"], k=60)) for _ in range(60)]
    noise = ["".join(rng.choices("#$%&*!?", k=300)) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(prose + noise)] + [(None, None, None), (500, "", ""), (501, "the " * 90_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = [(i, int(i < 60), 0) for i in range(120)] + [(None, 1, 0), (3, None, 0), (900, 1, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text int")
    model = quality.fit(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.score(model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[None] == scores[500]
    assert min(scores[i] for i in range(60)) > max(scores[i] for i in range(60, 120))
    none = quality.fit(docs, labels.where("false"))
    assert len({r["s"] for r in docs.select(quality.score(none).alias("s")).collect()}) == 1
