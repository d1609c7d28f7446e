"""URL verdicts, vector search, the recurrent network and the language-model scores on small made-up rows."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language_model import score_texts
from tessera.llm.nearest_vectors import hilbert_keys, nearest_vectors
from tessera.llm.recurrent import HIDDEN, gradient, initial_weights
from tessera.llm.url_filter import judge_urls, matching_rule, with_url_parts


def test_longest_url_rule_wins(spark):
    rows = [
        "http://a.Example.com/en/1", "https://www.example.com/en/1?x=1", "http://example.com/de/#a", "http://x.net/es/1",
        "http://x.net/e", "no scheme", None, "http://com", "http://notexample.com/en/",
    ]
    urls = with_url_parts(spark.createDataFrame([(i, url) for i, url in enumerate(rows)], "id int, url string"))
    rule, verdict = matching_rule()
    found = [tuple(row) for row in urls.select("host", "path", rule, verdict).collect()]
    assert found == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "/de/", "com/", "allow"), ("x.net", "/es/1", "net/es/", "block"), ("x.net", "/e", None, None),
        ("", "", None, None), ("", "", None, None), ("com", "", None, None), ("notexample.com", "/en/", "com/", "allow"),
    ]


def test_url_trees_learn_from_labels(spark):
    plain = spark.range(400).select(F.concat(F.lit("http://site"), "id", F.lit(".org/page")).alias("url"), F.lit(0).alias("blocked"))
    spam = spark.range(400).select(F.concat(F.lit("http://buy-now-"), "id", F.lit(".org/a/b?x=1&y=2")).alias("url"), F.lit(1).alias("blocked"))
    urls = with_url_parts(plain.unionByName(spam).withColumn("held", F.xxhash64("url") % 2 == 0))
    judged = judge_urls(urls.where("held"), urls.where("NOT held"))
    right = judged.where((F.col("block_score") > 0.5) == (F.col("blocked") == 1)).count()
    assert right / judged.count() > 0.95
    assert judge_urls(urls, urls.where("false")).agg(F.max("block_score")).first()[0] == 0
    # Columns named like features, repeated rows and an empty table.
    odd = urls.where("held").limit(20).withColumns({"length": F.lit("mine"), "entropy": F.lit(7), "block_score": F.lit("old")})
    again = judge_urls(odd.unionByName(odd), urls.where("NOT held"))
    assert again.select("length", "entropy").distinct().collect() == [("mine", 7)] and again.count() == 40
    assert judge_urls(odd.where("false"), urls.where("NOT held")).count() == 0


def test_hilbert_neighbours_are_adjacent():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 16)).astype(np.float32)
    vectors[7] = vectors[11]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    found = nearest_vectors(table, "id", "v", F.col("id") % 20 == 0, neighbours=5).orderBy("query", "rank").toPandas()
    scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    scores[np.arange(len(scores)), np.arange(0, 1500, 20)] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert found["key"].to_numpy().reshape(-1, 5).tolist() == best.tolist()
    few = nearest_vectors(table.where("id < 3"), "id", "v", F.col("id") == 0)
    assert sorted(few.toPandas()["key"]) == [1, 2]
    assert nearest_vectors(table.where("false"), "id", "v", F.lit(True)).count() == 0


def test_network_gradient_matches_differences():
    random = np.random.default_rng(0)
    weights = initial_weights(6).astype(np.float64)
    inputs, targets, state = random.integers(0, 6, (4, 3)), random.integers(0, 6, (4, 3)), random.normal(size=(3, HIDDEN))
    slopes = gradient(weights, 6, inputs, targets, state)[0]
    for at in random.integers(0, len(weights), 20):
        step = np.zeros_like(weights)
        step[at] = 1e-5
        up, down = (gradient(weights + sign * step, 6, inputs, targets, state)[2] for sign in (1, -1))
        assert abs((up - down) / 2e-5 - slopes[at]) < 1e-5


def test_scores_follow_counts_and_beat_them_on_held_out_texts(spark):
    # Two made-up languages: the network should notice which one a text is in.
    random = np.random.default_rng(2)
    kinds = [[stem + end for stem in "ka lo mi nu re sa to vu".split() for end in ends.split()] for ends in ("tion ing", "keit ung")]
    rows = [(i, " ".join(random.choice(kinds[i % 2], 60))) for i in range(300)] + [(300, None), (301, ""), (302, "Unseen words")]
    documents = spark.createDataFrame(rows, "id long, text string")
    found = {row["key"]: row for row in score_texts(documents, "id", "text", F.col("id") % 5 != 0).collect()}
    counts = Counter(token for i, text in rows if i % 5 for token in [*(text or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").lower().split(), None]
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert abs(row["base_score"] - base) < 1e-6
    held = [found[i] for i in range(0, 300, 5)]
    assert sum(row["score"] for row in held) > sum(row["base_score"] for row in held) + 5 * len(held)
