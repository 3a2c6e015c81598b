from __future__ import annotations

import numpy as np

from tallymart.llm import toxicity


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity.toxicity(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic = [r["predicted"] for r in held if r["toxic"]]
    other = [r["predicted"] for r in held if not r["toxic"]]
    assert np.mean(toxic) > 0.85 and np.mean(other) < 0.02


def test_repeated_voters_share_their_weight():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    vote = lambda: np.where(truth, rng.random(4000) < 0.6, rng.random(4000) < 0.1)
    one, two = vote(), vote()
    votes = np.stack([one] * 8 + [two], axis=1).astype(np.float32)
    given = truth ^ (rng.random(4000) < 0.05)
    posterior = toxicity.label_model(votes, given)
    assert np.mean((posterior > 0.5) == truth) > 0.93


def test_odd_rows(spark):
    rows = [(None, None, 1, 2), (1, "you idiot", 1, 2), (1, "you idiot", 1, 2), (2, "", 0, None), (3, "w " * 9000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score int")
    weights, intercept = toxicity.fit(docs)
    assert np.isfinite([*weights.values(), intercept]).all()
    assert toxicity.fit(docs.limit(0)) == ({}, 0.0)
