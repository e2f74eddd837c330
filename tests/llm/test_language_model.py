"""The Pitman-Yor language model on small made-up texts, against what theory and plain counting give."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from revlake.llm import language_model
from revlake.llm.language_model import score_documents

PHRASE = "amber basalt cobalt dolomite".split()


def made_up_texts() -> list[str]:
    r = random.Random(3)
    return [" ".join(x for _ in range(30) for x in r.choice([PHRASE, ["elm"], ["fir"], ["elm", "Elm"]])) for _ in range(40)]


def scored(spark, texts, probes):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, *probes])], "doc_id long, text string")
    rows = sorted(score_documents(docs, F.col("doc_id") < len(texts)).collect(), key=lambda x: x.doc_id)
    return rows[: len(texts)], rows[len(texts):]


def test_every_word_is_followed_by_one_distribution(spark):
    words = [*PHRASE, "elm", "fir", "unseen"]
    probes = ["", *words, *(f"{u} {w}" for u in words for w in words)]
    _, found = scored(spark, made_up_texts(), probes)
    chance = {p: 10 ** x.score for p, x in zip(probes, found)}
    # The scores give the matrix of chances from word to word up to a change of
    # scale, which keeps its eigenvalues; the largest is 1 if all rows add up to 1.
    matrix = np.ones((len(words) + 1, len(words) + 1))
    matrix[0, 0] = chance[""]
    for i, u in enumerate(words, 1):
        matrix[i, 0] = chance[u]
        matrix[i, 1:] = [chance[f"{u} {w}"] / chance[w] for w in words]
    assert math.isclose(max(abs(np.linalg.eigvals(matrix))), 1, rel_tol=1e-6)


def test_the_word_before_counts_however_rare_it_is(spark):
    r = random.Random(5)
    filler = lambda: [f"w{r.randrange(50)}" for _ in range(100)]
    texts = [" ".join([*filler(), *(PHRASE if k % 10 == 0 else []), *filler()]) for k in range(60)]
    _, (phrase, turned) = scored(spark, texts, [" ".join(PHRASE), " ".join(PHRASE[::-1])])
    assert phrase.base_score == turned.base_score
    assert phrase.score > turned.score + 3


def test_counts_and_base_score(spark):
    texts, probes = made_up_texts(), ["elm ELM new", None, "new\x0bfir\x1cfir"]
    split = lambda t: [*(t or "").lower().replace("\x1c", "_").split(), ""]
    counts = Counter(w for t in texts for w in split(t))
    total = sum(counts.values())
    for rows, asked in zip(scored(spark, texts, probes), (texts, probes)):
        for x, text in zip(rows, asked):
            words = split(text)
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
            assert (x.n_tokens, x.n_known, x.train_tokens) == (len(words), sum(w in counts for w in words), total)
            assert math.isclose(x.base_score, base, rel_tol=1e-9)


def test_word_pairs_travel_in_packs(spark, monkeypatch):
    r = random.Random(7)
    texts = [" ".join(f"w{r.randrange(40)}" for _ in range(500)) for _ in range(40)]
    rows, stored = [], language_model.stored

    def counted(df, label):
        kept = stored(df, label)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(language_model, "stored", counted)
    scored(spark, texts, [])
    pairs = {pair for t in texts for pair in zip(t.split(), t.split()[1:])}
    assert sum(rows) < len(pairs)


def test_scores_do_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    texts, probes = made_up_texts(), ["elm fir", "amber basalt new", ""]
    whole = scored(spark, texts, probes)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 200)
    for one, other in zip(sum(whole, []), sum(scored(spark, texts, probes), [])):
        assert one.doc_id == other.doc_id and math.isclose(one.score, other.score, rel_tol=1e-9)
