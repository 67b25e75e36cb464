"""Phrases, shards and whitening against brute force on small rows; all texts here are made up for the tests."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import phrases, shards, whitening

TEXT = "doc_id long, text string, lang string, shard string, slot int, n long"


@pytest.fixture(scope="module")
def documents(spark):
    random = np.random.default_rng(2)
    words = np.array(["New", "york", "city", "a", "b,", "c\t", "d.", "é", "x\n", "YORK"])
    texts = [" ".join(words[random.integers(0, 10, random.integers(1, 60))]) for _ in range(150)]
    texts += [texts[0]] * 40 + [None, "", " . ", "one", "new york " * 5000]
    rows = [(i, t, None if i % 9 == 0 else "en" if i % 3 else "de", "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TEXT).repartition(5)


def best_phrases(rows, longest, least, percent, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^ \t]+", piece)
            words[lang] += len(own)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(own[i: i + k]) for i in range(len(own) - k + 1))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in found.items() for i, j in combinations(range(len(p) + 1), 2)
                   if 1 < j - i < len(p) and 100 * a >= percent * count[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("longest, top", [(2, 2000), (3, 7), (4, 2000)])
def test_phrases_match_brute_force(documents, longest, top):
    rows = [(r.text, r.lang) for r in documents.collect()]
    got = phrases.mine_phrases(documents, longest, 10, 50, top)
    assert sorted(tuple(r) for r in got.collect()) == sorted(best_phrases(rows, longest, 10, 50, top))


def test_phrase_buckets_split_in_passes(documents):
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    whole, split = (sorted(map(tuple, phrases.frequent_phrases(texts, 3, 5, size).collect())) for size in (1 << 24, 2))
    assert whole and whole == split


def test_association_is_exact_beyond_64_bits(spark):
    rows = [(10**12 + 7, 10**13 + 1, 3 * 10**12), (5, 5, 5)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(phrases.association(F.col("a"), F.col("l"), F.col("r")))
    assert [r[0] for r in got.collect()] == [10**6 * a * a // (left * right) for a, left, right in rows]


def least_largest(sizes, count):
    """The smallest largest run, by trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        runs, room = 1, capacity
        for size in sizes:
            runs, room = (runs, room - size) if size <= room else (runs + 1, capacity - size)
        if runs <= count:
            return capacity


@pytest.mark.parametrize("count", [1, 3, 8])
def test_shards_are_as_even_as_the_order_allows(spark, count):
    texts = ["x" * (i * 37 % 50) for i in range(60)] + ["copied"] * 30 + [None, ""]
    frame = spark.createDataFrame([(i, t, "c", "s", 0, 0) for i, t in enumerate(texts)], TEXT.replace("lang", "place"))
    rows = shards.slots(shards.write_shards(frame, count)).select("shard", "slot", "document.*").toDF(
        "shard", "slot", "doc_id", "text", "place", "own_shard", "own_slot", "n").toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts))) and set(rows["own_shard"]) == {"s"}
    rows["text"] = rows["text"].fillna("")
    rows["size"] = rows["text"].str.len() + 1
    rows = rows.sort_values(["shard", "slot"])
    assert all(list(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])
    assert rows.groupby("text")["shard"].nunique().max() == 1
    groups = rows.groupby("text", sort=False)["size"].sum().tolist()
    assert rows.groupby("shard")["size"].sum().max() == least_largest(groups, count)


def test_no_documents_make_no_shards(spark):
    assert shards.slots(shards.write_shards(spark.createDataFrame([], TEXT))).count() == 0


def test_whitening_matches_a_full_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(200, 12)) * np.linspace(3, 0.5, 12) + 1000
    vectors[:, 11] = vectors[:, 0]  # one axis without variance of its own
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (200, vectors[0].tolist()), (201, None), (202, []), (203, [None] * 12), (204, [float("inf")] * 12), (205, [1.0, 2.0])]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(7), 16).toPandas()
    x = np.floor(vectors * 64).astype(np.int64)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 200)
    values, axes = values[::-1][:11], axes[:, ::-1][:, :11]
    own = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert own.shape == (201, 11) and (own[200] == own[0]).all()
    assert np.abs(own[:200]) == pytest.approx(np.abs(centred @ axes / np.sqrt(values)), abs=1e-8)
    assert got["explained"][:11].to_numpy() == pytest.approx(values / np.trace(centred.T @ centred / 200))
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {200}
    assert [int(d) for d in got.drop_duplicates("vec_id").sort_values("vec_id")["deviation"]][:200] == (
        (200 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_deviations_are_all_found(spark):
    corners = [[float(s * (i == j)) for j in range(6)] for i in range(6) for s in (-5, 5)]
    rows = spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<double>")
    got = whitening.whiten_vectors(rows, 4)
    assert got.filter("identity_error < 1e-9").count() == 4 * len(corners)
    assert whitening.whiten_vectors(rows.limit(0)).count() == 0
