"""Repeated passages, phrases and periodic runs against brute force, on texts made up for the tests."""

import hashlib
import random
import re

import duckdb
import pyarrow as pa
import pytest

from reelrank.llm import periodic_runs, phrases, repeated_passages
from reelrank.llm.words import Words, slices, text_hashes

WORD = r"[^\x20\x09-\x0D]+"


def prose(n, rng, words=40):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def frame(spark, bodies, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, 2) for i, t in zip(ids or range(len(bodies)), bodies)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, n_words int, start int")


def digest(words):
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def test_words_are_split_and_hashed_whole():
    texts = [None, "", " \t\n", "a  b\x0b\x0cc\r", "é x \x85 \x1c", "long" * 100 + " a"]
    words = Words(pa.array(texts))
    assert [words.words[a:b].to_pylist() for a, b in zip(words.start, words.start[1:])] == [re.findall(WORD, t or "") for t in texts]
    names = pa.array(["", "a", "b", "ab", "ba", "a" * 300, "a" * 301, "a" * 299 + "b"])
    assert len(set(text_hashes(names).tolist())) == len(names) and text_hashes(names[3:5]).tolist() == text_hashes(names).tolist()[3:5]
    assert (text_hashes(names)[1:] != text_hashes(names, 1)[1:]).all()
    batch = pa.record_batch({"text": pa.array(["abc", None, "x" * 50, "", "de"])})
    assert [p.num_rows for p in slices(batch, "text", 10)] == [2, 3] and list(slices(batch[:0], "text")) == []


def brute_passages(docs, window=20):
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = re.findall(WORD, text or "")
        gone = [False] * len(words)
        for a in range(len(words) - window + 1):
            key = tuple(words[a : a + window])
            if key in seen:
                gone[a : a + window] = [True] * window
            seen.add(key)
        out[i] = (len(words), sum(gone), digest(w for w, g in zip(words, gone) if not g))
    return out


def test_repeated_passages_match_a_list_of_all_windows(spark):
    rng = random.Random(4)
    shared = [prose(n, rng) for n in (19, 20, 21, 33, 70)]
    bodies = [None, "", " \n ", "one", "copy " * 60, prose(5000, rng), *[prose(45, random.Random(1))] * 40]
    for _ in range(150):
        parts = [rng.choice([prose(rng.randrange(30), rng), rng.choice(shared)]) for _ in range(rng.randrange(6))]
        bodies.append(rng.choice([" ", "\n\t "]).join(parts))
    ids = rng.sample(range(10_000), len(bodies))
    got = repeated_passages.remove_repeated_passages(frame(spark, bodies, ids)).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == brute_passages(zip(ids, bodies)) and len(got) == len(bodies)


def test_rows_that_repeat_an_id_or_have_none_keep_one_passage(spark):
    passage = prose(30, random.Random(2))
    got = repeated_passages.remove_repeated_passages(frame(spark, [passage] * 5, [3, 3, 4, None, None])).collect()
    assert sorted(r.n_removed for r in got) == [0, 30, 30, 30, 30] and min(r.n_removed for r in got if r.doc_id == 3) == 0
    with pytest.raises(ValueError):
        repeated_passages.remove_repeated_passages(frame(spark, []), window=12)


def test_phrases_match_sql(spark):
    rng = random.Random(6)
    words = ["New", "york", "city", "Ünï", "x-1", "the"]
    bodies = [None, "", ". , ;", "a b " * 3000]
    bodies += ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "!"]) for _ in range(60)) for _ in range(200)]
    rows = [(t, rng.choice(["en", "en", None, "und", "de"]), "x") for t in bodies]
    documents = pa.table({"text": [r[0] for r in rows], "lang": [r[1] for r in rows]})
    connection = duckdb.connect()
    connection.register("documents", documents)
    want = connection.sql(phrases.expected_sql()).fetchall()
    got = phrases.phrases(spark.createDataFrame(rows, "text string, lang string, phrase string")).collect()
    assert len(want) > 50 and sorted(map(tuple, got)) == sorted(want)


def test_first_phrases_only(spark):
    docs = spark.createDataFrame([("aa bb. cc dd ee. " * 40, "en")], "text string, lang string")
    rows = phrases.phrases(docs, top=1).collect()
    assert [tuple(r) for r in rows] == [("en", 1, "aa bb", 40, 40, 40, 200, 1_000_000)]


def brute_runs(words):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            smaller = any(all(words[k] == words[k + d] for k in range(i, j + q - d)) for d in range(1, q)) if j > i else True
            if j + q - i >= max(6, 4 * q) and not smaller:
                found.append((i, j + q - i, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_all_distances(spark):
    rng = random.Random(7)
    bodies = [None, "", "  ", "one", "a a a a a", "a a a a a a", "z " * 20_000]
    for _ in range(150):
        words, letters = [], "abcdefghij"[: rng.choice([1, 2, 3, 9])]
        for _ in range(rng.randrange(7)):
            root = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30]))]
            words += (root * 8)[: rng.randint(1, 8 * len(root))]
        bodies.append(" ".join(words))
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(frame(spark, bodies)).collect()}
    assert len(got) == len(bodies)
    for i, text in enumerate(bodies):
        words = re.findall(WORD, text or "")
        runs = [(0, 20_000, 1)] if i == 6 else brute_runs(words)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert got[i].n_runs == len(runs)
        assert tuple(got[i])[2:6] == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert got[i].runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        assert got[i].collapsed_sha256 == digest(w for k, w in enumerate(words) if k not in gone)


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert repeated_passages.remove_repeated_passages(docs).count() == 0 and periodic_runs.periodic_runs(docs).count() == 0
    assert phrases.phrases(docs.withColumnRenamed("block", "lang")).count() == 0
