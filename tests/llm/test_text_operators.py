"""Text operators against brute force, on small rows made up for the tests: secrets, insults and
damaged texts among them are invented."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from reelrank.llm import exact_dedup, language_id, near_dedup, packing, quality, secret_scan, segmentation, token_counts, toxicity
from reelrank.llm.byte_pairs import Encoder, vocabulary

RNG = random.Random(3)
WORDS = [a + b for a in ("ba", "ko", "ri", "mu", "ne", "to") for b in ("lan", "der", "sim", "pot", "vek")]


def prose(n, rng=RNG):
    return " ".join(rng.choice(WORDS) for _ in range(n))


# The odd rows: null, empty, blank, one word, very long, repeated, without letters.
ODD = [None, "", " \n\t ", "one", prose(30_000), "same text", "same text", "12 34 !!"]


def frame(spark, bodies, first=0):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, True) for i, t in enumerate(bodies, first)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, score int, kept boolean")


def test_exact_duplicates_match_a_dictionary(spark):
    bodies = [*ODD, "a  b", "a\tb", "a b", *["copy"] * 300, *(prose(3) for _ in range(50))]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, bodies), fan_in=2, runs=8).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(bodies):
        groups[re.sub("[ \t-\r]+", " ", t or "")].append(i)
    assert len(got) == len(bodies)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (ids[0], len(ids), i == ids[0])
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(frame(spark, bodies))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in groups.values())
    assert kept.columns == ["doc_id", "text", "keep_id", "score", "kept"]


def test_rows_that_share_an_id_are_dropped_by_their_text(spark):
    docs = spark.createDataFrame([(1, "same"), (2, "same"), (2, "another text"), (3, None), (4, "")], "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(docs).collect()
    assert sorted(tuple(r) for r in kept if r.text) == [(1, "same"), (2, "another text")] and len(kept) == 3


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    bodies = [*ODD, "!!! ???", "!!!???", "# #"]
    for _ in range(12):
        base = prose(60, rng).split()
        for changes in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(60)] = "changed"
            bodies.append(" ".join(copy))
    got = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(frame(spark, bodies)).collect()}
    sets = []
    for t in bodies:
        w = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else {"".join((t or "").split())})
    root = list(range(len(bodies)))
    for i in range(len(bodies)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    assert got == dict(enumerate(root))


def test_dart_signatures_estimate_weighted_similarity():
    x = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    rows = near_dedup.dart_signatures([x[:400], x[100:], x[:1], x[:0]], 2048)
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.05 and not rows[3].any()
    rows = near_dedup.dart_signatures([x, x], 2048, [np.full(500, 2.5), np.full(500, 1.5)])
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.05


def test_packing_holds_every_token_once(spark):
    encoder = Encoder(vocabulary())
    bodies = [*ODD, *(prose(RNG.randint(1, 900)) for _ in range(60))]
    ids = [np.append(encoder.encode(t or ""), 1).astype("<u4") for t in bodies]
    pieces = packing.pack_documents(frame(spark, bodies)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for d, own in enumerate(ids):
        assert [s for s, _ in sorted(by_doc[d])] == [0, *np.cumsum([n for _, n in sorted(by_doc[d])])[:-1]]
        assert sum(n for _, n in by_doc[d]) == len(own)
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 2048


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(2)
    a, b = rng.random((12, 30)), rng.random(12) * 9
    x = packing.nonnegative_least_squares(a, b)
    gain = a.T @ (b - a @ x)
    assert (x >= 0).all() and gain.max() < 1e-5 and abs(gain[x > 0]).max() < 1e-5


def test_token_ids_equal_the_other_library():
    import os

    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = Encoder(vocabulary())
    blanks = [f"a{gap}{end}" for gap in (" " * 2_000_000, "\n" * 60_000, " \t" * 60_000) for end in ("b c", "", "!")]
    for text in ["", "it's  Ünï 12\n\n x ", "日本 語　x", "a<|endoftext|>b", prose(200), *blanks]:
        assert encoder.encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_line_tokens_add_up(spark):
    rows = token_counts.part_tokens(frame(spark, [*ODD, "é one\n\n\ntwo 日本\nthree\n"])).collect()
    total = defaultdict(int)
    for r in rows:
        total[r.doc_id] += r.tokens
    assert all(total[r.doc_id] == r.doc_tokens for r in rows) and len(total) == len(ODD) + 1
    # Tokens end at bytes 4, 7 and 9; the second has two of its three bytes in the first part.
    assert token_counts.tokens_per_part(np.array([4, 7, 9]), np.array([6, 9])).tolist() == [2, 1]


def test_secrets_in_plain_and_encoded_text(spark):
    secret = "password=abcdefghijkl99"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(base64.b64encode(secret.encode())).decode()
    bodies = [*ODD, f"é {secret}.", f"see {packed} end", f"see {twice} end", "p%61ssword%3Dabcdefghijkl99", "token=short 0123456789abcdef0", "AKIA" + "A1" * 8]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(frame(spark, bodies)).collect()}
    n = len(ODD)
    assert all(got[i].spans == "" for i in range(n))
    assert got[n].spans == f"assign:2:{2 + len(secret) + 1}" and got[n].n_assign == 1
    assert got[n].base_sha256 == hashlib.sha256(got[n].spans.encode()).hexdigest()
    assert got[n + 1].spans == f"assign:4:{4 + len(packed)}" and got[n + 1].n_assign == 0
    assert got[n + 2].spans == f"assign:4:{4 + len(twice)}"
    assert got[n + 3].spans == f"assign:0:{len(bodies[n + 3])}"
    assert got[n + 4].spans == "hex:12:29" and got[n + 5].n_access == 1
    assert secret_scan.masked(f"a {secret} b {packed}") == "a <SECRET> b <SECRET>"


def test_secrets_in_wrapped_joined_and_odd_layers():
    # The secrets are made up for the test.
    secret = "password=abcdefghijkl99"
    long = f"{prose(12)} {secret} {prose(12)}"
    noise = random.Random(8).randbytes(300).hex(" ")
    for inner in (long.encode(), gzip.compress(f"{noise} {secret}".encode()), f"\ufeff{secret}\u00a0\u3000".encode()):
        flat = base64.b64encode(inner).decode()
        for width, gap in ((76, "\n"), (64, "\r\n"), (len(flat), "")):
            packed = gap.join(flat[i : i + width] for i in range(0, len(flat), width))
            assert secret_scan.masked(f"see {packed}\nNext line") == "see <SECRET>\nNext line"
        for path in ("/", "/a/", "/ab/", "/data/", "/x-y_"):
            assert secret not in flat and flat not in secret_scan.masked(f"https://example.com{path}{flat} end")


def test_secrets_between_bytes_that_are_no_text():
    # The secrets are made up for the test.
    secret = "password=abcdefghijkl99"
    deflate = zlib.compressobj(wbits=-15)
    layers = [
        b"\xff\xfe\xfd" + secret.encode(),
        b"plain words at first \xff\xff" + secret.encode() + b"\xff",
        secret.encode("utf-16"),
        secret.encode("utf-16-be"),
        deflate.compress(secret.encode()) + deflate.flush(),
        gzip.compress(b"\xff\xff " + secret.encode()),
        gzip.compress(secret.encode("utf-16")),
        gzip.compress(b"p%61ssword%3Dabcdefghijkl99"),
    ]
    for layer in layers:
        packed = base64.b64encode(layer).decode()
        (start, kind, end), = secret_scan.find_secrets(f"see {packed} end")[1]
        assert kind == 0 and 4 <= start < end == 4 + len(packed)
    noise = base64.b64encode(random.Random(4).randbytes(30_000)).decode()
    assert secret_scan.find_secrets(f"see {noise} end")[1] == []


def test_segmentations_are_distinct_and_decode(spark):
    rows = segmentation.segment_texts(frame(spark, [*ODD, "Hé  日本龘\t😀 z"]), samples=3, with_ids=True).collect()
    pieces = segmentation.Pieces(segmentation.model_bytes())
    bodies = [*ODD, "Hé  日本龘\t😀 z"]
    seen = defaultdict(set)
    for r in rows:
        assert pieces.decode(r.ids) == (bodies[r.doc_id] or "") and tuple(r.ids) not in seen[r.doc_id]
        assert r.log_inclusion <= 0 and r.log_prob <= 1e-9
        seen[r.doc_id].add(tuple(r.ids))
    assert set(seen) == set(range(len(bodies))) and len(seen[4]) == 3


def test_documents_come_back_from_their_ids(spark, scratch_dir):
    folder = f"{scratch_dir}/segmented"
    frame(spark, ODD).write.parquet(f"{folder}/documents.parquet")
    rows = segmentation.document_segmentations(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD))) and all(r.restored and len(r.ids) == r.pieces for r in rows)


def test_first_segmentations_follow_their_probabilities():
    lattice = segmentation.Lattice(segmentation.Pieces(segmentation.model_bytes()))
    drawn = segmentation.sample_segmentations(lattice, [" x"] * 4000, list(range(4000)), 1)
    share = defaultdict(int)
    for (edges, log_prob, _), in drawn:
        share[tuple(edges), log_prob] += 1 / 4000
    assert all(abs(n - np.exp(p)) < 0.03 for (_, p), n in share.items())


def test_index_finds_the_exact_nearest_examples():
    rng = np.random.default_rng(4)
    vectors = [(np.sort(rng.choice(40, rng.integers(1, 6), replace=False)), rng.integers(1, 4, 6)) for _ in range(700)]
    vectors = [(t, c[: len(t)]) for t, c in vectors]
    index = toxicity.ExampleIndex(list(range(700)), [0] * 700, vectors, np.linspace(1, 3, 40))
    dense = np.zeros((700, 40))
    for i, v in enumerate(vectors):
        t, w = index.weigh(*v)
        dense[i, t] = w
    for i in range(60):
        rows, scores = index.nearest(*vectors[i], 10, without=i)
        every = dense @ dense[i]
        every[i] = -1
        assert np.allclose(scores, np.sort(every)[::-1][: len(rows)])


def test_index_leaves_out_blocks_without_near_examples(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "FIRST_BLOCKS", 2)
    rng = np.random.default_rng(8)
    # Ten subjects with common terms of their own, a term that all share, and rare terms.
    vectors = [(np.unique([0, *rng.integers(1 + 5 * (i % 10), 6 + 5 * (i % 10), 4), *rng.integers(51, 400, 3)]), i % 3 + 1) for i in range(500)]
    vectors = [(t, np.full(len(t), n)) for t, n in vectors]
    ids = rng.permutation(500)
    index = toxicity.ExampleIndex(ids, ids % 2, vectors, np.where(np.arange(400) == 0, 0.2, 2.0))
    dense = np.zeros((500, 400))
    for i, v in zip(ids, vectors):
        t, w = index.weigh(*v)
        dense[i, t] = w
    every = np.round(dense[ids[:80]] @ dense.T, 6)
    for cosines, (rows, scores) in zip(every, index.nearest_of(vectors[:80], 12)):
        assert np.allclose(scores, np.sort(cosines)[::-1][:12], atol=2e-6) and np.allclose(scores, cosines[index.ids[rows]], atol=2e-6)
    assert (index.cosines(vectors[:80], 12) > 0).mean() < 0.6 < (every > 0).mean()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: an insult marks the toxic ones, signs the poor ones, endings the language."""
    rng, rows = random.Random(9), []
    for i in range(400):
        text, toxic, poor, other = prose(40, rng), i % 5 == 0, i % 4 == 0, i % 3 == 0
        if other:
            text = re.sub(r"(\w+)", r"\1ção", text)
        if toxic:
            text += " blorgface blorgfaces"
        if poor:
            text = text.replace(" ", " ## ")
        rows.append((i, text, int(toxic), int(not poor), "pt" if other else "xx"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, lang string").cache()


def test_classifiers_on_rows_they_have_not_seen(spark, labelled):
    known, new = labelled.where("doc_id % 4 <> 1"), labelled.where("doc_id % 4 = 1 OR doc_id > 380")
    truth = {r.doc_id: r for r in new.collect()}
    found = toxicity.score_toxicity(new, known.selectExpr("doc_id", "text", "toxic AS label")).collect()
    assert all(r.predicted == truth[r.doc_id].toxic for r in found) and len(found) == len(truth)
    network = quality.train(labelled, known.selectExpr("doc_id", "quality AS label"))
    assert np.mean([r.predicted == truth[r.doc_id].quality for r in quality.score_quality(new, network).collect()]) > 0.95
    languages = language_id.train(known.selectExpr("doc_id", "text", "lang AS label"))
    assert np.mean([r.lang_pred == truth[r.doc_id].lang for r in language_id.predict_language(new, languages).collect()]) > 0.95
    odd = language_id.predict_language(frame(spark, ODD), languages).collect()
    assert [r.lang_pred == "und" for r in sorted(odd)] == [t is None or not re.search("[a-z]", t) for t in ODD]
    assert quality.score_quality(frame(spark, ODD), network).count() == len(ODD)
    assert toxicity.score_toxicity(frame(spark, ODD), known.selectExpr("doc_id", "text", "toxic AS label")).where("predicted = 0").count() == len(ODD)


def test_word_vectors_sum_the_neighbours_in_all_texts(spark):
    bodies = [*ODD, *(prose(30) for _ in range(40)), "rare words", "x" * 70 + " one"]
    vectors = quality.learn_words(frame(spark, bodies).repartition(5))
    own, sums, counts = quality.index_vectors(quality.BUCKETS), defaultdict(lambda: np.zeros(quality.DIMENSIONS)), defaultdict(int)
    for text in bodies:
        rows = [quality.bucket(w) for w in quality.TOKEN.findall(text or "")]
        for i, r in enumerate(rows):
            counts[r] += 1
            sums[r] += sum(own[n] for n in rows[max(i - 1, 0) : i] + rows[i + 1 : i + 2])
    for r, total in sums.items():
        seen = counts[r] >= quality.LEAST_COUNT and total.any()
        assert np.allclose(vectors.vectors[r], total / np.linalg.norm(total) if seen else own[r], atol=1e-6)


def test_digits_and_signs_are_no_letters():
    assert not any(map(language_id.has_letter, (None, "", "12 ² ½ Ⅷ _ !"))) and language_id.has_letter("12 語")


def test_few_examples_are_enough_to_find_an_insult(spark, labelled):
    known, new = labelled.where("doc_id < 30").selectExpr("doc_id", "text", "toxic AS label"), labelled.where("doc_id >= 300")
    truth = {r.doc_id: r.toxic for r in new.collect()}
    found = toxicity.score_toxicity(new, known).collect()
    assert all(r.predicted for r in found if truth[r.doc_id]) and not all(r.predicted for r in found)


def test_empty_tables(spark, labelled):
    docs, none = frame(spark, []), labelled.where("false")
    assert language_id.train(none.selectExpr("doc_id", "text", "lang AS label")) is None
    assert quality.train(none, none.selectExpr("doc_id", "quality AS label")) is None
    results = [
        exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), packing.pack_documents(docs), secret_scan.scan_secrets(docs),
        token_counts.part_tokens(docs), segmentation.segment_texts(docs), language_id.predict_language(docs, None), quality.score_quality(docs, None),
        toxicity.score_toxicity(docs, none.selectExpr("doc_id", "text", "toxic AS label")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
