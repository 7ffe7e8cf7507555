"""The stages from raw documents to packed sequences, on rows made up for the test: the insult and
the secret in them are invented."""

import random

import corpus_pipeline

RNG = random.Random(12)
WORDS = [a + b for a in ("ba", "ko", "ri", "mu", "ne", "to") for b in ("lan", "der", "sim", "pot", "vek")]
SECRET = "password=abcdefghijkl99"


def prose(n=40):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_every_stage_does_its_work(spark, scratch_dir):
    folder = f"{scratch_dir}/corpus"
    clean = [prose() for _ in range(160)]
    toxic = [f"{prose()} blorgface blorgfaces" for _ in range(40)]
    odd = [None, "", " \n ", "!!! ???", "# #", prose(20_000), " " * 300_000]
    long = prose(80)
    special = [clean[0], clean[1].replace(" ", "\n"), long, f"{long} end", f"{prose()} {SECRET} {prose()}"]
    bodies = [*clean, *toxic, *odd, *special]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(bodies)], "doc_id long, text string, n_chars int, kept string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(160 <= i < 200)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    at, left = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = corpus_pipeline.cut_lineage(stage(spark, at, folder))
        assert at.columns == docs.columns, name
        left.append({r.doc_id: r.text for r in at.collect()})
    ids = set(range(len(bodies)))
    copies = {201, 206, 207, 208}  # an empty text, a second one of blanks, and two found before
    assert set(left[0]) == ids - set(range(160, 200))
    assert set(left[1]) == set(left[0]) - copies
    assert set(left[2]) == set(left[1]) - {202, 210}  # blanks, and the longer version
    assert set(left[3]) == set(left[2]) and SECRET in left[2][211] and SECRET not in left[3][211]
    assert all(left[3][i] == left[2][i] for i in left[3] if i != 211)
    assert corpus_pipeline.secrets(spark, docs.drop("n_chars"), folder).columns == ["doc_id", "text", "kept"]

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(left[3])


def test_empty_tables_stay_empty(spark, scratch_dir):
    folder = f"{scratch_dir}/nothing"
    spark.createDataFrame([], "doc_id long, text string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
