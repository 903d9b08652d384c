"""Stages of the corpus pipeline on made-up documents."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnopqrst", k=6)) for _ in range(n)]


def test_one_of_many_near_copies_is_left(spark):
    rng = random.Random(12)
    original = [made_up_words(rng, 40) for _ in range(4)]
    rows = []
    for i in range(1000):
        copy = [list(line) for line in original]
        rng.choice(copy)[rng.randrange(40)] = made_up_words(rng, 1)[0]
        rows.append((i, "\n".join(map(" ".join, copy)), "a"))
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").checkpoint()
    assert [(r.doc_id, r.text) for r in docs.collect()] == [rows[0][:2]]


def test_near_duplicates_are_chosen_by_row_not_by_id(spark):
    rng = random.Random(13)
    a, b, c, d = (" ".join(made_up_words(rng, 50)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d), (2, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], SCHEMA)
    left = corpus_pipeline.near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted([(a, None), (b, None), (c, 1), (d, 1)])


def test_whole_pipeline_keeps_rows_and_columns(spark, tmp_path):
    """Rows without an id, repeated rows and columns with common names go through all stages."""
    rng = random.Random(14)
    texts = ["\n".join(" ".join(made_up_words(rng, 12)) for _ in range(4)) for _ in range(30)]
    rows = [(None if i % 3 == 0 else i, t, "a", i, [i], "t", f"r{i}") for i, t in enumerate(texts)]
    rows += [rows[0], rows[1], (99, None, None, 0, [], "", ""), (98, "", None, 0, [], "", "")]
    columns = "doc_id long, text string, source string, _key long, _lines array<int>, _text string, _row string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source of equal weight is taken once whole and a second time in part.
    assert {(r["doc_id"], r["_key"], tuple(r["_lines"]), r["_text"], r["_row"]) for r in out} == {
        (r[0], r[3], tuple(r[4]), r[5], r[6]) for r in rows[:30]
    }
    assert all(r["ids"] for r in out)


def test_of_equal_rows_one_keeps_its_lines(spark):
    docs = spark.createDataFrame([(1, "x y\nz")] * 3 + [(None, "p q")] * 2 + [(2, "z\nn")], "doc_id long, text string")
    left = corpus_pipeline.repeated_lines(spark, docs, "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, "x y\nz"), (2, "n"), (None, "p q")])


def test_stages_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_results_of_stages_are_stored_in_little_room(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "run_dir", lambda spark, job: str(tmp_path / job))
    rng = random.Random(15)
    rows = [(i, " ".join(made_up_words(rng, 50)), "a") for i in range(20)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path))
    files = [f for job in ("corpus_pipeline", "near_duplicates") for f in (tmp_path / job).rglob("*.parquet")]
    groups = [pq.ParquetFile(f).metadata for f in files]
    assert {m.row_group(0).column(0).compression for m in groups if m.num_row_groups} == {"ZSTD"}
