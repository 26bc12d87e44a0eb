"""Pipeline stages on rows whose doc_ids are missing or repeated."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], SCHEMA).repartition(3)


def prose(seed, count=80):
    """Invented text of distinct words."""
    return " ".join(f"w{n}" for n in random.Random(seed).sample(range(10**6), count))


def ids_and_texts(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_near_dedup_keeps_one_row_of_each_group(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a), (5, a), (3, a + " more"), (7, b), (7, b), (None, c), (None, c), (7, d), (None, b)]
    kept = corpus_pipeline.near_dedup(spark, table(spark, rows), "")
    assert ids_and_texts(kept) == sorted([(3, a + " more"), (7, b), (None, c), (7, d)], key=str)
    assert kept.columns == table(spark, rows).columns


def test_quality_rules_drop_only_rejected_rows(spark):
    good, bad = prose(1), "too short"
    rows = [(None, good), (None, bad), (1, good), (1, bad), (2, bad)]
    kept = corpus_pipeline.quality_rules(spark, table(spark, rows), "")
    assert ids_and_texts(kept) == sorted([(None, good), (1, good)], key=str)
    assert kept.columns == table(spark, rows).columns


def test_decontamination_drops_only_leaking_rows(spark, tmp_path):
    item, clean = prose(2, 20), prose(3)
    # An item of one word, which clean documents have too, makes none of them a leak.
    items = [(1, item), (2, clean.split()[0]), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"so {item} it is"), (None, clean), (4, item), (4, clean)]
    kept = corpus_pipeline.decontaminate(spark, table(spark, rows), str(tmp_path))
    assert ids_and_texts(kept) == sorted([(None, clean), (4, clean)], key=str)


def test_all_columns_keep_their_values(spark, tmp_path):
    """Columns named like those that operators add pass through every stage before packing."""
    spark.createDataFrame([(1, prose(50, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["row", "kept", "n_words", "windows", "anchors", "leak", "document", "component_id", "kept_text"]
    shared = prose(9, 60)
    texts = [prose(1), prose(2), f"{prose(3)} {shared}", f"{prose(4)} {shared}"]
    rows = [(i, t, len(t), *(f"{name} {i}" for name in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{name} string" for name in names))
    want = {i: (t if i < 3 else prose(4), *rest) for i, t, _, *rest in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, str(tmp_path))
        assert docs_after.schema.simpleString() == docs.schema.simpleString()
        docs = docs_after
    assert {r[0]: (r[1], *r[3:]) for r in docs.collect()} == want
    assert all(r.n_chars == len(r.text) for r in docs.collect())
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(want)
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0
