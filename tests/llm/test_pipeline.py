"""The stages of the corpus pipeline on small made-up tables."""

import hashlib

import corpus_pipeline


def test_last_stage_decodes_to_the_texts(spark, docs, texts):
    rows = corpus_pipeline.byte_pair_encoding(spark, docs, "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    assert all(r.n_tokens == len(r.ids) for r in rows)


def _words(name, count=70):
    return " ".join(f"{name}w{i}" for i in range(count))


def _corpus(spark):
    """Made-up documents; the toxic ones hold the word ``vile``.  Some ids repeat, some are missing."""
    rows = [(i, _words(f"clean{i}")) for i in range(80)]
    rows += [(100 + i, f"vile {_words(f'rude{i}')}") for i in range(80)]
    rows += [(None, _words("unnamed")), (None, f"vile {_words('nameless')}"), (1, f"vile {_words('twice')}")]
    rows += [(3, _words("copied")), (3, _words("copied")), (None, _words("copied")), (2, _words("leak"))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' as lang", "cast(null as string) as source", "length(text) as n_chars", "7 as row", "8 as key")
    labels = spark.createDataFrame(
        [(i, int(i >= 100)) for i in [*range(4, 80), *range(100, 180)]] + [(None, 1), (5000, None)],
        "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, _words("leak", 12)), (2, None)], "item_id long, text string")
    return documents, labels, benchmark


def _ids_and_texts(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_stages_judge_rows_by_themselves(spark, tmp_path):
    documents, labels, benchmark = _corpus(spark)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = _ids_and_texts(documents)
    wanted = {
        "quality_rules": rows,
        "toxicity": [r for r in rows if "vile" not in r[1]],
        "benchmark_decontamination": [r for r in rows if "leak" not in r[1]],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, str(tmp_path))
        assert result.columns == documents.columns
        if name in wanted:
            assert _ids_and_texts(result) == wanted[name], name
        else:
            # One row of the three copies stays.
            assert sorted(r.text for r in result.collect()) == sorted({text for _, text in rows})
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0


def test_all_stages_in_a_row(spark, tmp_path):
    documents, labels, benchmark = _corpus(spark)
    for name, table in (("documents", documents), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {text for _, text in _ids_and_texts(documents) if "vile" not in text and "leak" not in text}
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.decoded_sha256 for r in rows) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in kept)
