from pyspark.sql import functions as F

import corpus_pipeline

#: Columns that the stages have names of their own for.
CLASHING = ["score", "lang_pred", "n_bytes", "kept", "_key", "_spans", "doc", "key", "row", "text_key", "group", "tile"]


def documents(spark):
    shared = " ".join(f"shared{i}" for i in range(60))
    texts = [f"{'the of and' if i % 2 else 'der die und'} " + " ".join(f"w{i}x{k}" for k in range(80)) for i in range(12)]
    texts += [texts[0].upper().replace("W0X", "w0x").replace("DER DIE UND", "der die und"), texts[1] + " more", f"{texts[2]} {shared}", f"{texts[3]} {shared} end", None, "", " 12 ", texts[4]]
    rows = [(i, text, None if i == 5 else ["de", "en"][i % 2], None, len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    docs = documents(spark)
    folder = str(tmp_path)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        result = spark.read.parquet(f"{folder}/{number}")
        assert result.columns == docs.columns
        docs = result
    left = {r.doc_id: r for r in docs.collect()}
    assert not left.keys() & {16, 17, 18} and left[5].lang == "en"
    assert len(left.keys() & {0, 12}) == len(left.keys() & {1, 13}) == len(left.keys() & {4, 19}) == 1
    assert not any("shared5 " in r.text for r in left.values())
    assert all(r[c] == f"{c} {r.doc_id}" for r in left.values() for c in CLASHING)
    assert {5, 6, 7, 8, 9, 10, 11} <= left.keys()  # documents 2 and 3 stand whole in others, so nothing is left of them


def test_whole_run_and_empty_table(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() >= 10
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
