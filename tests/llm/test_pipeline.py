import corpus_pipeline

from registro.llm.similarity_join import similar_documents
from tests.llm.texts import SCHEMA, by_id, made_up_rows


def test_stages_keep_columns_with_any_name(spark):
    """Columns that operators add under the same name come through as they were."""
    names = ["lang", "score", "lang_pred", "path", "secrets", "n_bytes", "kept_bytes", "component_id", "blob"]
    # A made-up password, to have something to redact.
    rows = [(i, f"word{i} " * 30 + "password: abcdefgh12", *(None if name == "lang" and i % 2 else f"{name}{i}" for name in names)) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert by_id(docs, *names[1:]) == {row[0]: row[3:] for row in rows}, name
    assert docs.first().text.endswith(" [secret]")


def test_sequences_hold_one_language_as_found_in_the_texts(spark):
    """Made-up texts, one of them with the wrong language."""
    words = {"en": "the house and the garden with this", "fr": "une maison est dans le jardin avec"}
    rows = [(i, f"{words[lang]} {i}", lang) for i, lang in enumerate(["en", "fr"] * 20)]
    rows += [(40, f"{words['fr']} 40", "en"), (41, f"{words['en']} 41", None)]
    docs = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    lang = by_id(docs, "lang")
    assert lang == {doc: ("en" if "house" in text else "fr",) for doc, text, _ in rows}
    packed = by_id(corpus_pipeline.pack(spark, docs, ""), "sequence_id")
    assert len(set(packed.values())) == 2
    assert len({(lang[doc], packed[doc]) for doc in lang}) == 2


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0, name


def test_the_same_rows_stay_however_files_are_split(spark, tmp_path):
    rows = made_up_rows(n=200) * 2
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "docs"))
    found = []
    for tasks in (2, 9):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", tasks)
        spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000 // tasks)
        kept = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(str(tmp_path / "docs")), "")
        # The setting changes again between the comparison of texts and the last read.
        spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 27)
        found.append(sorted(x.doc_id for x in kept.collect()))
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    groups = similar_documents(spark.createDataFrame(rows, SCHEMA)).where("n_shingles > 0").select("component_id").distinct().count()
    assert found[0] == found[1]
    assert len([x for x in found[0]]) == groups + len([row for row in rows if not (row[1] or "").split()])


def test_few_buckets_give_the_same_groups_and_leave_no_table(spark, monkeypatch):
    monkeypatch.setattr("registro.llm.similarity_join.SETS_IN_A_BUCKET", 10)
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    tables = spark.sql("SHOW TABLES").count()
    want = by_id(similar_documents(docs), "component_id")
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", 3)
    found = by_id(similar_documents(docs), "component_id")
    spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
    assert found == want and spark.sql("SHOW TABLES").count() == tables
