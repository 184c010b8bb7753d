import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closebook.llm.corpus import read_table
from closebook.session import materialize
from tests.llm.corpora import TextGenerator, make_documents, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    generator = TextGenerator()
    item = generator.text(20)
    page = "\n".join(generator.lines(30))
    paragraph = generator.text(200)
    texts = {n: generator.text(60) if n % 2 else generator.junk(60) for n in range(100)}
    texts |= {n: "\n".join(generator.lines(9)) for n in range(1, 100, 4)}
    texts |= {100: page, 101: page, 102: "\n".join([*generator.lines(20), page])}
    texts |= {
        103: paragraph,
        104: generator.edited(paragraph, 1),
        105: f"{generator.text(80)} {item}",
    }
    texts |= {106: generator.text(50_000), 110: None, 111: "", None: generator.text(50)}
    docs = make_documents(spark, [*texts.items(), (3, texts[3])])
    labels = [(n, n % 2) for n in range(100)] + [(110, 1), (111, 1), (None, None)]

    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": make_documents(spark, [(1, item)], names=("item_id", "text")),
    }
    for name, table in tables.items():
        table.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    dropped_ids_by_stage = {
        "quality_classifier": range(0, 100, 2),
        "line_dedup": [101],
        "jaccard_join": [3, 104, 111],
        "decontamination": [105],
    }
    docs = input_docs = read_table(spark, folder, "documents")
    expected = collect_sorted(docs, "doc_id")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids_by_stage[name]:
            expected.remove((doc_id,))
        assert (
            docs.dtypes == input_docs.dtypes
            and collect_sorted(docs, "doc_id") == expected
        )

    assert collect_sorted(docs.exceptAll(input_docs), "doc_id", "before") == [
        (102, "my before")
    ]
    assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert collect_sorted(
        pack(spark, docs, folder).filter("piece = 0"), "doc_id"
    ) == sort_rows(expected)


def test_drops_contaminated_documents_after_line_dedup_removes_part_of_item(
    spark, folder, tmp_path
):
    # The benchmark item and the contaminated documents are synthetic.
    generator = TextGenerator(7)
    first, *middle, last = (generator.text(size) for size in (24, 15, 15, 10))
    item = "\n".join([first, *middle, last])
    texts = {n: f"{generator.text(30)} {item} {generator.text(30)}" for n in (200, 201)}
    new_docs = make_documents(spark, [*texts.items(), (202, generator.text(60))])
    new_docs = new_docs.withColumn("n_chars", F.length("text").cast("long"))
    deduplicated = dict(
        collect_sorted(
            corpus_pipeline.remove_duplicate_lines(spark, new_docs, folder),
            "doc_id",
            "text",
        )
    )
    assert f"{first}\n{last}" in deduplicated[201]

    positive_labels = new_docs.select("doc_id", F.lit(1).alias("quality"))
    tables = {
        "documents": read_table(spark, folder, "documents")
        .filter("doc_id < 100")
        .union(new_docs),
        "labels": read_table(spark, folder, "labels").union(positive_labels),
        "benchmark": make_documents(spark, [(1, item)], names=("item_id", "text")),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted(packed.filter("doc_id >= 200"), "doc_id") == [(202,)]


def test_empty_corpus_produces_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id"
        )
        == []
    )
