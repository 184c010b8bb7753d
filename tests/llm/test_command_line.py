from closebook.llm.__main__ import main
from tests.llm.corpora import make_documents, collect_sorted


def test_writes_query_result_as_parquet(spark, tmp_path):
    docs = make_documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    main(["deduplicated_lines", str(tmp_path), f"{tmp_path}/result"])
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, "a\nb", 0),
        (2, "", 3),
        (3, "", 0),
    ]
