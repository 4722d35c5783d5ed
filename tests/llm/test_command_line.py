from tests.llm.support import documents, assert_rows_equal
from tillbook.llm.__main__ import main


def test_job_writes_parquet_output(spark, tmp_path):
    documents(spark, [(1, "Hello world")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["byte_bpe_digests", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "n_tokens"), [(1, 2)]
    )
