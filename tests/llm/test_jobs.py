import pytest

from driftloom.llm.jobs import read_corpus


@pytest.mark.parametrize("is_split", [False, True])
def test_read_corpus_repartitions_only_with_few_splits_on_any_file_system(
    spark, tmp_path, capsys, is_split
):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(1000, numPartitions=cores if is_split else 1).toDF("doc_id")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mount_key = f"fs.viewfs.mounttable.corpus{is_split:d}.link./tables"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())

    corpus = read_corpus(spark, f"viewfs://corpus{is_split:d}/tables")
    assert corpus.count() == 1000
    corpus.explain()
    n_files = len([*(tmp_path / "documents.parquet").glob("[!.]*")])
    assert ("Exchange" in capsys.readouterr().out) == (n_files < cores)
