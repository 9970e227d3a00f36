import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cardhouse.llm.tokenization import resolve_tokenizer_path
from cardhouse.runtime import materialize
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text


def write_corpus(spark, data_dir, rows, labels, items):
    tables = {
        "documents": create_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(1000, 30)
    clean = {n: generate_text(n, 400) for n in range(20)}
    # The spam text and the email address are synthetic.
    spam = {n: "BUY!! NOW### " * n for n in range(20, 30)}
    stage_cases = {
        30: clean[0],
        31: f"{generate_text(31, 300)} {benchmark_text}",
        32: f"{generate_text(32, 300)} jo@example.org",
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 40))
    rows = [
        *(clean | spam | stage_cases | edge_cases).items(),
        (1, clean[1]),
        (None, generate_text(33, 300)),
    ]
    labels = [(n, int(n not in spam)) for n in clean | spam | edge_cases]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(0, benchmark_text)])

    docs, dropped_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids_by_stage.append({row.doc_id for row in dropped_df.collect()})
        docs = output_df
    assert dropped_ids_by_stage == [set(spam), {1, 30, 41, 42}, {31}, set()]
    assert docs.filter("n_chars != length(text)").isEmpty()

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("piece").collect()
    )
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in docs.collect()}
    ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 32), "<u4"
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert tokenizer.decode(ids[:-1].tolist()) == f"{generate_text(32, 300)} [EMAIL]"


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
