from cardhouse.llm.batches import SMALL_BATCH_CONF, configure_small_batches


def test_applies_defaults_for_unset_configs(spark):
    session = spark.newSession()
    configure_small_batches(session.range(1))
    assert {
        name: session.conf.get(name) for name in SMALL_BATCH_CONF
    } == SMALL_BATCH_CONF


def test_preserves_existing_session_configs(spark):
    session, (batch_bytes_key, vectored_io_key) = spark.newSession(), SMALL_BATCH_CONF
    session.conf.set(batch_bytes_key, "16m")
    session.conf.set(f"spark.hadoop.{vectored_io_key}", "true")
    configure_small_batches(session.range(1))
    assert session.conf.get(batch_bytes_key) == "16m"
    assert session.conf.get(vectored_io_key, None) is None


def test_parquet_scan_uses_small_batches(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "texts")
    texts = session.range(4_096, numPartitions=1).selectExpr(
        "repeat(string(id), 100) AS text"
    )
    texts.write.parquet(path)
    docs = configure_small_batches(session.read.parquet(path))

    assert docs.collect() == texts.collect()
    scan = docs._jdf.queryExecution().executedPlan().child()
    assert scan.metrics().apply("numInputBatches").value() >= 32
