"""Sources and sinks: raw CSV files to lines, in-memory records, object-store settings."""

from __future__ import annotations

import os
import tempfile

import pytest

from creditlake.functions.messages import REASONS
from creditlake.plans import messages
from creditlake.schema import FORM_SUBMISSION_SCHEMA
from creditlake.sources.storage import object_store_settings, records_source


def test_records_source_keeps_declared_types(spark):
    # A form entry made up for the test.
    entry = {
        "submission_id": 1,
        "session_id": "s-1",
        "age": 30,
        "income": 50000,
        "loan_amount": 10000,
        "credit_score": 650,
        "months_employed": 24,
        "num_credit_lines": 5,
        "interest_rate": 5.0,
        "loan_term": 60,
        "dti_ratio": 30.0,
        "education": "PhD",
        "marital_status": "Single",
        "loan_purpose": "Auto",
        "has_mortgage": "Yes",
        "has_cosigner": "No",
    }
    df = records_source(spark, [entry], FORM_SUBMISSION_SCHEMA)
    assert df.schema == FORM_SUBMISSION_SCHEMA
    assert df.first()["submitted_at"] is None and df.first()["age"] == 30


def test_object_store_settings_from_environment(monkeypatch):
    # Endpoint and keys are made up for the test.
    monkeypatch.setenv("CREDITLAKE_S3_ENDPOINT", "http://store.example:9000")
    monkeypatch.setenv("CREDITLAKE_S3_ACCESS_KEY", "made-up-access")
    monkeypatch.setenv("CREDITLAKE_S3_SECRET_KEY", "made-up-secret")
    s = object_store_settings()
    assert s["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert s["spark.hadoop.fs.s3a.access.key"] == "made-up-access"
    monkeypatch.delenv("CREDITLAKE_S3_ACCESS_KEY")
    assert "spark.hadoop.fs.s3a.access.key" not in object_store_settings()


def test_quality_reasons_cover_every_message(spark, sf001):
    report = {r["reason"]: r["messages"] for r in messages.message_quality_report(spark, sf001).collect()}
    assert set(report) <= set(REASONS)
    decoded = messages.json_decode(spark, sf001)
    assert sum(report.values()) == decoded.count()
    assert report["ok"] == decoded.where("valid").count()


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = f"file:{path}/run"


class _Session:
    def __init__(self, conf_value, master, checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_shared_root_prefers_the_cluster_setting():
    from creditlake.sources.tables import shared_root

    assert shared_root(_Session("s3a://bucket/ckpt/", "yarn")) == "s3a://bucket/ckpt"
    assert shared_root(_Session(None, "yarn", "hdfs:///ckpt/abc")) == "hdfs:///ckpt/abc"
    local = _Session(None, "local[4]")
    root = shared_root(local)
    assert root.startswith("file:") and shared_root(local) == root
    with pytest.raises(ValueError):
        shared_root(_Session(None, "spark://cluster:7077"))


def test_command_line_runs_a_job(spark, sf0001):
    from creditlake.__main__ import available_jobs, main

    assert "clean_loans" in available_jobs() and "loans" not in available_jobs()
    out = tempfile.mkdtemp(prefix="cli-") + "/clean"
    assert main(["run", "class_filter", "--data", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    from creditlake.plans.cleaning import class_filter

    assert written.count() == class_filter(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["run", "class_filter", "--data", sf0001, "--out", out])
