"""The license job's fixed columns against plain Python on whole tables with odd rows."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from tripclimate.llm import jobs

NAMED = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_named_licenses_match_a_plain_scan(spark, folder):
    rows = spark.read.parquet(data_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for i in range(len(words)) for phrase, label in NAMED.items() if tuple(words[i:i + len(phrase)]) == phrase]
        starts = [i for i, _ in found] or [None]
        want.append((doc_id, len(words), len(found), starts[0], starts[-1], ",".join(sorted({label for _, label in found}))))
    got = jobs.license_notices(spark, data_dir(folder)).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:6]) for r in got)
    for r in got:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
