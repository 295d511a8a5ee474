"""Jobs that write and read back their tables, before any row has arrived."""

from __future__ import annotations

import pytest

from retentia.plans import  movements
from retentia.streaming import uploads

from .conftest import TABLES, data_root


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{data_root()}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_upload_ids_stay_text(spark, small_dir):
    assert dict(uploads.streaming_batch_score(spark, small_dir).dtypes)["upload_id"] == "string"
