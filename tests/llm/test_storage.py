"""What jobs over texts leave in the shared folder while they run."""

import os
import random

import pytest

from txnrisk.llm import passages, quality
from txnrisk.session import shared_dir


def stored_bytes(spark):
    return sum(os.path.getsize(f"{folder}/{name}") for folder, _, names in os.walk(shared_dir(spark).removeprefix("file:")) for name in names)


@pytest.mark.parametrize("job, share", [(quality.judge_documents, 0.35), (passages.remove_repeats, 1.2)])
def test_intermediate_rows_take_little_disk(spark, job, share):
    """Made-up texts: every one joins some of the same passages in an order of its own."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]
    parts = [" ".join(pick.choices(words, k=40)) for _ in range(300)]
    texts = ["\n".join(pick.sample(parts, 5)) for _ in range(2000)]
    docs = spark.createDataFrame([(i, text, "site") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    before = stored_bytes(spark)
    assert job(docs).count() == len(texts)
    found = (stored_bytes(spark) - before) / sum(map(len, texts))
    assert found < share, found
