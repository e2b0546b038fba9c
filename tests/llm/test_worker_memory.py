"""Memory that Python workers give back after a task."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from loadgate.llm import packing
from loadgate.llm.worker_memory import releasing

ROLLUP = Path("/proc/self/smaps_rollup")


def _own_mb() -> float:
    return int(re.search(r"Pss_Anon:\s+(\d+)", ROLLUP.read_text())[1]) / 1024


@pytest.mark.skipif(not ROLLUP.exists() or "glibc" not in os.confstr("CS_GNU_LIBC_VERSION"), reason="needs Linux and glibc")
def test_a_task_leaves_no_freed_memory_behind():
    held = []

    def fill(batches):
        for batch in batches:
            parts = [bytes(2000) for _ in range(100_000)]
            held.append(bytes(2000))  # lies above them, so that the C library keeps what is freed below
            yield batch
            del parts

    batch = pa.RecordBatch.from_pydict({"n": [1]})
    before = _own_mb()
    assert list(releasing(fill)(iter([batch, batch]))) == [batch, batch]
    assert _own_mb() - before < 60


def test_pieces_are_the_same_when_memory_is_released(spark):
    # Made-up words; one text is longer than what a worker then splits at once.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh-é", k=rng.randrange(1, 9))) for _ in range(5000)]
    rows = [(1, " ".join(rng.choices(words, k=250_000))), (2, None), (3, ""), *[(i, " ".join(rng.choices(words, k=900))) for i in range(4, 300)]]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept, released = (packing.token_pieces(documents, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", release=release).collect() for release in (False, True))
    assert sorted(kept) == sorted(released) and len(kept) > 400
