import os
import time
from collections import defaultdict

import numpy as np

from hazardlens.llm.token_shards import _encoder, write_token_shards
from tests.llm.rows import documents, odd_texts, sentence


def test_shards_read_back_to_every_text(spark, rng, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = odd_texts() + [sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    index = write_token_shards(documents(spark, texts, extra=True), ranks, f"file://{tmp_path}/a", 16, 50).collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    pieces = defaultdict(dict)
    for r in index:
        stored = np.fromfile(tmp_path / "a" / f"{r['shard']:06d}.bin", dtype="<u2", count=16, offset=r["offset"])
        pieces[r["doc_id"]][r["piece"]] = stored[:r["n_tokens"]].tolist()
    with open(ranks, "rb") as file:
        encoder = _encoder(file.read())
    for i, text in enumerate(texts):
        tokens = [t for _, piece in sorted(pieces[i].items()) for t in piece]
        assert tokens[-1] == 50256 and encoder.decode(tokens[:-1]) == (text or "")
    write_token_shards(documents(spark, texts).repartition(3), ranks, f"file://{tmp_path}/b", 16, 50)
    for name in os.listdir(tmp_path / "a"):
        assert (tmp_path / "a" / name).read_bytes() == (tmp_path / "b" / name).read_bytes()


def test_empty_table(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert write_token_shards(documents(spark, ["x"]).limit(0), ranks, f"file://{tmp_path}/c").count() == 0


def test_no_shuffle_files_stay(spark, rng, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, [sentence(rng, 30) for _ in range(200)])
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        return {file for file in blocks.getAllFiles().mkString("\n").splitlines() if "shuffle_" in file}

    before = shuffle_files()
    write_token_shards(docs, ranks, f"file://{tmp_path}/d", 16, 50)
    time.sleep(2)  # Spark deletes them in the background
    assert not shuffle_files() - before
