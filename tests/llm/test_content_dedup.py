import hashlib
import re
from collections import defaultdict

from hazardlens.llm.content_dedup import content_groups
from tests.llm.rows import documents, odd_texts, sentence


def check(spark, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {}
    for norm, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            expected[i] = (keep, len(members), i == keep, hashlib.sha256(norm.encode()).hexdigest())
    rows = content_groups(documents(spark, texts, extra=True)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == expected
    assert len(rows) == len(texts)


def test_matches_grouping_by_text(spark, rng):
    base = [sentence(rng, rng.randint(1, 30)) for _ in range(40)]
    spaced = [t.replace(" ", "  \n") for t in base[:15]]
    long = ["same start " * 5 + str(i % 3) for i in range(20)]
    check(spark, base + odd_texts() + spaced + long + odd_texts() + base[:9])


def test_one_text_over_many_partitions(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, ["copied text"] * 400 + ["another"] * 30 + [f"text {i}" for i in range(50)])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_repeated_rows_keep_one_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "ab"), (4, "c")], "doc_id long, text string")
    rows = content_groups(docs).collect()
    assert sorted((r["keep_id"], r["kept"]) for r in rows) == [(3, False), (3, False), (3, True), (4, True)]
    assert content_groups(docs.limit(0)).count() == 0
