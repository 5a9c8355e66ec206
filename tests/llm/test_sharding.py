from collections import Counter

from hazardlens.llm.permutation import permute
from hazardlens.llm.sharding import shard_documents
from tests.llm.rows import documents, odd_texts


def test_permutation_covers_every_number_once(spark):
    for n in (1, 2, 3, 17, 1000, 1023, 1025):
        places = [r["place"] for r in permute(spark.range(n), "id", n, 7, "place").collect()]
        assert sorted(places) == list(range(n))
    assert places != sorted(places)


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = documents(spark, odd_texts() * 12, extra=True)
    rows = shard_documents(docs, 7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard_documents(docs.repartition(5), 7).collect()
    place = lambda rs: {r["doc_id"]: (r["shard"], r["slot"]) for r in rs}
    assert place(rows) == place(again)
    assert rows[0]["size"] == "other"


def test_repeated_and_null_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    rows = shard_documents(docs, 2).collect()
    assert Counter(r["shard"] for r in rows) == {0: 2, 1: 2}


def test_empty_table(spark):
    assert shard_documents(documents(spark, ["x"]).limit(0), 4).count() == 0


def test_columns_keep_their_names_and_values(spark):
    docs = documents(spark, ["x", "y z"]).selectExpr("*", "n_chars AS _bucket", "n_chars AS _number", "n_chars AS _base",
                                                     "n_chars AS _place", "n_chars AS _row")
    out = shard_documents(docs, 2)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(tuple, out.drop("shard", "slot").collect())) == sorted(map(tuple, docs.collect()))
