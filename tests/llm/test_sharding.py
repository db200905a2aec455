from __future__ import annotations

import math
import zlib

import pytest
from pyspark.sql.functions import lit

from stallworks.llm import sharding
from stallworks.llm.queries import document_shards
from stallworks.llm.sharding import assign_shards, fit_shard_tree, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_document_texts,
    prose,
    uses_python_udf,
    with_extra_columns,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string, rating double"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half of the rows share the same text, source and rating."""
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('x', if(id % 2 = 0, 50, id % 97)) AS text",
        "if(id % 2 = 0, 'hot', string(id % 11)) AS source",
        "if(id % 2 = 0, 0.5, id % 301 / 301) AS rating",
    )


def assert_contiguous_slots(sharded_df) -> None:
    for _, slots in sharded_df.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_balanced_despite_skew(skewed, monkeypatch, shards):
    monkeypatch.setattr(sharding, "STRIPE_BYTES", 2000)
    sharded_df = assign_shards(
        skewed, fit_shard_tree(skewed, ["source", "rating"], shards=shards)
    )
    assert not uses_python_udf(sharded_df)
    sharded_df = sharded_df.toPandas()
    sizes = (sharded_df.text.str.len() + 1).groupby(sharded_df.shard).sum()
    assert list(sizes.index) == list(range(shards)) and len(sharded_df) == 6000
    assert abs(sizes - sizes.mean()).max() <= 110
    assert_contiguous_slots(sharded_df)


def test_nodes_split_on_widest_axis(spark):
    # Rows in the left subtree vary mostly in y; rows in the right subtree vary only in x.
    points = spark.range(400).selectExpr(
        "id AS doc_id",
        "if(id < 200, id % 2, 100 + id) AS x",
        "if(id < 200, id, 100) AS y",
    )
    tree = fit_shard_tree(points, ["x", "y"], target_bytes=100, size=lit(1))
    assert tree.axes == [0, 1, 0]
    assert_same_rows(
        points.select("doc_id", tree.shard), [(n, n // 100) for n in range(400)]
    )


def test_written_shards_contain_all_rows_regardless_of_partitioning(
    spark, skewed, tmp_path
):
    tree = fit_shard_tree(skewed, ["source", "rating"], shards=3)
    assert tree == fit_shard_tree(skewed.repartition(5), ["source", "rating"], shards=3)
    write_shards(skewed, tree, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df, assign_shards(skewed, tree).drop("slot"))


def test_edge_case_rows(spark):
    ratings = [None, math.nan, math.inf, -math.inf, -1e308, 1e308, 0.0, 0.0]
    rows = [
        (n, text, None, rating)
        for n, (text, rating) in enumerate(zip(EDGE_CASE_TEXTS, ratings))
    ]
    rows += [
        (20, prose(1, 100_000), "a", 1.0),
        *[(21, "two", "b", 2.0), (None, "x", "c", 3.0)] * 2,
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "tie", "row", "size", "slot", "shard"
    )
    sharded_df = assign_shards(
        docs, fit_shard_tree(docs, ["rating", "source", "size"], shards=4)
    )
    assert_same_rows(
        sharded_df.drop("shard", "slot"), [(*row, "tie", "row", "size") for row in rows]
    )
    sharded_df = sharded_df.toPandas()
    assert (
        set(sharded_df.shard) <= {0, 1, 2, 3}
        and sharded_df.query("doc_id == 21").shard.nunique() == 1
    )
    assert_contiguous_slots(sharded_df)


def test_empty_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert assign_shards(
        docs, fit_shard_tree(docs, ["source", "rating"], shards=4)
    ).isEmpty()
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        fit_shard_tree(docs, ["source"])


def test_query_balances_bytes(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir).toPandas()
    encoded = {
        doc_id: text.encode()
        for doc_id, text in load_document_texts(sample_dir).items()
    }
    assert_same_rows(
        sharded_df[["doc_id", "size", "text_crc32"]].itertuples(index=False),
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()],
    )
    sizes = sharded_df.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 16 and abs(sizes - sizes.mean()).max() <= sharded_df["size"].max()
    )
    assert_contiguous_slots(sharded_df)
