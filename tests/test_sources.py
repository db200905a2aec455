"""Tests for landing deliveries, reading CSV files and publishing lake releases."""

from __future__ import annotations

import csv
import random
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from stallworks.sources import raw_zone
from stallworks.sources.csv_files import read_as_delivery, read_csv_table, read_export
from stallworks.sources.csv_format import text_schema, cast_rows
from stallworks.sources.lake import Lake, convert_export, read_delivered_export
from stallworks.sources.parquet import read_input
from stallworks.sources.raw_zone import sanitize_path, land_delivery, unpack_for_reading
from stallworks.sources.schemas import INPUT_SCHEMAS, SOURCE_SCHEMAS
from stallworks.sources.store import Store
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    delivery,
    list_files_recursive,
    get_executed_plan,
    create_session_with_conf,
)

SELLER_HEADER = ",".join(SOURCE_SCHEMAS["sellers"].names)


def delivered(spark, files: dict[str, list[str]]):
    rows = delivery(files)
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, INPUT_SCHEMAS["raw_csv"])


def write_csv_lines(path: Path, *records: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{record}\n" for record in records).encode())


def test_landing_preserves_large_file_bytes_and_skips_unmatched_paths(
    crowded, tmp_path
):
    records = [
        "\N{BYTE ORDER MARK}a,b",
        "",
        '"two\r\nlines",é',
        *map(str, range(60)),
        "60",
        " ",
    ]
    files = {"raw/sellers/long.csv": records, "raw/other/short.csv": ["x"]}
    ignored_files = {"raw/notes.txt": ["x"], "raw/a.CSV": ["x"], "old/raw/a.csv": ["x"]}
    land_delivery(delivered(crowded, files | ignored_files), str(tmp_path / "raw"))

    assert list_files_recursive(tmp_path) == set(files)
    assert {path.name for path in (tmp_path / "raw").iterdir()} == {"sellers", "other"}
    for name, content in files.items():
        assert (tmp_path / name).read_bytes().decode() == "\n".join(content) + "\n"


def test_landing_overwrites_only_files_with_same_name(spark, crowded, tmp_path):
    initial_files = {
        "raw/sellers/a.csv": [SELLER_HEADER, "old"],
        "raw/sellers/b.csv": [SELLER_HEADER, "b"],
    }
    updated_files = {
        "raw/sellers/a.csv": [SELLER_HEADER, *(f"new{i}" for i in range(9))]
    }
    land_delivery(delivered(spark, initial_files), str(tmp_path))
    land_delivery(delivered(crowded, updated_files), str(tmp_path))

    sellers_df = read_csv_table(spark, str(tmp_path / "sellers"), "sellers").select(
        "seller_id"
    )
    assert_same_rows(sellers_df, [("b",), *((f"new{i}",) for i in range(9))])


def test_landing_prevents_path_traversal_and_collisions(spark, tmp_path):
    # Synthetic malicious paths that attempt directory traversal or collide with each other.
    paths = [
        "raw/../a.csv",
        "raw/%2E%2E/a.csv",
        "raw//a.csv",
        "raw/a.csv",
        "raw/a.csv/b:c.csv",
    ]
    land_delivery(
        delivered(spark, {path: [path] for path in paths}), str(tmp_path / "raw")
    )

    assert len(list_files_recursive(tmp_path)) == len(paths)
    for path in paths:
        landed_path = (tmp_path / "raw" / sanitize_path(path)).resolve()
        assert landed_path.is_relative_to(tmp_path / "raw")
        assert landed_path.read_text() == f"{path}\n"


def test_unpacking_preserves_headers_and_blank_records(crowded):
    records = ["any,header", "", *(f"s{i}" for i in range(11)), " "]
    raw_dir = unpack_for_reading(delivered(crowded, {"raw/sellers/_a.csv": records}))
    assert Path(raw_dir, "sellers", "%5Fa.csv").read_text().splitlines() == records


def test_landed_and_converted_files_match_python_csv_reader(
    spark, awkward_dir, tmp_path
):
    records_df = read_input(spark, awkward_dir, "raw_csv")
    with_header_df = records_df.join(
        records_df.where("record_no = 0"), "file_path", "left_semi"
    )
    land_delivery(with_header_df, str(tmp_path / "raw"))
    converted_tables = convert_export(
        spark, f"{tmp_path}/raw", f"{tmp_path}/lake", allow_missing=True
    )

    for table, delivered_df in read_delivered_export(with_header_df).items():
        num_columns, padded_rows = len(SOURCE_SCHEMAS[table]), []
        for path in (tmp_path / "raw" / table).glob("*.csv"):
            with open(path, encoding="utf-8", newline="") as file:
                _, *rows = csv.reader(file)
            padded_rows += [
                [cell or None for cell in row + [""] * num_columns]
                for row in rows
                if row
            ]
        untyped_df = spark.createDataFrame(
            [row[:num_columns] for row in padded_rows], text_schema(table)
        )
        assert_same_rows(converted_tables[table], cast_rows(untyped_df, table))
        assert_same_rows(converted_tables[table], delivered_df)


@pytest.mark.parametrize("name", ["_b.csv", ".c.csv"])
def test_read_csv_table_rejects_hidden_files(spark, tmp_path, name):
    write_csv_lines(tmp_path / name, SELLER_HEADER, "s1")
    with pytest.raises(ValueError, match=f"rename {name}"):
        read_csv_table(spark, str(tmp_path), "sellers")


def test_read_csv_table_ignores_partition_style_subfolders(spark, tmp_path):
    write_csv_lines(tmp_path / "a.csv", SELLER_HEADER, "own")
    write_csv_lines(tmp_path / "year=2017" / "a.csv", SELLER_HEADER, "archived")
    sellers_df = read_csv_table(spark, str(tmp_path), "sellers")
    assert_same_rows(sellers_df.select("seller_id"), [("own",)])


@pytest.fixture
def remote_dir(spark, tmp_path) -> str:
    """Simulate a remote store by mounting tmp_path at a ViewFS URI only Hadoop can resolve."""
    host = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{host}.link./d", tmp_path.as_uri()
    )
    return f"viewfs://{host}/d"


def test_landing_keeps_part_files_when_store_lacks_concat(
    crowded, remote_dir, tmp_path
):
    for count in (18, 6):
        seller_ids = [f"s{count}-{i}" for i in range(count)]
        land_delivery(
            delivered(crowded, {"raw/sellers/a.csv": ["head", *seller_ids]}), remote_dir
        )
        actual_df = read_csv_table(crowded, f"{remote_dir}/sellers", "sellers")
        assert sorted(row.seller_id for row in actual_df.collect()) == sorted(
            seller_ids
        )
        assert len(list_files_recursive(tmp_path)) == 5


def test_landing_merges_part_files_in_order_when_store_supports_concat(
    crowded, remote_dir, tmp_path, monkeypatch
):
    class ConcatFileSystem:
        """Wrapper that adds concat support to the real file system."""

        def __init__(self, real_fs) -> None:
            self._real = real_fs

        def __getattr__(self, name: str):
            return getattr(self._real, name)

        def hasPathCapability(self, *_) -> bool:
            return True

        def concat(self, target, sources) -> None:
            output_stream = self._real.create(target)
            for source in sources:
                output_stream.write(self._real.open(source).readAllBytes())
            output_stream.close()

    class ConcatStore(Store):
        def __init__(self, *args) -> None:
            super().__init__(*args)
            self._fs = ConcatFileSystem(self._fs)

    monkeypatch.setattr(raw_zone, "Store", ConcatStore)
    records = list(map(str, range(50)))
    land_delivery(delivered(crowded, {"raw/sellers/a.csv": records}), remote_dir)
    assert list_files_recursive(tmp_path) == {"sellers/a.csv"}
    assert (tmp_path / "sellers" / "a.csv").read_text().split() == records


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    # Synthetic reviews, most of them deliberately malformed.
    write_csv_lines(
        tmp_path / "reviews.csv",
        "any,header",
        'r1,o1,5,"","say ""hi"",\nc:\\",2018-01-18 00:00:00,2018-01-18 21:46:59',
        "r2, o2 ,4.0,t,m,2018-02-30 00:00:00,2018-01-18T21:46:59Z,surplus",
        "",
        "r3,o3,+10",
    )
    assert_same_rows(
        read_csv_table(spark, str(tmp_path), "order_reviews"),
        [
            (
                "r1",
                "o1",
                5,
                None,
                'say "hi",\nc:\\',
                utc_timestamp("2018-01-18"),
                utc_timestamp("2018-01-18 21:46:59"),
            ),
            ("r2", " o2 ", None, "t", "m", None, None),
            ("r3", "o3", 10, None, None, None, None),
        ],
    )


@pytest.fixture(scope="module")
def small_splits(spark):
    """Return a session that reads small files in many splits, each with many Arrow batches."""
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    return create_session_with_conf(
        spark, arrow_conf | {"spark.sql.files.maxPartitionBytes": "700"}
    )


@pytest.mark.parametrize("session", ["spark", "small_splits"])
def test_csv_parsing_is_independent_of_split_size(request, tmp_path, session):
    # Synthetic records after a blank header, covering mixed line breaks and whitespace-only lines.
    edge_cases = {
        's,1,"two\nlines",AA': ("s", "1", "two\nlines", "AA"),
        " ": (" ", None, None, None),
        "\t ": ("\t ", None, None, None),
        "s,2,a\rb,AA": ("s", "2", "a\rb", "AA"),
        "s,3,c,AA\r": ("s", "3", "c", "AA"),
        "#s,4": ("#s", "4", None, None),
    }
    records = ["", *edge_cases] * 60
    session = request.getfixturevalue(session)
    write_csv_lines(tmp_path / "sellers" / "a.csv", *records)
    sellers_df = read_csv_table(session, str(tmp_path / "sellers"), "sellers")
    assert_same_rows(sellers_df, [*edge_cases.values()] * 60)
    assert_same_rows(
        read_as_delivery(session, str(tmp_path), allow_missing=True),
        delivery(
            {"raw/sellers/a.csv": [record.removesuffix("\r") for record in records]}
        ),
    )


@pytest.mark.parametrize(
    "cities",
    [
        ["plain", "a,b", 'say "hi"', '"', "é\\"],
        ["plain", "two\nlines", "\n", 'a,"\n\n",b', '"\n"', "x\ny,z\n" * 300],
    ],
    ids=["single_lines", "spanning_lines"],
)
def test_large_files_are_split_without_breaking_records(small_splits, tmp_path, cities):
    rng = random.Random(5)
    expected = []
    for name, count, line_end in (
        ("long", 200, "\n"),
        ("other", 150, "\r\n"),
        ("short", 2, "\n"),
    ):
        rows = [
            (f"{name}{n}", "007", rng.choice(cities[: n + 1]), "AA")
            for n in range(count)
        ]
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(
                f'{SELLER_HEADER}{line_end}{name},1,5" screen,BB{line_end}{line_end}'
            )
            csv.writer(file, lineterminator=line_end).writerows(rows)
        expected += [(name, "1", '5" screen', "BB"), *rows]

    assert_same_rows(read_csv_table(small_splits, str(tmp_path), "sellers"), expected)


def test_large_file_is_read_in_parallel_without_shuffle(small_splits, tmp_path):
    write_csv_lines(
        tmp_path / "a.csv", SELLER_HEADER, *(f"s{n},1,city,AA" for n in range(400))
    )
    sellers_df = read_csv_table(small_splits, str(tmp_path), "sellers")
    assert sellers_df.select(spark_partition_id()).distinct().count() > 5
    assert "Exchange" not in get_executed_plan(sellers_df)


def test_multiline_records_within_a_split_are_not_shuffled(small_splits, tmp_path):
    records = [f"s{n},1,city,AA" for n in range(400)]
    write_csv_lines(tmp_path / "a.csv", SELLER_HEADER, 's,1,"two\nlines",AA', *records)
    assert "Exchange" not in get_executed_plan(
        read_csv_table(small_splits, str(tmp_path), "sellers")
    )


def test_read_export_maps_flat_files_to_tables_by_glob(spark, tmp_path):
    write_csv_lines(tmp_path / "shop_sellers_2018.csv", SELLER_HEADER, "s1,007,x,AA")
    write_csv_lines(tmp_path / "customers" / "a.csv", "header", "c1")
    export = read_export(
        spark, str(tmp_path), {"sellers": "*_sellers_*.csv"}, allow_missing=True
    )

    assert {table: df.schema for table, df in export.items()} == SOURCE_SCHEMAS
    assert_same_rows(export["sellers"], [("s1", "007", "x", "AA")])
    assert (export["customers"].count(), export["products"].count()) == (1, 0)


def test_read_export_raises_on_missing_folder_or_unmatched_glob(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path / "mistyped"), allow_missing=True)
    with pytest.raises(FileNotFoundError):
        read_export(
            spark, str(tmp_path), {"sellers": "mistyped*.csv"}, allow_missing=True
        )


def test_convert_export_overwrites_previous_output(spark, tmp_path):
    for seller in ("old", "new"):
        write_csv_lines(tmp_path / "raw" / "sellers" / "a.csv", SELLER_HEADER, seller)
        converted_tables = convert_export(
            spark, f"{tmp_path}/raw", f"{tmp_path}/processed", None, True
        )

    assert_same_rows(converted_tables["sellers"].select("seller_id"), [("new",)])
    assert all(
        name.endswith(".parquet")
        for name in list_files_recursive(tmp_path / "processed")
    )


def test_lake_publishes_releases_atomically(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        lake.tables()
    first_release = lake.publish({"a": spark.range(1), "b": spark.range(1)})
    first_release_df = lake.tables()["a"]

    failing_df = spark.range(1).select(
        raise_error("broken export").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="broken export"):
        lake.publish({"a": spark.range(2), "b": failing_df})
    assert lake.current_release() == first_release

    lake.publish({"a": spark.range(3)})
    assert {name: df.count() for name, df in lake.tables().items()} == {"a": 3}
    assert first_release_df.count() == 1
    assert first_release in lake.superseded_releases()


def test_expire_deletes_only_superseded_releases_from_current_run(spark, tmp_path):
    prior_run_release = Lake(spark, str(tmp_path)).publish({"a": spark.range(1)})
    lake = Lake(spark, str(tmp_path))
    _, *retained_releases = (
        lake.publish({"a": spark.range(num_rows)}) for num_rows in (2, 3, 4)
    )
    for _ in range(2):
        assert lake.expire(keep=2) == [prior_run_release]
        assert set(map(str, tmp_path.iterdir())) == {
            prior_run_release,
            *retained_releases,
        }
    assert lake.tables()["a"].count() == 4
    with pytest.raises(ValueError, match="must be kept"):
        lake.expire(keep=0)
