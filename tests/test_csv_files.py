"""Tests that CSV files are read by column name, consistently at any file size. The edge-case values are synthetic."""

import csv
import gzip
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzztape.sources.csv_files import MALFORMED_COLUMN, read_csv
from buzztape.sources.inputs import read_post_export
from buzztape.sources.landing import land_post_export
from tests.builders import make_export_row, make_df, values


@pytest.fixture(
    scope="module", params=["300", "128m"], ids=["many_blocks", "one_block"]
)
def session(spark, request):
    """Return a Spark session whose partition size splits each test file into either many blocks or one."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def generate_edge_case_texts(count: int) -> list[str]:
    fragments = ['"', '""', ",", "\n", "\n\n", " ", "\\", "#", "🚀", "word", "\t", "NA"]
    rng = Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 9, 9, 400])))
        for _ in range(count)
    ]


def collect_cells(df, *columns) -> list:
    return values(df.na.fill(""), *columns)


def test_landed_text_round_trips(session, tmp_path):
    titles = [
        *generate_edge_case_texts(80),
        "a\r\nb",
        "\r",
        "ends\r",
        "\x00",
        "\ufeffmarked",
    ]
    export_df = make_df(
        session,
        "post_export",
        [make_export_row(title, title=title) for title in titles],
    )
    loaded_df = read_post_export(
        session, land_post_export(export_df.coalesce(2), str(tmp_path / "csv"))
    )
    assert collect_cells(loaded_df, "id", "title") == sorted(
        (title, title) for title in titles
    )
    assert set(values(loaded_df, MALFORMED_COLUMN)) == {None}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_external_files_by_column_name(session, tmp_path, line_end):
    texts = generate_edge_case_texts(60)
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [
                ("b", "", "other.column", "a"),
                *((text, "", "x", f"{n:02}") for n, text in enumerate(texts)),
                (),
            ]
        )
    df = read_csv(session, str(tmp_path), ["a", "b"])
    source_path = f"file:{tmp_path}/export.csv"
    assert collect_cells(df, "a", "b", "source_path") == [
        (f"{n:02}", text, source_path) for n, text in enumerate(texts)
    ]
    assert set(values(df, MALFORMED_COLUMN)) == {None}


def test_reads_compressed_files_without_splitting(spark, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(b'a\n5" disk\n'))
    assert collect_cells(read_csv(spark, str(tmp_path), ["a"]), "a") == ['5" disk']


def test_missing_column_raises_error(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,title\n1,x\n")
    with pytest.raises(ValueError, match="author"):
        read_post_export(spark, str(tmp_path))


def test_reads_files_with_different_headers_by_column_name(session, tmp_path):
    (tmp_path / "one [1].csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,c,a\n2,3,1\n")
    (tmp_path / "empty.csv").touch()
    df = read_csv(session, str(tmp_path), ["a", "b"], ["c"])
    assert values(df, "a", "b", "c") == [("1", "2", None), ("1", "2", "3")]


@pytest.mark.parametrize(
    "broken",
    [
        "short,row\n",
        "long,row,with,more\n",
        "long,row,with,\n",
        'unclosed,"quote,x\nswallowed,y,z\nlast,"quoted",z\n',
        'text,"after" quote,x\n',
    ],
    ids=["short", "long", "empty_surplus", "unclosed", "text_after_quote"],
)
def test_malformed_record_is_reported_with_full_raw_text(session, tmp_path, broken):
    valid_records = 'ok,27" monitor,x\n' * 40
    truncated_record = 'cut,off,"in the\nlast cell'
    (tmp_path / "export.csv").write_text(
        "a,b,c\n" + valid_records + broken + valid_records + truncated_record
    )
    rows = values(read_csv(session, str(tmp_path), ["a", "b"]), MALFORMED_COLUMN, "b")
    assert rows[:80] == [(None, '27" monitor')] * 80
    assert [text for text, _ in rows[80:]] == sorted(
        [broken.rstrip(), truncated_record]
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(alphabet='",\n\r \\xé', max_size=120), min_size=20, max_size=40)
)
def test_arbitrary_values_round_trip(session, tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("cut") / "export.csv"
    records = list(zip(texts, reversed(texts), strict=True))
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [("a", "b"), *records]
        )
    valid_df = read_csv(session, str(path), ["a", "b"]).where(
        f"{MALFORMED_COLUMN} IS NULL"
    )
    assert collect_cells(valid_df, "a", "b") == sorted(records)
