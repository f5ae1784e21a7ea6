"""Tests for reading and writing CSV. All log lines are synthetic."""

import csv
import io
import random

import hypothesis
import pytest
from hypothesis import strategies as st

from loglens.sources.csv import read_written_csv, write_csv
from loglens.sources.inputs import read_input, read_raw_column
from loglens.sources.records import read_records
from tests.support import read_csv_folder_text, measure_max_tasks_per_stage, settings


def write_files(folder, **contents):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def collect_rows(df):
    return [tuple(row) for row in df.orderBy("row_id").collect()]


def test_columns_are_mapped_by_file_header_and_row_ids_follow_filename_order(
    spark, tmp_path, either_route
):
    contents = {
        "a": "event,user\nlogin,ann\n\nlogout,NA\n",
        "b [1] 100%+": '\ufeff"user",status,event\r\nben,ok,"one\r\ntwo"\r\n"c""y"\r\n',
        "c": "event,user",
        "d": "",
        "e": "\nevent,user\nevent,user\n#note, dee ",
    }
    df = read_input(spark, write_files(tmp_path, **contents))
    assert df.columns == ["row_id", "event", "user", "status"]
    assert collect_rows(df) == [
        (1, "login", "ann", None),
        (2, "logout", None, None),
        (3, "one\r\ntwo", "ben", "ok"),
        (4, None, 'c"y', None),
        (5, "event", "user", None),
        (6, "#note", " dee ", None),
    ]


def test_large_file_is_partitioned_and_preserves_row_order(spark, tmp_path):
    lines = [f'{n},"a, b"' for n in range(1, 20_001)]
    path = write_files(tmp_path, big="\n".join(["n,event", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert read_records(spark, [path]).records.rdd.getNumPartitions() > 10
        assert collect_rows(read_input(spark, path)) == [
            (n, n, "a, b") for n in range(1, 20_001)
        ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_values_can_span_block_boundaries(spark, tmp_path, sliced, ending):
    rng = random.Random(1)
    rows = [
        (
            n,
            *(
                "".join(rng.choices('ab,"\n\n\r', k=rng.choice([1, 4, 300])))
                for _ in range(2)
            ),
        )
        for n in range(1, 501)
    ]
    path = tmp_path / "log.csv"
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("n", "event", "user"), (), *rows]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert (
            measure_max_tasks_per_stage(spark, lambda: read_records(spark, [str(path)]))
            > 20
        )
        assert collect_rows(read_input(spark, str(path))) == [
            (row[0], *row) for row in rows
        ]


def test_unescaped_quote_in_large_file_does_not_merge_records(spark, tmp_path, sliced):
    path = write_files(tmp_path, log='event,user\n3" disk,ann\nlogin,ben\n"a\nb",cy\n')
    assert [row[1] for row in collect_rows(read_input(spark, path))] == [
        '3" disk',
        "login",
        "a\nb",
    ]


def test_unescaped_quote_does_not_force_single_partition(spark, tmp_path):
    path = write_files(
        tmp_path, log='event,user\n3" disk,ann\n' + "login,ben\n" * 20_000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert read_records(spark, [path]).records.rdd.getNumPartitions() > 10


@pytest.mark.parametrize("n_further", [0, 260_000])
def test_line_ending_and_extra_field_handling_is_independent_of_file_size(
    spark, tmp_path, n_further
):
    padding = "x,x\n" * n_further
    path = write_files(
        tmp_path / "mixed",
        a='user,event\r\nann,"a\nb"\r\nben,login\ncy,logout\ndee,admin\r\n' + padding,
        b='event,user\n"a\nb",ann\nlogin,NA\r\nlogout,ben\r\n' + padding,
    )
    assert [
        row[1:] for row in collect_rows(read_input(spark, path).where("event != 'x'"))
    ] == [
        *[("ann", "a\nb"), ("ben", "login"), ("cy", "logout"), ("dee", "admin")],
        *[("ann", "a\nb"), (None, "login"), ("ben", "logout")],
    ]
    malformed_csv = 'event,user\n"a\nb",ann\nlogin,,SURPLUS\n' + padding
    with pytest.raises(ValueError, match="1 record.* more fields"):
        read_input(spark, write_files(tmp_path / "overlong", log=malformed_csv))


def csv_file_strategy(quoted_alphabet):
    quoted = st.text(quoted_alphabet, max_size=20).map(
        lambda text: '"' + text.replace('"', '""') + '"'
    )
    field = quoted | st.sampled_from(["", " ", "a", " é ", '3" disk', 'a""'])
    record = st.tuples(
        st.lists(field, max_size=3).map(",".join), st.sampled_from(["\n", "\r\n"])
    )
    body = st.lists(record.map("".join), max_size=12).map("".join)
    return st.tuples(
        st.sampled_from(["event,user,ip\n", 'event,"user",ip\r\n']), body, field
    ).map("".join)


@pytest.mark.parametrize(
    "quotable", ['a," \r', 'a,"" \r\n\n\n'], ids=["one line", "several lines"]
)
@hypothesis.settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
@hypothesis.given(data=st.data())
def test_both_readers_match_stdlib_csv_reader(spark, tmp_path_factory, quotable, data):
    contents = data.draw(
        st.lists(csv_file_strategy(quotable), min_size=12, max_size=12)
    )
    contents_by_name = {f"{n:02d}": content for n, content in enumerate(contents)}
    path = write_files(tmp_path_factory.mktemp("logs"), **contents_by_name)
    tables = [
        list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for text in contents
    ]
    expected = [[*row, "", ""][:3] for table in tables for row in table[1:]]
    actual = [
        [value or "" for value in row[1:]]
        for row in collect_rows(read_input(spark, path))
    ]
    assert actual == expected
    events = read_raw_column(spark, path, "event").collect()
    assert sorted(row.event for row in events) == sorted(row[0] for row in expected)


def test_literal_and_enclosing_quotes_are_distinguished_across_blocks(spark, tmp_path):
    rng = random.Random(2)
    fields = [
        '3" disk',
        "a",
        '"a"',
        '"x""\n"',
        '"\n,""\n"',
        '"' + "long\n" * 300 + '"',
        '","',
    ]
    expected = [
        ",".join(rng.choices(fields, [9, 9, 9, 9, 9, 1, 9], k=2)) for _ in range(400)
    ]
    path = write_files(tmp_path, log="\n".join(expected))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = read_records(spark, [path]).records
    assert [row.record for row in records_df.orderBy("_offset").collect()] == expected


def test_read_raw_column_preserves_whitespace_value_and_rejects_extra_fields(
    spark, tmp_path
):
    events_df = read_raw_column(
        spark, write_files(tmp_path / "a", log="event\n \n\nx\n"), "event"
    )
    assert sorted(events_df.collect()) == [(" ",), ("x",)]
    with pytest.raises(ValueError, match="1 record.* more fields"):
        read_raw_column(
            spark, write_files(tmp_path / "b", log="event,ip\ne,,192.0.2.1"), "event"
        )


def test_malformed_file_errors_include_filename(spark, tmp_path):
    with pytest.raises(ValueError, match="never closed in .*log.csv"):
        read_input(spark, write_files(tmp_path / "a", log='event\n"open\nlogin\n'))
    with pytest.raises(ValueError, match="twice in the header of .*log.csv"):
        read_input(spark, write_files(tmp_path / "b", log="event,Event\n"))


def test_infers_numeric_and_boolean_types_but_keeps_log_columns_as_strings(
    spark, tmp_path
):
    path = write_files(
        tmp_path,
        log="row_id,timestamp,user,size.kb,took,mfa,seen,load_date\n"
        "7,2025-03-07 09:00:00,007,12,1,true,2025-03-07,2025-03-08\n"
        "3,2025-03-07 09:00:01,8,N/A,.5,FALSE,2025-03-08,2025-03-08\n",
    )
    df = read_input(spark, path)
    expected_types = [
        "bigint",
        "string",
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "date",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert [row[2:6] for row in collect_rows(df)] == [
        ("8", None, 0.5, False),
        ("007", 12, 1.0, True),
    ]


def test_typed_columns_support_filters_and_reject_invalid_values(spark, tmp_path):
    df = read_input(spark, write_files(tmp_path / "a", log="row_id,size\n1,5\n2,6\n"))
    assert df.where("size > 5 AND row_id > 0").collect() == [(2, 6)]
    with pytest.raises(ValueError, match=r"row_id \(bigint\)"):
        read_input(spark, write_files(tmp_path / "b", log="row_id\nseven\n"))


def test_row_ids_are_generated_for_parquet_input(spark, tmp_path):
    spark.range(1, 101, numPartitions=3).write.parquet(str(tmp_path / "table"))
    assert collect_rows(read_input(spark, str(tmp_path / "table"))) == [
        (n, n) for n in range(1, 101)
    ]


@pytest.mark.parametrize("value", ["b", '"b\nc"'])
def test_rejects_records_with_extra_fields(spark, tmp_path, either_route, value):
    with pytest.raises(ValueError, match="1 record.* more fields"):
        read_input(
            spark, write_files(tmp_path, log=f"event,user\nshort\na,{value},surplus\n")
        )


def test_missing_file_or_header_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_input(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="no CSV header"):
        read_input(spark, write_files(tmp_path, blank="\n\n"))


def test_arbitrary_text_round_trips_through_both_readers(spark, tmp_path, either_route):
    rng = random.Random(0)
    alphabet = ',,""\n\r \t\\#\0aé\ufeff\u2028🔒'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    rows = [
        (text, index, text)
        for index, text in enumerate([*texts, None, 'x"\n' * 700_000])
    ]
    df = spark.createDataFrame(rows, "event string, row_id long, user string")
    write_csv(df, str(tmp_path))
    assert collect_rows(read_written_csv(spark, str(tmp_path), df.schema)) == rows
    assert collect_rows(read_input(spark, str(tmp_path))) == rows


def test_read_written_csv_supports_column_pruning_and_filters(spark, tmp_path):
    df = spark.createDataFrame([(1, "a\nb"), (2, None)], "row_id long, event string")
    write_csv(df, str(tmp_path))
    reloaded_df = read_written_csv(spark, str(tmp_path), df.schema)
    assert reloaded_df.count() == 2
    assert reloaded_df.where("event IS NULL").select("row_id").collect() == [(2,)]
    assert reloaded_df.select("event").collect() == [("a\nb",), (None,)]


def test_every_part_file_has_a_header_and_quotes_are_doubled(spark, tmp_path):
    df = spark.createDataFrame(
        [('say "hi"', None), (" x\\", "é")], "event string, user string"
    )
    write_csv(df, str(tmp_path))
    assert all(
        part.read_text().startswith("event,user\n") for part in tmp_path.glob("part-*")
    )
    assert read_csv_folder_text(tmp_path) == 'event,user\n"say ""hi""",\n x\\,é\n'


def test_single_column_output_preserves_nulls(spark, tmp_path):
    write_csv(spark.createDataFrame([("a",), (None,)], "event string"), str(tmp_path))
    assert collect_rows(read_input(spark, str(tmp_path))) == [(1, "a"), (2, None)]


def test_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path))
    write_csv(spark.range(1), str(tmp_path))
    assert read_csv_folder_text(tmp_path) == "id\n0\n"
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"
