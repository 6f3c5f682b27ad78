"""Tests for text extracts: lossless round trips and corrupt records. All corruption is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.types import StructType

from quartercast import cli
from quartercast.plans import ingestion
from quartercast.sources import extracts
from quartercast.sources.plain_csv import parse_plain_lines
from quartercast.sources.reader import open_sources
from quartercast.sources.store import TableStore
from tests.support import make_df

FLAT_SCHEMA = "id long, note string, amount decimal(18,2), day date, at timestamp_ntz, tail string"


@pytest.mark.parametrize("form", extracts.FORMATS)
def test_edge_case_values_round_trip_exactly(spark, tmp_path, form):
    rng = Random(4)
    tokens = [*'"",,\\\\nrN \t\n\r#\x00é𝄞{}\u2028\ufeff', "\\N", "null"]

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randint(0, 5)))
        )

    amounts = [None, Decimal("9999999999999999.99"), Decimal("-0.10"), Decimal("0.00")]
    dates = [None, date(1600, 2, 29), date(9999, 12, 31)]
    timestamps = [
        None,
        datetime(2026, 3, 29, 2, 30),
        datetime(2026, 1, 1, 0, 0, 0, 123456),
    ]
    rows = [
        (
            n,
            random_text(),
            *map(rng.choice, (amounts, dates, timestamps)),
            random_text(),
        )
        for n in range(3000)
    ]
    rows += [(None,) * 6, (-1, '"long"\n' * 50_000, *[None] * 4), rows[0]]
    input_df = make_df(spark, rows, FLAT_SCHEMA)
    path = str(tmp_path / "lines")
    extracts.to_lines(input_df, form).write.text(path)
    lines = extracts.read_lines(spark, path, input_df.schema, form)
    parsed = extracts.parse_lines(lines, input_df.schema, form).collect()
    loaded = Counter(row.record and tuple(row.record) for row in parsed)
    assert [(row[1], row[5]) for row in Counter(rows) - loaded] == [] and len(
        parsed
    ) == len(rows)


@pytest.mark.parametrize(
    ("form", "faults"),
    [
        (
            "csv",
            {
                b"1,plain text,1.5,2026-02-28,2026-01-01T03:00:00,\\N": None,
                b'2,"unclosed,1,,,': "malformed record",
                b'3,,,,,"cut off': "malformed record",
                b"4,,,,": "malformed record",
                b"5,,,,,,": "malformed record",
                b"": "malformed record",
                b"6,,1.005,,,": "amount is no decimal(18,2)",
                b"7,,,2026-02-30,,": "day is no date",
                b"8,,,2026,,": "day is no date",
                b"9.5,,,,,": "id is no bigint",
                b",x,,,,": "id is missing",
                b"10,\xff,,,,": "not UTF-8",
            },
        ),
        (
            "json",
            {
                b'{"id": 1, "amount": 2, "unknown": [1]}': None,
                b'{"id": 2, "note": "x"': "malformed record",
                b'{"id": 3, "amount": "n/a"}': "malformed record",
                b'{"id": 4}{"id": 5}': "malformed record",
                b'{"id": 4},{"id": 5}': "malformed record",
                b'[{"id": 6}]': "malformed record",
                b"": "malformed record",
                b'{"id": 7, "amount": 1.005}': "amount is no decimal(18,2)",
                b'{"id": 8, "at": "2026-01-01"}': "at is no timestamp_ntz",
                b"{}": "id is missing",
            },
        ),
    ],
)
def test_each_line_is_validated_independently(spark, tmp_path, form, faults):
    header = b"id,note,amount,day,at,tail\r\n" if form == "csv" else b""
    (tmp_path / "extract").write_bytes(header + b"\r\n".join(faults))
    schema = StructType.fromDDL(FLAT_SCHEMA)
    lines = extracts.read_lines(spark, str(tmp_path / "extract"), schema, form)
    parsed = extracts.parse_lines(lines, schema, form, ["id"])
    actual = parsed.selectExpr("CAST(raw AS BINARY)", "fault").collect()
    assert actual == [(fault and line, fault) for line, fault in faults.items()]


def test_loaded_tables_are_readable_as_sources_and_row_count_mismatch_aborts_load(
    spark, sources, tmp_path, monkeypatch, capsys
):
    documents = [None, [], [None, {}, {"type": "", "link": "a\nb"}]]
    deals = [
        {"deal_id": n, "documents": d, "notes": "é𝄞"} for n, d in enumerate(documents)
    ]
    input_df = open_sources(spark, sources(deals=deals))["deals"]
    extract_dir = tmp_path / "extracts"
    output_dir = str(tmp_path / "loaded")
    extracts.to_lines(input_df, "json").write.text(str(extract_dir / "deals.json"))
    (extract_dir / "deals.json" / "more").write_text('{"deal_id": 9\n')
    cli.main(["load", str(extract_dir), "--output", output_dir])
    assert "quarantined" in capsys.readouterr().out
    store = TableStore(spark, output_dir)
    assert (
        sorted(open_sources(spark, f"stored:{output_dir}")["deals"].collect())
        == input_df.collect()
    )
    expected_quarantine = [("deals", '{"deal_id": 9', "malformed record")]
    assert store.read(ingestion.QUARANTINE_TABLE).collect() == expected_quarantine
    assert sorted(
        ingestion.load_extracts(spark, str(extract_dir), output_dir).collect()
    ) == [
        ("deals", "loaded", 1, 3, 0, 6, 3),
        ("deals", "quarantined", None, 1, 0, 0, 0),
    ]

    published_locations = store.table("deals").locations()
    original_parse = extracts.parse_lines
    monkeypatch.setattr(
        extracts, "parse_lines", lambda *args: original_parse(*args).limit(2)
    )
    with pytest.raises(RuntimeError, match="deals has 4 records, but 2 were stored"):
        ingestion.load_extracts(spark, str(extract_dir), output_dir)
    assert store.table("deals").locations() == published_locations


def test_load_rejects_extract_for_unknown_table(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text("")
    with pytest.raises(ValueError, match="known source table"):
        ingestion.load_extracts(spark, str(tmp_path))


def test_parsing_overrides_huge_method_limit_without_changing_caller_session(
    spark, configure, parquet_writes, tmp_path
):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    configure(limit_key, "65535")
    configure("spark.sql.files.maxPartitionBytes", "1m")
    (tmp_path / "deals.json").write_text('{"deal_id": 1}\n')
    ingestion.load_extracts(spark, str(tmp_path))
    parsing_conf = parquet_writes[0].sparkSession.conf
    assert (parsing_conf.get(limit_key), spark.conf.get(limit_key)) == ("8000", "65535")
    assert parsing_conf.get("spark.sql.files.maxPartitionBytes") == "1m"


def test_decimal_amounts_are_parsed_exactly_or_rejected(spark):
    valid = {
        text: Decimal(text) for text in ("12", "1.5", "-.25", "1.500", "1e2", "125E-2")
    }
    invalid = dict.fromkeys(("1.005", "1e-3", "1E-3", "1.2.3", "n/a", "1" * 17))
    lines = make_df(spark, [(text,) for text in valid | invalid], "value string")
    parsed = extracts.parse_lines(
        lines, StructType.fromDDL("amount decimal(18,2)"), "csv"
    )
    actual = [(row.record and row.record.amount, row.raw) for row in parsed.collect()]
    assert actual == [(value, None) for value in valid.values()] + [
        (None, t) for t in invalid
    ]


def test_plain_csv_parser_matches_full_parser(spark, tmp_path):
    rng = Random(7)
    texts = [
        "",
        '""',
        r"\N",
        r'"\N"',
        '"a,""b"""',
        " é𝄞 ",
        "\ufeffx",
        "NULL",
        '"a',
        "a\0",
        r"a\nb",
    ]
    values_per_column = [
        ["1", "-007", "9" * 18, "9" * 19, ""],
        texts,
        ["", "-0.00", "1.5", "12", "9" * 16 + ".99", "9" * 17, "1.005"],
        [
            "",
            r"\N",
            "1000-01-31",
            "1582-10-10",
            "2024-02-29",
            "2026-02-29",
            "2026-04-31",
        ],
        ["", "2026-03-29 02:30:00", "1500-01-01T00:00:00.1234", "2026-01-01 24:00:00"],
        texts,
    ]
    raw_lines = [
        ",".join(map(rng.choice, values_per_column)).encode() for _ in range(4000)
    ]
    (tmp_path / "extract").write_bytes(
        b"\n".join([*raw_lines, b"", b"1,\xff,,,,", b"1,,,,"])
    )
    schema = StructType.fromDDL(FLAT_SCHEMA)
    lines = extracts.read_lines(spark, str(tmp_path / "extract"), schema, "csv")

    def run_full_parser(lines_df):
        parsed = extracts.parse_lines(lines_df, schema, "csv", ["id"])
        return Counter(parsed.selectExpr("record", "hex(raw)", "fault").collect())

    plain_df, unparsed_df = parse_plain_lines(lines, schema, ["id"])
    records = Counter((row, None, None) for row in plain_df.collect())
    assert records.total() > 200 and records + run_full_parser(
        unparsed_df
    ) == run_full_parser(lines)


def test_plain_records_skip_intermediate_materialization(
    spark, sources, tmp_path, monkeypatch
):
    def materialize_spy(df, materialize=ingestion.materialize):
        materialized_counts.append(df.count())
        return materialize(df)

    materialized_counts = []
    monkeypatch.setattr(ingestion, "materialize", materialize_spy)
    usage = [
        {"account_id": n, "chain": "a,b" if n else "a\nb", "amount": n}
        for n in range(9)
    ]
    input_df = open_sources(spark, sources(usage_daily=usage))["usage_daily"]
    extract_dir = tmp_path / "extracts"
    output_dir = str(tmp_path / "loaded")
    extracts.to_lines(input_df, "csv").write.text(str(extract_dir / "usage_daily.csv"))
    ingestion.load_extracts(spark, str(extract_dir), output_dir)
    assert materialized_counts == [1]
    assert (
        sorted(TableStore(spark, output_dir).read("usage_daily").collect())
        == input_df.collect()
    )
