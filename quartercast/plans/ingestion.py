"""Ingest text extracts of the source tables, writing each record to exactly one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.money import zero_fill_exprs
from quartercast.operators.relational import union_by_name, sum_by
from quartercast.plans.tables import cast_decimals_to_double
from quartercast.session import WIDE_STAGE_CONFIG, run_concurrently, with_config
from quartercast.sources import extracts
from quartercast.sources.paths import HadoopPath
from quartercast.sources.plain_csv import parse_plain_lines
from quartercast.sources.schemas import MONEY, NON_NULL_COLUMNS, SCHEMAS
from quartercast.sources.scratch import materialize, removing_steps
from quartercast.sources.store import TableStore

QUARANTINE_TABLE = "quarantined_records"

# Expressions summed per table as a quick integrity check, in addition to record counts.
CONTROL_TOTALS = {
    "deals": {
        "amount": "monthly_amount",
        "text_length": "length(notes)",
        "document_count": "array_size(documents)",
    },
    "usage_daily": {"amount": "amount", "text_length": "length(chain)"},
}


def _detect_extract_formats(directory: HadoopPath) -> dict[str, str]:
    """Map each source table that has an extract to its file format."""
    name_parts = [name.rpartition(".") for name in directory.names()]
    table_formats = [
        (table, file_format)
        for table, _, file_format in name_parts
        if file_format in extracts.FORMATS
    ]
    if not table_formats or len(dict(table_formats).keys() & SCHEMAS.keys()) < len(
        table_formats
    ):
        raise ValueError(
            f"{directory.uri} must hold one <table>.json or .csv per known source table"
        )
    return dict(table_formats)


def _compute_control_totals(store: TableStore, tables: list[str]) -> DataFrame:
    """Compute counts and control totals of the stored records per source, status and account."""
    group_keys = ["source", "status", "account_id"]
    column_types = {
        "account_id": "long",
        "amount": MONEY,
        "text_length": "int",
        "document_count": "int",
    }
    null_cols = {
        name: F.lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    measures = ["record_count", *list(column_types)[1:]]

    def read_control_columns(table: str) -> DataFrame:
        df = store.read(table)
        exprs = {
            name: F.expr(sql) for name, sql in CONTROL_TOTALS.get(table, {}).items()
        }
        exprs |= {name: F.col(name) for name in group_keys if name in df.columns}
        exprs |= {"source": F.lit(table), "status": F.lit("loaded")}
        return df.select(*(expr.alias(name) for name, expr in exprs.items()))

    quarantined = store.read(QUARANTINE_TABLE).withColumns(
        {"status": F.lit("quarantined"), **null_cols}
    )
    records = union_by_name(
        [quarantined, *map(read_control_columns, tables)]
    ).withColumn("record_count", F.lit(1))
    return sum_by(records, group_keys, measures).withColumns(zero_fill_exprs(measures))


def load_extracts(
    spark: SparkSession, extract_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each extract into a typed table, quarantine corrupt records and return control totals.

    ``extract_dir`` contains a file or directory named ``<table>.json`` or ``<table>.csv`` for any
    of the source tables, in the formats described in ``sources.extracts``. Each overwrites the
    stored table of the same name. ``quarantined_records`` is also overwritten, with the ``source``,
    ``raw`` text and ``fault`` of every corrupt record. A table is published only if its written and
    quarantined row counts sum to an independent count of the extract's lines.
    """
    extract_path = HadoopPath(spark, extract_dir)
    store = TableStore(spark, output_dir)
    formats = _detect_extract_formats(extract_path)
    tables = list(formats)
    lines = {
        table: extracts.read_lines(
            spark,
            (extract_path / f"{table}.{file_format}").uri,
            SCHEMAS[table],
            file_format,
        )
        for table, file_format in formats.items()
    }
    # Fast path: plain CSV records are written directly. Only the rest are staged for validation.
    fast_path_records = {}
    remaining_lines = dict(lines)
    for table in tables:
        if formats[table] == "csv":
            fast_path_records[table], remaining_lines[table] = parse_plain_lines(
                lines[table], SCHEMAS[table], NON_NULL_COLUMNS[table]
            )

    def parse_remaining_lines(table: str) -> DataFrame:
        df = extracts.parse_lines(
            remaining_lines[table],
            SCHEMAS[table],
            formats[table],
            NON_NULL_COLUMNS[table],
        )
        return materialize(with_config(df, WIDE_STAGE_CONFIG)).withColumn(
            "source", F.lit(table)
        )

    def load_table(table: str) -> None:
        def validate_row_count(written: DataFrame) -> None:
            quarantined_count = (
                store.read(QUARANTINE_TABLE).filter(F.col("source") == table).count()
            )
            if (stored_count := written.count() + quarantined_count) != (
                source_count := lines[table].count()
            ):
                raise RuntimeError(
                    f"{table} has {source_count} records, but {stored_count} were stored"
                )

        valid_records = parsed[table].filter(F.col("fault").isNull()).select("record.*")
        if table in fast_path_records:
            valid_records = fast_path_records[table].unionByName(valid_records)
        store.table(table).replace(valid_records, check=validate_row_count)

    with removing_steps():
        parsed = dict(
            zip(tables, run_concurrently(spark, parse_remaining_lines, tables))
        )
        parse_results = union_by_name(
            df.select("source", "raw", "fault") for df in parsed.values()
        )
        store.table(QUARANTINE_TABLE).replace(
            parse_results.filter(F.col("fault").isNotNull())
        )
        run_concurrently(spark, load_table, tables)
    return cast_decimals_to_double(_compute_control_totals(store, tables))
