"""Input table schemas and their batch and streaming readers."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from valuesift.errors import SchemaError
from valuesift.sources import json_lines
from valuesift.sources.files import Location

FORMATS = ("parquet", "orc", "json")


@dataclass(frozen=True)
class InputTable:
    """An input table definition. Columns that are not ``required`` are used only by some jobs.

    ``replaceable`` columns may be missing if the feed supplies them under a different name.
    """

    name: str
    schema: str
    required: tuple[str, ...]
    replaceable: tuple[str, ...] = ()

    @property
    def is_open(self) -> bool:
        """Whether undeclared columns from any file may be needed, which requires schema merging."""
        return bool(self.replaceable)

    def lacking(self, column_names: Iterable[str]) -> list[str]:
        """Return the required columns missing from ``column_names``, ignoring case."""
        present = {name.lower() for name in column_names}
        return [name for name in self.required if name not in present]

    def schema_for(self, file_schema: StructType) -> StructType:
        """Build the read schema: declared columns and types, then any other columns in the files."""
        extra_fields = {field.name.lower(): field for field in file_schema}
        declared_fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if extra_fields.pop(field.name, None)
            or not file_schema
            or field.name not in self.replaceable
        ]
        return StructType([*declared_fields, *extra_fields.values()])


DISCLOSURES = InputTable(
    "disclosures",
    "seq bigint, disc_no bigint, code string, disc_date date, doc_type string, fiscal_year int, "
    "fiscal_quarter int, sales string, op string, eps string, bps string, forecast_year int, "
    "forecast_sales string, forecast_op string, remarks string, received_at timestamp",
    required=("seq", "code", "disc_date", "sales", "op", "eps", "bps"),
)
DAILY_BARS = InputTable(
    "daily_bars",
    "seq bigint, code string, bar_date date, c string, volume bigint, adj_factor double, "
    "received_at timestamp",
    required=("seq", "code", "bar_date", "c"),
)
LISTING = InputTable(
    "listing",
    "code string, issuer_name_english string, issuer_name string, sector_name string, "
    "market_name string",
    required=("code",),
    replaceable=("issuer_name",),
)
LANDED_PAGES = InputTable(
    "landed_pages",
    "feed_id bigint, run_date date, endpoint string, request_date date, page_no int, status int, "
    "body string, fetched_at timestamp",
    required=(
        "feed_id",
        "run_date",
        "endpoint",
        "request_date",
        "page_no",
        "status",
        "body",
    ),
)
RUN_SCHEDULE = InputTable(
    "run_schedule",
    "run_id bigint, run_date date, started_at timestamp, run_kind string",
    required=("run_date",),
)
SCREEN_PROFILES = InputTable(
    "screen_profiles",
    "profile_id bigint, per_max double, pbr_max double, roe_min double, sales_growth_min double, "
    "op_growth_min double",
    required=(
        "profile_id",
        "per_max",
        "pbr_max",
        "roe_min",
        "sales_growth_min",
        "op_growth_min",
    ),
)
INPUTS = {
    table.name: table
    for table in (
        DISCLOSURES,
        DAILY_BARS,
        LISTING,
        LANDED_PAGES,
        RUN_SCHEDULE,
        SCREEN_PROFILES,
    )
}


class MarketData:
    """A reader for input tables, each stored as files or folders named ``<table>.<format>``.

    Columns are matched by name, ignoring case and order, and are null for files that lack them.
    Reading fails if a line is malformed or a required column is missing from every file.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def _stored_schema(
        self, table: InputTable, path: str, file_format: str
    ) -> StructType:
        """Infer the file schema, which is empty if there are no files or no records."""
        if file_format == "json":
            lines = self.spark.read.text(path)
            names = [
                *json_lines.validate_and_infer_fields(lines),
                *lines.drop("value").columns,
            ]
            return StructType([StructField(name, StringType()) for name in names])
        try:
            file_schema = self.spark.read.load(
                path, file_format, mergeSchema=table.is_open
            ).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return StructType()
            raise
        # Schema merging reads every footer, which is slow, so do it only if columns are missing.
        if table.lacking(file_schema.names) and not table.is_open:
            return self.spark.read.load(path, file_format, mergeSchema=True).schema
        return file_schema

    def _parts(self, table: InputTable) -> list[tuple[str, str, StructType]]:
        """Return ``(path, format, file schema)`` for each format the table is stored in."""
        paths = {fmt: f"{self.data_dir}/{table.name}.{fmt}" for fmt in FORMATS}
        file_schemas = {
            fmt: self._stored_schema(table, path, fmt)
            for fmt, path in paths.items()
            if Location(self.spark, path).exists()
        }
        if not file_schemas:
            raise SchemaError(
                f"{self.data_dir} has no {table.name} table as {', '.join(FORMATS)}"
            )
        names = [name for schema in file_schemas.values() for name in schema.names]
        if names and (missing := ", ".join(table.lacking(names))):
            raise SchemaError(
                f"{self.data_dir}/{table.name} lacks the required columns {missing}"
            )
        return [(paths[fmt], fmt, schema) for fmt, schema in file_schemas.items()]

    def _load(self, table: InputTable, loader: Callable[..., DataFrame]) -> DataFrame:
        """Load each format with ``loader(path, format, schema)`` and union the results."""
        dfs = []
        for path, file_format, file_schema in self._parts(table):
            schema = table.schema_for(file_schema)
            if file_format == "json":
                fields = list(dict.fromkeys(file_schema.names + schema.names))
                raw = json_lines.extract_columns(loader(path, "text", None), fields)
                typed_columns = (
                    raw[f"`{field.name}`"].cast(field.dataType).alias(field.name)
                    for field in schema
                )
                dfs.append(raw.select(*typed_columns))
            else:
                dfs.append(loader(path, file_format, schema))
        return union_batches(dfs)

    def read(self, table: InputTable) -> DataFrame:
        """Read the table's current files as a batch DataFrame."""
        return self._load(table, lambda *args: self.spark.read.load(*args))

    def stream(
        self, table: InputTable, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a streaming DataFrame."""

        def load_stream(
            path: str, file_format: str, schema: StructType | None
        ) -> DataFrame:
            reader = self.spark.readStream
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            if Location(self.spark, path).is_file():
                # The file source requires a folder or glob, so express a single file as a glob.
                path = f"{path[:-1]}[{path[-1]}]"
            df = reader.load(path, file_format, schema)
            return (
                json_lines.fail_on_malformed_lines(df) if file_format == "text" else df
            )

        return self._load(table, load_stream)

    @cached_property
    def disclosures(self) -> DataFrame:
        """One row per delivery of a company filing, with its measures as raw strings."""
        return self.read(DISCLOSURES)

    @cached_property
    def bars(self) -> DataFrame:
        """One row per delivery of a company's daily bar, with the close ``c`` as a raw string."""
        return self.read(DAILY_BARS)

    @cached_property
    def listing(self) -> DataFrame:
        """Company reference data, without effective dates."""
        return self.read(LISTING)

    @cached_property
    def pages(self) -> DataFrame:
        """One row per raw API response from the feed."""
        return self.read(LANDED_PAGES)

    @cached_property
    def schedule(self) -> DataFrame:
        """One row per screening run."""
        return self.read(RUN_SCHEDULE)

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per saved set of thresholds."""
        return self.read(SCREEN_PROFILES)


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
